"""A table of bars for one interval, with atomic overwrite of each ticker-month partition.

Spark overwrites a directory by deleting it and moving a new one into place, so a crash in between
loses the partition. Writes therefore have two phases, and reads locate data through the index:

1. **Publish.** The batch is written to a *stage*, an unpartitioned staging table of a few large
   files, and a single commit points its months there. No file in use by readers is modified.
2. **Tidy.** The partition directories, which the index no longer references, are rewritten from the
   stage. The new files are read back, and a second commit switches to them if their digests match.

After a crash at any point, readers see a complete version of each month, and the next tidy finishes
the work. An initial load has no data to protect, so it writes directly to the partitions.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas, small_files
from barlake.lake import layout
from barlake.lake.digests import (
    bar_hashes,
    aggregate_bar_digest,
    aggregate_hash_digest,
    merge_digests,
)
from barlake.lake.index import ENTRY, MonthIndex
from barlake.lake.layout import MONTH_COLUMNS, PARTITION, SEQUENCED_BAR
from barlake.operators.bars import REVISION, arrival_order, has_key
from barlake.operators.joins import join_lookup
from barlake.storage import (
    checkpoint_to_storage,
    list_dir,
    missing_paths,
    resolve_local_path,
    new_temp_path,
    read_exact_paths,
    remove_temp_paths,
    write_table,
)

logger = logging.getLogger(__name__)

_MONTH = list(PARTITION)
_STAGED_BAR = schemas.record(
    SEQUENCED_BAR, MONTH_COLUMNS, **{REVISION: schemas.LONG}, stage=schemas.STRING
)

# Index metadata that cannot be derived from a month's bars.
_HISTORY = ("last_write", "fetched_on", "rebased_on")
_COVERED_MONTH = StructType(
    [ENTRY[name] for name in (*PARTITION, "fetched_on", "rebased_on")]
)


class BarTable:
    """The partitions under ``path``, pinned to one index version plus this instance's own writes."""

    def __init__(
        self, spark: SparkSession, path: str, index_path: str, stages_path: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.stages_path = stages_path
        self.index = MonthIndex.open(spark, index_path)

    def entries(self) -> DataFrame:
        """Return all index entries, including empty months. Scan the files if there is no index."""
        if self._lacks_its_index():
            logger.warning(
                "%s has no index until its next write, so it is listed", self.path
            )
            return self.survey().withColumn("last_write", F.lit(0)).to(ENTRY)
        return self.index.entries

    def months(self, month_filter: DataFrame | None = None) -> DataFrame:
        """Return the entries of non-empty months, optionally limited to those in ``month_filter``."""
        non_empty = self.entries().where(F.col("n_bars") > 0)
        if month_filter is None:
            return non_empty
        return non_empty.join(
            month_filter.select(*PARTITION).distinct(), _MONTH, "left_semi"
        )

    def read(self, entries: DataFrame, schema: StructType = schemas.BAR) -> DataFrame:
        """Read the bars for the given entries, with their ``year``, ``month`` and ``revision``.

        Spark needs the path of every file it scans, so paths are collected to the driver. Large
        numbers of small files on a mounted file system are read directly by tasks instead.
        """
        root = resolve_local_path(self.spark, self.path)
        has_files = F.col("files").isNotNull()
        is_small = has_files & (F.col("n_bytes") < small_files.LARGE_FILE_BYTES)
        counts = F.count_if(has_files), F.count_if(is_small)
        n_with_files, n_small, stages = entries.agg(
            *counts, F.collect_set("stage")
        ).first()
        if root is None or n_small <= small_files.FEW_PATHS:
            is_small, n_small = F.lit(False), 0
        native_scan_entries = entries.where(has_files & ~is_small)
        files = (
            _collect_files_and_staging_dirs(native_scan_entries)[0]
            if n_with_files > n_small
            else []
        )
        bars = layout.scan_files(self.spark, self.path, files, schema)
        if n_small:
            bars = bars.unionByName(
                layout.scan_small_files(root, entries.where(is_small), schema)
            )
        if not stages:
            return bars
        return bars.unionByName(
            self._staged_bars(stages, entries).select(*bars.columns)
        )

    def lost_paths(self, entries: DataFrame) -> list[str]:
        """Return the files and staging directories that ``entries`` references but are missing."""
        if root := resolve_local_path(self.spark, self.path):
            files = _find_missing_files(root, entries)
            stages = sorted(entries.agg(F.collect_set("stage")).first()[0])
        else:
            files, stages = _collect_files_and_staging_dirs(entries)
        paths = [f"{self.path}/{file}" for file in files]
        return missing_paths(
            self.spark, paths + [f"{self.stages_path}/{name}" for name in stages]
        )

    def survey(
        self, months: DataFrame | None = None, skip_unreadable: bool = False
    ) -> DataFrame:
        """Compute statistics for all partitions, or those in ``months``, by scanning their files."""
        bars = layout.scan_partition_dirs(
            self.spark, self.path, months, skip_unreadable
        )
        file_stats = bars.groupBy(*PARTITION, "file", "n_bytes").agg(
            *_month_stats_aggregates()
        )
        return file_stats.groupBy(*PARTITION).agg(
            F.sum("n_bars").alias("n_bars"),
            F.min("first_bar").alias("first_bar"),
            F.max("last_bar").alias("last_bar"),
            F.sum("n_bytes").alias("n_bytes"),
            merge_digests().alias("digest"),
            F.sort_array(F.collect_list("file")).alias("files"),
        )

    def publish(
        self,
        bars: DataFrame,
        schema: StructType = schemas.BAR,
        *,
        fetched_on: date | None = None,
        covers: DataFrame | None = None,
    ) -> tuple[int, int]:
        """Overwrite the months present in ``bars`` and return the written and rejected row counts.

        ``covers`` lists distinct months, each with an optional ``fetched_on`` and ``rebased_on``.
        Covered months with no bars in the batch are recorded as empty.
        """
        if self._lacks_its_index():
            self.reindex()
        columns = [F.col(field.name).cast(field.dataType) for field in schema]
        revision = F.coalesce(
            arrival_order(bars).cast("long"), F.lit(-(2**63))
        ).alias(REVISION)
        rows = layout.with_year_month(bars.select(*columns, revision))
        observation = Observation()
        if self.index.commits:
            entries = self._stage(_filter_valid_rows(rows, observation))
        else:
            repartitioned = layout.repartition_by_month(
                rows.drop(*_unused_seq_columns(rows))
            )
            layout.write_months(
                _filter_valid_rows(repartitioned, observation), self.path
            )
            entries = self.survey()

        n_rows = observation.get["n_rows"]
        n_rejected = observation.get["n_rejected"]
        if n_rows or (covers is not None and not covers.isEmpty()):
            self.record(
                _with_fetch_coverage(entries, fetched_on, covers),
                observation.get["digest"],
            )
            logger.info(
                "published %d bars in %s and rejected %d", n_rows, self.path, n_rejected
            )
        return n_rows, n_rejected

    def record(self, entries: DataFrame, batch_digest: str) -> None:
        """Commit ``entries`` to the index, which atomically makes the write visible."""
        self.index = self.index.after_write(entries, batch_digest)

    def tidy(self) -> None:
        """Promote all staged months to their partitions, then delete this run's staging directories."""
        for stage in self._stages_in_use():
            self._settle(stage)
        remove_temp_paths(self.spark, self.stages_path)

    def leftovers(self) -> list[str]:
        """Return orphaned staging directories and index parts from any run."""
        orphaned = set(list_dir(self.spark, self.stages_path)) - set(
            self._stages_in_use()
        )
        return (
            sorted(f"{self.stages_path}/{name}" for name in orphaned)
            + self.index.unused_parts()
        )

    def reindex(self, *, skip_unreadable: bool = False) -> None:
        """Rebuild the index from the partition files, preserving staged and empty months."""
        current_entries = self.index.entries
        staged_or_empty = current_entries.where(F.col("files").isNull())
        scanned_entries = (
            self.survey(skip_unreadable=skip_unreadable)
            .join(staged_or_empty, _MONTH, "left_anti")
            .join(current_entries.select(*PARTITION, *_HISTORY), _MONTH, "left")
            .fillna({"last_write": 0})
        )
        self.index = self.index.replaced_by(
            scanned_entries.to(ENTRY).unionByName(staged_or_empty)
        )

    def _lacks_its_index(self) -> bool:
        return not self.index.commits and bool(
            layout.list_ticker_dirs(self.spark, self.path)
        )

    def _stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new staging directory and return per-month statistics."""
        staging_dir = new_temp_path(self.stages_path)
        name = staging_dir.rpartition("/")[2]
        write_table(
            rows.withColumn("stage", F.lit(name)).sortWithinPartitions(*PARTITION),
            staging_dir,
        )
        return (
            self._read_stages([name])
            .groupBy(*PARTITION, "stage")
            .agg(*_month_stats_aggregates())
        )

    def _settle(self, stage: str) -> None:
        """Write a stage's months to their partitions. On any digest mismatch, all remain staged."""
        staged_entries = checkpoint_to_storage(
            self.index.entries.where(F.col("stage") == stage)
        )
        columns_to_drop = ["stage", *_unused_seq_columns(self._read_stages([stage]))]
        rows = self._staged_bars([stage], staged_entries).drop(*columns_to_drop)
        layout.write_months(layout.repartition_by_month(rows), self.path)

        expected = staged_entries.select(
            *PARTITION, F.col("digest").alias("expected"), *_HISTORY
        )
        error_message = F.concat_ws(
            " ", F.lit("other bars than were staged are in"), *PARTITION
        )
        digest = F.when(F.col("digest") == F.col("expected"), F.col("digest"))
        comparison = expected.join(self.survey(staged_entries), _MONTH, "left")
        verified = comparison.withColumn(
            "digest", digest.otherwise(F.raise_error(error_message))
        )
        self.index = self.index.with_changes(verified)

    def _read_stages(self, names: Sequence[str]) -> DataFrame:
        return read_exact_paths(
            self.spark, [f"{self.stages_path}/{name}" for name in names], _STAGED_BAR
        )

    def _staged_bars(self, names: Sequence[str], entries: DataFrame) -> DataFrame:
        join_keys = [*PARTITION, "stage"]
        staged_months = entries.where(F.col("stage").isNotNull()).select(*join_keys)
        return join_lookup(
            self._read_stages(names), staged_months, join_keys, "left_semi"
        )

    def _stages_in_use(self) -> list[str]:
        if not list_dir(self.spark, self.stages_path):
            return []
        stages = self.index.entries.select("stage").dropna().distinct()
        return sorted(row.stage for row in stages.collect())


def _collect_files_and_staging_dirs(entries: DataFrame) -> tuple[list[str], list[str]]:
    files, stages = [], set()
    for *partition, file_names, stage in entries.select(
        *PARTITION, "files", "stage"
    ).collect():
        files += [f"{layout.folder_of(*partition)}/{name}" for name in file_names or ()]
        stages |= {stage} - {None}
    return files, sorted(stages)


def _find_missing_files(root: str, entries: DataFrame) -> list[str]:
    """Return indexed files that are missing from a distributed listing of the mounted partitions."""
    months = entries.dropna(subset="files").select(
        layout.partition_dir_column(*PARTITION), "files"
    )
    files = months.select("folder", F.explode("files").alias("name"))
    expected_files = files.select(F.concat_ws("/", "folder", "name").alias("file"))
    listed_files = small_files.list_files(months.select("folder"), root)
    path_matches = F.concat_ws("/", F.lit(root), "file") == F.col("path")
    return [
        row.file
        for row in expected_files.join(
            listed_files, path_matches, "left_anti"
        ).collect()
    ]


def _month_stats_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_bars"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
        aggregate_bar_digest().alias("digest"),
    ]


def _filter_valid_rows(rows: DataFrame, observation: Observation) -> DataFrame:
    """Keep rows with a ticker and timestamp. ``observation`` collects metrics during the write."""
    # Precompute the hashes as columns, or the observation would rehash each bar per digest component.
    hashes = {f"_hash_{i}": hash_col for i, hash_col in enumerate(bar_hashes())}
    digest = aggregate_hash_digest(map(F.col, hashes)).alias("digest")
    counts = F.count_if(has_key()).alias("n_rows"), F.count_if(~has_key()).alias(
        "n_rejected"
    )
    return (
        rows.withColumns(hashes)
        .observe(observation, *counts, digest)
        .where(has_key())
        .drop(*hashes)
    )


def _unused_seq_columns(rows: DataFrame) -> list[str]:
    """Return ``seq`` as a column to drop unless some row has a value, so most files omit it."""
    return (
        []
        if "seq" in rows.columns and not rows.dropna(subset="seq").isEmpty()
        else ["seq"]
    )


def _with_fetch_coverage(
    entries: DataFrame, day: date | None, covers: DataFrame | None
) -> DataFrame:
    fetched_on = F.lit(day).cast("date")
    if covers is None:
        return entries.withColumn("fetched_on", fetched_on)
    joined = entries.join(covers.to(_COVERED_MONTH), _MONTH, "full")
    return joined.withColumn("fetched_on", F.coalesce("fetched_on", fetched_on)).fillna(
        {"n_bars": 0}
    )
