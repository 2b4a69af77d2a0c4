"""Lake maintenance: summaries, audits, comparisons and a compacted copy for research."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.errors import check_row_count
from barlake.functions.literals import create_local_df
from barlake.functions.numbers import finite_or_null, sum_or_zero
from barlake.lake import layout
from barlake.lake.digests import merge_digests
from barlake.lake.store import Lake
from barlake.operators.bars import REVISION
from barlake.operators.joins import join_lookup
from barlake.session import get_shuffle_partitions
from barlake.storage import percent_decode, read_exact_paths, read_or_empty, write_table

# About 200 MB of Parquet.
COMPACT_FILE_ROWS = 5_000_000

_AUDIT_COLUMNS = ("n_bars", "first_bar", "last_bar", "n_bytes", "digest", "files")


def summarize_bars(
    bars: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_bars``, any ``extra_aggs``, ``first_bar`` and ``last_bar`` for each group."""
    return bars.groupBy(*group_cols).agg(
        F.count("*").alias("n_bars"),
        *extra_aggs,
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
    )


def summarize_tickers(lake: Lake) -> DataFrame:
    """Return the bar count, month count and time range of each stored ticker."""
    n_months = F.count_distinct("year", "month").alias("n_months")
    return summarize_bars(lake.scan(values=()), ["ticker"], n_months)


def total_volume() -> Column:
    return sum_or_zero(finite_or_null("volume")).alias("volume")


def compare_counts(written_df: DataFrame, read_df: DataFrame) -> DataFrame:
    """Reconcile the number of bars written against the number read back, per ticker."""
    combined = written_df.select("ticker", F.lit(False).alias("was_read")).unionByName(
        read_df.select("ticker", F.lit(True).alias("was_read"))
    )
    n_written = F.count_if(~F.col("was_read"))
    n_read = F.count_if("was_read")
    return combined.groupBy("ticker").agg(
        n_written.alias("n_written"),
        n_read.alias("n_read"),
        (n_written - n_read).alias("n_missing"),
        (n_written == n_read).alias("matches"),
    )


def compute_lake_digest(lake: Lake) -> str:
    """Merge the per-month digests in the index into one digest for the whole lake."""
    return lake.months().agg(merge_digests()).first()[0]


def audit(lake: Lake) -> DataFrame:
    """Scan every month partition and return those that do not match the index.

    ``problem`` is ``missing`` if the files are absent or unreadable, ``unrecorded`` if they are not
    indexed, and ``changed`` if a file name, count, timestamp, size or any bar value differs.
    Staged and emptied months are excluded because reads never use their partition directories.
    """
    table = lake.table()
    stats = F.struct(*_AUDIT_COLUMNS)
    expected = table.index.entries.select(*layout.PARTITION, stats.alias("recorded"))
    actual = table.survey(skip_unreadable=True).select(
        *layout.PARTITION, stats.alias("found")
    )
    problem = (
        F.when(F.isnull("recorded"), "unrecorded")
        .when(F.isnull("recorded.files"), None)
        .when(F.isnull("found"), "missing")
        .when(F.col("recorded") != F.col("found"), "changed")
    )
    joined = expected.join(actual, list(layout.PARTITION), "full")
    count_cols = [
        F.col(f"{side}.n_bars").alias(f"n_{side}") for side in ("recorded", "found")
    ]
    results = joined.select(*layout.PARTITION, problem.alias("problem"), *count_cols)
    return results.dropna(subset="problem")


def leftovers(lake: Lake) -> DataFrame:
    """Return the ``path`` of each orphaned file or directory, for the storage owner to delete.

    No new read uses these: unused staging directories, compacted index parts, old ticker dimension
    versions, and the files of emptied months. Do not call this during a write, because uncommitted
    output also looks orphaned.
    """
    table, spark = lake.table(), lake.spark
    ticker_dirs = [
        f"{table.path}/{name}" for name in layout.list_ticker_dirs(spark, table.path)
    ]
    schema = schemas.record(layout.MONTH_COLUMNS, ticker=schemas.STRING)
    rows = read_exact_paths(
        spark, ticker_dirs, schema, metadata={"path": "file_path"}, basePath=table.path
    )
    empty_months = table.index.entries.where(F.col("n_bars") == 0)
    orphan_files = rows.distinct().join(
        empty_months, list(layout.PARTITION), "left_semi"
    )
    orphan_paths = orphan_files.select(percent_decode(F.col("path")).alias("path"))
    unused_paths = [[path] for path in table.leftovers() + lake.dims.unused_versions()]
    return orphan_paths.union(create_local_df(spark, unused_paths, orphan_paths.schema))


def preview_promotion(candidate: Lake, current: Lake) -> DataFrame:
    """Count the bars added, lost, unchanged and changed if ``candidate`` overwrote ``current``.

    Returns one row per candidate ticker-month. Bars are matched on timestamp, and duplicate
    timestamps within a lake count once.
    """
    values = F.struct(*schemas.BAR_VALUES.names)
    key_cols = (*layout.PARTITION, "timestamp")
    current_bars = current.scan_months(candidate.months()).select(
        *key_cols, values.alias("old")
    )
    candidate_bars = candidate.scan().select(*key_cols, values.alias("new"))
    old, new = F.col("old"), F.col("new")
    # Repartition by month, as writes do, so both aggregations share one shuffle and one sort.
    return (
        current_bars.unionByName(candidate_bars, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(current.spark), *layout.PARTITION)
        .groupBy(*key_cols)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .groupBy(*layout.PARTITION)
        .agg(
            F.count_if(old.isNull()).alias("n_added"),
            F.count_if(new.isNull()).alias("n_lost"),
            F.count_if(old == new).alias("n_same"),
            F.count_if(old != new).alias("n_changed"),
        )
    )


def compact(
    lake: Lake, target_path: str, file_rows: int = COMPACT_FILE_ROWS
) -> DataFrame:
    """Copy the bars to a new directory, partitioned by year and month only, and return the copy.

    Market-wide scans then open a few large files, each sorted by ticker and timestamp. Row counts
    from the index determine how many files of about ``file_rows`` each month needs, and each ticker
    is hashed to one of them. The copy stores each bar's ``revision`` as a column.
    """
    source = lake.scan()
    n_files = F.ceil(F.sum("n_bars") / file_rows).alias("n_files")
    bucket = F.pmod(F.xxhash64("ticker"), "n_files")
    sorted_bars = (
        join_lookup(
            source,
            lake.months().groupBy("year", "month").agg(n_files),
            ["year", "month"],
        )
        .repartition(get_shuffle_partitions(lake.spark), "year", "month", bucket)
        .drop("n_files")
        .withColumn("month", layout.zero_padded_month())
        .sortWithinPartitions("year", "month", "ticker", "timestamp", REVISION)
    )
    write_table(sorted_bars, target_path, partition_by=("year", "month"))
    compacted = read_or_empty(lake.spark, target_path, source.schema)
    n_indexed = lake.months().agg(F.zeroifnull(F.sum("n_bars"))).first()[0]
    n_stored = compacted.count()
    # Counting the source reopens all its files, so only do it if the index count does not match.
    if n_stored != n_indexed:
        check_row_count("compaction", read=source.count(), stored=n_stored)
    return compacted
