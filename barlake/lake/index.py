"""Persistent index of a lake's ticker-months, used to plan and read without listing data files.

The index is a log of Parquet *parts* in which the latest entry for each month wins. A part is
written first and then committed atomically by creating an empty marker file. Delta parts contain
only the months that changed. They are periodically compacted into a full snapshot to limit the
number of parts a read has to open.
"""

import uuid
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barlake.errors import ConcurrentWriteError, SnapshotExpiredError
from barlake.lake.layout import PARTITION
from barlake.schemas import DATE, INT, LONG, STRING, TIMESTAMP, record
from barlake.storage import (
    list_dir,
    get_fs_and_path,
    read_exact_paths,
    write_marker,
    write_table,
)

# A month's bars are either in its partition directory (``files``) or staged (``stage``). A month
# known to be empty has neither. ``fetched_on`` is the date it was fetched from the vendor, if known.
# Bars are split-adjusted as of that date, or as of ``rebased_on`` if the lake has restated them.
ENTRY = record(
    ticker=STRING,
    year=INT,
    month=INT,
    n_bars=LONG,
    first_bar=TIMESTAMP,
    last_bar=TIMESTAMP,
    last_write=INT,
    n_bytes=LONG,
    digest=STRING,
    fetched_on=DATE,
    rebased_on=DATE,
    files=ArrayType(STRING),
    stage=STRING,
)

_VERSIONED_ENTRY = record(ENTRY, version=INT)
_WHOLE, _CHANGES = "whole", "changes"
_MAX_PARTS = 16


class Commit(NamedTuple):
    """A committed part, with the write number and digest of the latest batch at that version."""

    version: int = 0
    kind: str = _WHOLE
    write: int = 0
    batch_digest: str = "none"
    token: str = ""

    @classmethod
    def parse(cls, name: str) -> Self:
        version, kind, write, batch_digest, token = name.split("_")
        return cls(int(version), kind, int(write), batch_digest, token)

    @property
    def name(self) -> str:
        return f"{self.version:09}_{self.kind}_{self.write}_{self.batch_digest}_{self.token}"


@dataclass(frozen=True)
class MonthIndex:
    """An immutable view of the index as of when it was opened. Later commits are not visible."""

    spark: SparkSession
    folder: str
    commits: tuple[Commit, ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            spark, folder, _commits_since_last_snapshot(_read_commit_log(spark, folder))
        )

    @property
    def head(self) -> Commit:
        return self.commits[-1] if self.commits else Commit()

    @cached_property
    def entries(self) -> DataFrame:
        """The latest ``ENTRY`` per ticker-month. Ticker, year and month filters are pushed down."""
        df = self._read(self.commits)
        if len(self.commits) > 1:
            # Months are unique within a part, so every max_by picks the same entry.
            # Aggregating each column separately lets Spark prune the unused ones.
            latest_cols = [
                F.max_by(x, "version").alias(x) for x in ENTRY.names[len(PARTITION) :]
            ]
            df = df.groupBy(*PARTITION).agg(*latest_cols)
        return df.select(*ENTRY.names)

    def last_changes(self) -> DataFrame:
        """Return the entries written by the latest commit."""
        return self._read(self.commits[-1:]).drop("version")

    def as_of(self, write: int) -> Self:
        """Return the index as it was just before write ``write + 1``. 0 is the initial state."""
        if not 0 <= write <= self.head.write:
            raise ValueError(f"write must be from 0 to {self.head.write}, got {write}")
        log = [commit for commit in self._whole_log() if commit.write <= write]
        return replace(
            self, commits=self._still_stored(_commits_since_last_snapshot(log))
        )

    def written_after(self, write: int) -> DataFrame:
        """Return one ``ENTRY`` per later write and month written, including superseded entries."""
        log = [c for c in self._whole_log() if c.write > write and c.kind == _CHANGES]
        df = self._read(self._still_stored(tuple(log))).where(
            F.col("last_write") > write
        )
        latest_entry = F.max_by(F.struct(*ENTRY.names), "version").alias("entry")
        return df.groupBy(*PARTITION, "last_write").agg(latest_entry).select("entry.*")

    def after_write(self, entries: DataFrame, batch_digest: str) -> Self:
        """Commit a batch's entries, setting ``last_write`` to its 1-based write number.

        A batch with the same digest as the previous one is treated as a rerun and reuses its number.
        """
        write_number = self.head.write + (batch_digest != self.head.batch_digest)
        batch_entries = entries.withColumn("last_write", F.lit(write_number))
        commit_fields = {"write": write_number, "batch_digest": batch_digest}
        return self._folded()._publish(batch_entries, kind=_CHANGES, **commit_fields)

    def with_changes(self, entries: DataFrame) -> Self:
        """Commit metadata-only updates for unchanged bars, such as a new file location."""
        return self._folded()._publish(entries, kind=_CHANGES)

    def replaced_by(self, entries: DataFrame) -> Self:
        return self._publish(entries, kind=_WHOLE)

    def unused_parts(self) -> list[str]:
        """Return the paths of parts that were compacted into a later one or never committed."""
        active_names = {commit.name for commit in self.commits}
        part_names = list_dir(self.spark, f"{self.folder}/parts")
        return [
            f"{self.folder}/parts/{name}"
            for name in part_names
            if name not in active_names
        ]

    def _folded(self) -> Self:
        return (
            self if len(self.commits) < _MAX_PARTS else self.replaced_by(self.entries)
        )

    def _whole_log(self) -> list[Commit]:
        return [
            c
            for c in _read_commit_log(self.spark, self.folder)
            if c.version <= self.head.version
        ]

    def _still_stored(self, commits: tuple[Commit, ...]) -> tuple[Commit, ...]:
        part_names = set(list_dir(self.spark, f"{self.folder}/parts"))
        if expired_writes := [
            commit.write for commit in commits if commit.name not in part_names
        ]:
            raise SnapshotExpiredError(
                f"{self.folder} no longer has the entries of write {expired_writes[-1]}"
            )
        return commits

    def _read(self, commits: tuple[Commit, ...]) -> DataFrame:
        part_paths = [f"{self.folder}/parts/{commit.name}" for commit in commits]
        return read_exact_paths(self.spark, part_paths, _VERSIONED_ENTRY)

    def _publish(self, entries: DataFrame, **fields) -> Self:
        commit = self.head._replace(
            version=self.head.version + 1, token=uuid.uuid4().hex, **fields
        )
        part = entries.withColumn("version", F.lit(commit.version)).to(_VERSIONED_ENTRY)
        write_table(
            part.sortWithinPartitions(*PARTITION), f"{self.folder}/parts/{commit.name}"
        )
        if self.open(self.spark, self.folder).head != self.head or not self._claim(
            commit
        ):
            raise ConcurrentWriteError(
                f"another writer has changed {self.folder}; run again"
            )
        base_commits = () if commit.kind == _WHOLE else self.commits
        return replace(self, commits=(*base_commits, commit))

    def _claim(self, commit: Commit) -> bool:
        """Create the commit marker. On a version conflict, delete it and return False.

        Each writer checks the log after writing its marker, so at least one of two concurrent
        writers detects the conflict.
        """
        marker_path = f"{self.folder}/published/{commit.name}"
        write_marker(self.spark, marker_path)
        log = _read_commit_log(self.spark, self.folder)
        has_conflict = any(
            other.version == commit.version and other != commit for other in log
        )
        if has_conflict:
            fs, hadoop_path = get_fs_and_path(self.spark, marker_path)
            fs.delete(hadoop_path, False)
        return not has_conflict


def _read_commit_log(spark: SparkSession, folder: str) -> list[Commit]:
    return [Commit.parse(name) for name in list_dir(spark, f"{folder}/published")]


def _commits_since_last_snapshot(log: list[Commit]) -> tuple[Commit, ...]:
    start = max((i for i, commit in enumerate(log) if commit.kind == _WHOLE), default=0)
    return tuple(log[start:])
