"""Write-ahead journal that protects merged partitions while they overwrite the existing ones.

Spark overwrites a partition by deleting it and then moving the new one into place. A plain write
can be retried after a crash between those steps, but a merge would have lost the existing rows it
depends on. A merge therefore persists its result here first, and the next writer replays any entry
that was persisted but not published.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlake.storage import (
    list_dir,
    exists,
    get_fs_and_path,
    write_and_read_back,
    write_marker,
)

logger = logging.getLogger(__name__)

_READY, _PUBLISHED = "_READY", "_PUBLISHED"


@dataclass(frozen=True)
class Journal:
    """A journal in ``folder`` whose entries are replayed until ``publish`` succeeds.

    ``publish`` must be idempotent.
    """

    spark: SparkSession
    folder: str
    publish: Callable[[DataFrame], object]

    def commit(self, df: DataFrame) -> None:
        """Write ``df`` to a new journal entry, publish it, then delete the entry."""
        entry_path = f"{self.folder}/{uuid.uuid4().hex}"
        journaled_df = write_and_read_back(df, entry_path)
        write_marker(self.spark, f"{entry_path}/{_READY}")
        self.publish(journaled_df)
        # Delete the marker first so that a partially deleted entry is never replayed.
        for path in (f"{entry_path}/{_READY}", entry_path):
            fs, hadoop_path = get_fs_and_path(self.spark, path)
            fs.delete(hadoop_path, True)

    def recover(self) -> None:
        """Replay entries left by a crashed writer. They are marked as published, not deleted."""
        for name in list_dir(self.spark, self.folder):
            entry_path = f"{self.folder}/{name}"
            is_ready = exists(self.spark, f"{entry_path}/{_READY}")
            if is_ready and not exists(self.spark, f"{entry_path}/{_PUBLISHED}"):
                logger.warning("finishing the interrupted merge %s", entry_path)
                self.publish(self.spark.read.parquet(entry_path))
                write_marker(self.spark, f"{entry_path}/{_PUBLISHED}")
