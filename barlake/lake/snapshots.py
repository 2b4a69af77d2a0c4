"""Versioned table snapshots with atomic overwrite."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.storage import list_dir, read_exact_paths, write_marker, write_table


@dataclass(frozen=True)
class SnapshotStore:
    """A table whose versions are each written to a new directory and committed with a marker.

    The latest marker identifies the current version. Older versions are retained, so in-progress
    reads are unaffected.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def latest(self) -> str | None:
        """Return the current version's name, which is prefixed with its label and an underscore."""
        return max(self._completed(), default=None)

    def read(self, version: str | None = None) -> DataFrame:
        """Read a version, by default the current one. Return an empty DataFrame if there is none."""
        version = version or self.latest()
        paths = [f"{self.folder}/snapshots/{version}"] if version else []
        return read_exact_paths(self.spark, paths, self.schema)

    def prepare(self, rows: DataFrame, label: str | None = None) -> str:
        """Write an uncommitted version and return its name. Labels must increase, as the default does."""
        version = f"{label or format(len(self._completed()), '09')}_{uuid.uuid4().hex}"
        write_table(rows, f"{self.folder}/snapshots/{version}")
        return version

    def publish(self, version: str) -> None:
        write_marker(self.spark, f"{self.folder}/completed/{version}")

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        self.publish(self.prepare(rows, label))

    def unused_versions(self) -> list[str]:
        """Return the paths of all versions except the current one."""
        names = set(list_dir(self.spark, f"{self.folder}/snapshots")) - {self.latest()}
        return [f"{self.folder}/snapshots/{name}" for name in sorted(names)]

    def _completed(self) -> list[str]:
        return list_dir(self.spark, f"{self.folder}/completed")
