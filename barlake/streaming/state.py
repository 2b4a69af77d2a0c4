"""Table-backed streaming state, where a micro-batch reads and writes only the affected buckets."""

import json
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.schemas import LONG, record
from barlake.storage import read_partitions, read_text, write_table, write_text

BUCKET = "bucket"


@dataclass(frozen=True)
class StateTable:
    """A bucketed table with the given ``schema``, stored under ``folder``.

    Each bucket is double-buffered across two slot directories. A batch writes to the inactive
    slots, then commits atomically by overwriting the older of two small manifests. A failed batch
    therefore has no effect, a replayed batch is skipped, and directories do not accumulate.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def has_taken(self, batch_id: int) -> bool:
        return self._manifest()["batch"] >= batch_id

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default), including the ``bucket`` column."""
        slots = dict(self._manifest()["slots"])
        selected_buckets = slots if buckets is None else slots.keys() & buckets
        partition_dirs = [
            f"slot={slots[bucket]}/{BUCKET}={bucket}" for bucket in selected_buckets
        ]
        schema = record(self.schema, **{BUCKET: LONG})
        return read_partitions(
            self.spark, f"{self.folder}/rows", partition_dirs, schema
        )

    def update(
        self,
        batch_id: int,
        buckets: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``buckets`` by applying ``transform``, which must not leave any of them empty."""
        manifest = self._manifest()
        if manifest["batch"] >= batch_id or not buckets:
            return
        slots = dict(manifest["slots"])
        slots |= {bucket: 1 - slots.get(bucket, 1) for bucket in buckets}
        slot_col = (
            F.col(BUCKET)
            .isin([bucket for bucket in buckets if slots[bucket]])
            .cast("int")
        )
        rows = transform(self.read(buckets)).select(
            *self.schema.names, BUCKET, slot_col.alias("slot")
        )
        rebalanced = rows.hint("rebalance", BUCKET)
        path = f"{self.folder}/rows"
        write_table(rebalanced, path, mode="overwrite", partition_by=["slot", BUCKET])

        version = manifest["version"] + 1
        new_manifest = {
            "version": version,
            "batch": batch_id,
            "slots": sorted(slots.items()),
        }
        write_text(self.spark, self._manifest_path(version), json.dumps(new_manifest))

    def _manifest(self) -> dict:
        """Return the latest manifest, ignoring partially written ones."""
        manifests = [{"version": 0, "batch": -1, "slots": []}]
        for version in (0, 1):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    json.loads(read_text(self.spark, self._manifest_path(version)))
                )
        return max(manifests, key=lambda manifest: manifest["version"])

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifest-{version % 2}.json"


def with_ticker_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64("ticker"), n_buckets))


def collect_bucket_ids(rows: DataFrame) -> list[int]:
    return [bucket for (bucket,) in rows.select(BUCKET).distinct().collect()]
