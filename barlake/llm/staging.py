"""Staging tables in shared storage, which truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlake.session import using_settings
from barlake.storage import get_fs_and_path, new_shared_path

Stage = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _written(df: DataFrame, path: str) -> DataFrame:
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a staging table that is retained, for results that are read lazily."""
    return _written(df, new_shared_path(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that stages DataFrames in a temporary directory, deleted on exit."""
    scratch_dir = new_shared_path(spark, purpose)
    try:
        yield lambda df: _written(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        fs, path = get_fs_and_path(spark, scratch_dir)
        fs.delete(path, True)


def stage_bucketed_table(
    df: DataFrame, purpose: str, key: str, n_buckets: int
) -> DataFrame:
    """Like ``stage_table``, but bucketed so joins and aggregations on ``key`` do not shuffle it.

    Spark reads bucketing metadata only from its catalog, so the table is registered temporarily
    and its entry is dropped as soon as it is resolved.
    """
    spark = df.sparkSession
    table_name = f"barlake_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(n_buckets, key)
    with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_shared_path(spark, purpose),
            compression="zstd",
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
