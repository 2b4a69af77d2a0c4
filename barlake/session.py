"""Spark session configuration helpers and recommended settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.barlake.maxGroupRows"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Large enough for twenty years of 24/7 hourly bars, so typical tickers are never split.
DEFAULT_MAX_GROUP_ROWS = 200_000

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs share early stages, whose generated code would be evicted from the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "barlake") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Jobs do not require them."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to sort in one task; larger groups are split."""
    limit = int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))
    if limit < 1:
        raise ValueError(f"{MAX_GROUP_ROWS_KEY} must be positive, got {limit}")
    return limit


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or a fallback based on the number of cores.

    A cluster may still be scaling up, so its fallback is never below Spark's default.
    """
    for conf_key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        _SHUFFLE_PARTITIONS_KEY,
    ):
        if configured := spark.conf.get(conf_key, None):
            return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
