"""Read landed files as a stream, and replay a stored table as a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barlake.session import get_shuffle_partitions, using_settings
from barlake.storage import (
    STANDARD_TIMESTAMPS,
    get_fs_and_path,
    escape_glob_path,
    new_shared_path,
    write_table,
)

StreamJob = Callable[[DataFrame], DataStreamWriter]


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files from ``path`` recursively, passing ``options`` to the file source."""
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(escape_glob_path(path), recursiveFileLookup=True)


def catch_up(stream_df: DataFrame, jobs: Sequence[StreamJob]) -> None:
    """Resume the jobs from their checkpoints, process all available data, and stop."""
    spark = stream_df.sparkSession
    # A stream keeps its initial shuffle partition count and never coalesces small partitions.
    shuffle_conf = {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))}
    queries = []
    try:
        with using_settings(spark, STANDARD_TIMESTAMPS | shuffle_conf):
            for job in jobs:
                queries.append(job(stream_df).trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    df: DataFrame,
    arrival_order: Column,
    jobs: Sequence[StreamJob],
    deliveries: int = 3,
    ending: DataFrame | None = None,
) -> None:
    """Replay ``df`` as ``deliveries`` roughly equal batches, ordered by numeric ``arrival_order``.

    The batches land one at a time in a new directory and the jobs run after each, as they would on
    a schedule. Each is therefore one micro-batch, with a restart in between. The rows of ``ending``
    are appended to the last batch.
    """
    spark = df.sparkSession
    probabilities = [i / deliveries for i in range(1, deliveries + 1)]
    quantiles = df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_column = sum(
        [(arrival_order > quantile).cast("int") for quantile in quantiles[:-1]],
        F.lit(0),
    )
    staging_dir = new_shared_path(spark, "deliveries")
    batched_df = df.withColumn("delivery", batch_column)
    if ending is not None:
        batched_df = batched_df.unionByName(
            ending.withColumn("delivery", F.lit(deliveries - 1))
        )
    write_table(batched_df, staging_dir, partition_by=["delivery"])
    landing_dir = new_shared_path(spark, "landing")
    fs, landing_path = get_fs_and_path(spark, landing_dir)
    fs.mkdirs(landing_path)
    for batch_index in range(deliveries):
        _, source_path = get_fs_and_path(spark, f"{staging_dir}/delivery={batch_index}")
        if fs.exists(source_path):
            if not fs.rename(source_path, landing_path.suffix(f"/{batch_index}")):
                raise OSError(f"could not land {source_path} in {landing_dir}")
            catch_up(read_file_stream(spark, landing_dir, df.schema), jobs)
