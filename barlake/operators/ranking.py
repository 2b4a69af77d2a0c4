"""Exact row numbers and ranks for tables and groups too large for one task to sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.literals import array_literal
from barlake.operators.joins import join_lookup
from barlake.session import get_max_group_rows
from barlake.storage import checkpoint_to_storage

SortOrder = Sequence[Column | str]


def exceeds_single_task(df: DataFrame) -> bool:
    """Return whether a group the size of ``df`` must be split across tasks."""
    return df.count() > get_max_group_rows(df.sparkSession)


def _range_partition_with_ids(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into range partitions of similar size, with consecutive ``_id`` values within each."""
    return checkpoint_to_storage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. Only one summary row per partition is collected to the driver.
    """
    partitioned = _range_partition_with_ids(df, order_by)
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_position = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_position - first_id
        next_position += row_count
    position = F.col("_id") + F.get(array_literal(offsets, "bigint"), "_range")
    return partitioned.withColumn(output_col, position).drop("_range", "_id")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, *, split: bool
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group by ``order_by``, and ``group_size``.

    ``split`` distributes each group across tasks, at the cost of a checkpoint and a join.
    """
    window = Window.partitionBy(*group_cols)
    if not split:
        rank = F.row_number().over(window.orderBy(*order_by)).cast("long")
        return df.withColumns({"rank": rank, "group_size": F.count("*").over(window)})
    partitioned = _range_partition_with_ids(df, [*group_cols, *order_by])
    row_count = F.count("*")
    offsets = partitioned.groupBy(*group_cols, "_range").agg(
        (F.sum(row_count).over(window.orderBy("_range")) - F.max("_id")).alias(
            "_shift"
        ),
        F.sum(row_count).over(window).alias("group_size"),
    )
    rank = (F.col("_id") + F.col("_shift")).alias("rank")
    return join_lookup(partitioned, offsets, [*group_cols, "_range"]).select(
        *df.columns, rank, "group_size"
    )


def with_mean_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    split: bool
) -> DataFrame:
    """Add the 1-based rank of ``value_col`` within each group, averaging the ranks of ties."""
    if not split:
        window = Window.partitionBy(*group_cols).orderBy(value_col)
        return df.withColumn(
            output_col, (F.rank().over(window) + F.count("*").over(window)) / 2
        )
    # Break ties by hash so that a heavily repeated value can span several range partitions.
    ranked = with_rank(df, group_cols, [value_col, F.xxhash64(*df.columns)], split=True)
    mean_ranks = ranked.groupBy(*group_cols, value_col).agg(
        ((F.min("rank") + F.max("rank")) / 2).alias(output_col)
    )
    return join_lookup(ranked.select(*df.columns), mean_ranks, [*group_cols, value_col])


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based ``position``.

    Spark limits each task to ``n`` rows per group before the shuffle, so groups can be any size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)
