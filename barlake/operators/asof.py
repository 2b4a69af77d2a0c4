"""A skew-tolerant as-of join on timestamps, for inputs of any size.

Both sides are unioned and sorted by ticker and time, and each left row takes the last preceding
right row, which avoids a many-to-many join. To spread a hot ticker across tasks, both sides are
range-partitioned on the sort key, using bounds sampled from both to give roughly equal ranges. A
range that starts within a ticker also receives that ticker's last right row from earlier ranges.
Each row is shuffled once, and only the range bounds, a few per shuffle partition, are collected to
the driver. A forward join works the same way with time reversed.

Duplicate left rows land in the same range, so deduplicating them needs no extra shuffle. They are
deduplicated up front only if the sample shows a heavily duplicated row, using an aggregate that
reduces them map-side.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.literals import array_literal, create_local_df
from barlake.operators.joins import filter_tickers
from barlake.operators.series import cumulative_window
from barlake.schemas import BOOLEAN, INT, LONG, STRING, record
from barlake.session import get_max_group_rows, get_shuffle_partitions
from barlake.storage import cached

# ``tie`` allows a range bound to fall between left rows with the same timestamp.
_SORT_KEY_SCHEMA = record(ticker=STRING, time=LONG, comes_last=BOOLEAN, tie=LONG)

# Ranges are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_RANGES_PER_TASK = 4
_SAMPLES_PER_GROUP = 32

# A row sampled more often than this has too many duplicates to send to a single task.
_MAX_SAMPLES_PER_KEY = _SAMPLES_PER_GROUP // 8


def asof_join_by_time(
    left: DataFrame,
    right: DataFrame,
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    tolerance: timedelta | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join each left row to its ticker's latest right row at or before its timestamp.

    With ``forward``, match the earliest right row at or after it instead. ``strict`` excludes equal
    timestamps, and ``tolerance`` limits the time difference. All values come from the matched row,
    including nulls. A left row with no match, timestamp or ticker gets nulls. ``right`` must be
    unique by ticker and time, and share no column name with ``left`` other than ``ticker``. With
    ``distinct``, left rows are deduplicated on all columns.
    """
    if shared_columns := set(left.columns) & set(right.columns) - {"ticker"}:
        raise ValueError(f"both sides have the columns {sorted(shared_columns)}")
    sign = -1 if forward else 1
    valid_right_df = right.dropna(subset=["ticker", right_time_col])
    tiebreaker = F.xxhash64(*left.columns)
    keyed_left_df = _pack_with_sort_key(
        left, "left", left_time_col, not strict, tiebreaker, sign=sign
    )
    keyed_right_df = _pack_with_sort_key(
        valid_right_df, "right", right_time_col, strict, sign=sign
    )
    with cached(_sample_keys(keyed_left_df, keyed_right_df)) as sample_df:
        if distinct and _has_hot_keys(sample_df):
            keyed_left_df = _pack_with_sort_key(
                left.distinct(),
                "left",
                left_time_col,
                not strict,
                tiebreaker,
                sign=sign,
            )
            sample_df = sample_df.distinct()
        bounds = compute_range_bounds(sample_df)

    # Only tickers split across ranges need boundary rows. The filter is pushed down to ``right``.
    split_right_df = filter_tickers(
        valid_right_df, {bound["ticker"] for bound in bounds} - {None}
    )
    keyed_split_df = _pack_with_sort_key(
        split_right_df, "right", right_time_col, strict, sign=sign
    )
    keyed_left_df, keyed_right_df, keyed_split_df = (
        df.withColumn("range", range_partition_id(bounds))
        for df in (keyed_left_df, keyed_right_df, keyed_split_df)
    )
    union_df = keyed_left_df.unionByName(
        keyed_right_df.union(_replicate_boundary_rows(keyed_split_df, bounds)),
        allowMissingColumns=True,
    )
    # Drop the tiebreaker now that ranges are assigned, as it would bloat each shuffled row.
    merged_df = union_df.select(
        "key.ticker", "range", "key.time", "key.comes_last", "left", "right"
    )

    sort_columns = (
        ["time", "comes_last", "left"] if distinct else ["time", "comes_last"]
    )
    window = Window.partitionBy("ticker", "range").orderBy(*sort_columns)
    is_duplicate = (
        F.col("left").eqNullSafe(F.lag("left").over(window))
        if distinct
        else F.lit(False)
    )
    match = F.last("right", ignorenulls=True).over(cumulative_window(window))
    matched_df = merged_df.withColumns({"match": match, "is_copy": is_duplicate}).where(
        F.col("left").isNotNull() & ~F.col("is_copy")
    )
    if tolerance is not None:
        gap_micros = F.col("time") - sign * F.unix_micros(
            F.col("match")[right_time_col]
        )
        is_within_tolerance = gap_micros <= tolerance // timedelta(microseconds=1)
        matched_df = matched_df.withColumn(
            "match", F.when(is_within_tolerance, F.col("match"))
        )
    return matched_df.select("ticker", "left.*", "match.*")


def compute_range_bounds(sample_df: DataFrame) -> list[dict]:
    """Return the ascending bounds that split the sampled keys into ranges of equal size."""
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(sample_df.sparkSession)
    partitioned_df = sample_df.repartitionByRange(n_ranges, "key")
    min_keys = (
        partitioned_df.groupBy(F.spark_partition_id()).agg(F.min("key")).collect()
    )
    return [key.asDict() for _, key in sorted(min_keys)[1:]]


def range_partition_id(bounds: list[dict]) -> Column:
    """Return the row's range id: the number of bounds at or before its ``key``, by binary search."""
    bounds_array = array_literal(bounds, _SORT_KEY_SCHEMA.simpleString())
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        is_bound_reached = F.get(bounds_array, index + step - 1) <= F.col("key")
        return F.when(is_bound_reached, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _pack_with_sort_key(
    df: DataFrame,
    side: str,
    time_col: str,
    sorts_last: bool,
    tiebreaker: Column | int = 0,
    sign: int = 1,
) -> DataFrame:
    key = F.struct(
        "ticker", sign * F.unix_micros(time_col), F.lit(sorts_last), F.lit(tiebreaker)
    ).cast(_SORT_KEY_SCHEMA)
    return df.select(key.alias("key"), F.struct(*df.drop("ticker").columns).alias(side))


def _sample_keys(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Sample the same fraction of sort keys from each side.

    Left rows are sampled independently, so that duplicates show up in the sample. Right rows are
    sampled by key hash, a filter that Spark can push below any aggregate that deduplicated them.
    """
    sample_interval = max(
        get_max_group_rows(left_df.sparkSession) // _SAMPLES_PER_GROUP, 1
    )
    right_sample_df = right_df.select("key").where(
        F.pmod(F.xxhash64("key"), sample_interval) == 0
    )
    return (
        left_df.select("key")
        .sample(fraction=1 / sample_interval, seed=0)
        .union(right_sample_df)
    )


def _has_hot_keys(sample_df: DataFrame) -> bool:
    return (
        not sample_df.groupBy("key")
        .count()
        .where(F.col("count") > _MAX_SAMPLES_PER_KEY)
        .isEmpty()
    )


def _replicate_boundary_rows(right_df: DataFrame, bounds: list[dict]) -> DataFrame:
    """Replicate each range's last right row to the later ranges of its ticker that need it."""
    last_range_by_ticker = {
        bound["ticker"]: range_id for range_id, bound in enumerate(bounds, start=1)
    }
    last_ranges_df = create_local_df(
        right_df.sparkSession,
        last_range_by_ticker.items(),
        record(ticker=STRING, last=INT),
    )
    latest_row = F.max_by(F.struct("key", "right"), "key.time").alias("row")
    next_range = F.lead("range").over(Window.partitionBy("ticker").orderBy("range"))
    return (
        right_df.join(
            F.broadcast(last_ranges_df), F.col("key.ticker") == F.col("ticker")
        )
        .groupBy("ticker", "last", "range")
        .agg(latest_row)
        .withColumn("until", F.coalesce(next_range, "last"))
        .where(F.col("until") > F.col("range"))
        .select(
            "row.*", F.explode(F.sequence(F.col("range") + 1, "until")).alias("range")
        )
    )
