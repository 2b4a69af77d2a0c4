"""Aggregate trades into OHLCV bars, and resample bars to wider intervals.

Both use *partial bars*, intermediate aggregates that store the VWAP numerator and denominator
separately as ``notional`` and ``priced_volume``. Partial bars merge exactly, so multiple widths
can be rolled up from one fine-grained aggregate instead of each being computed from the full input.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import DAY_SECONDS, time_sort_key, utc_date
from barlake.functions.numbers import is_finite, is_positive, sum_or_zero
from barlake.functions.widths import HOURLY, BarInterval
from barlake.operators.bars import BAR_KEY, get_consistent_bars

TRADE_COLUMNS = ("trade_id", "ticker", "timestamp", "price", "size")


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a finite, positive price and a positive size. Does not deduplicate."""
    return trades.where(is_positive("price") & (F.col("size") > 0))


def deduplicate_valid_trades(trades: DataFrame) -> DataFrame:
    """Return the distinct valid trades. Rows sharing a ``trade_id`` are assumed to be identical."""
    return filter_valid_trades(trades).select(*TRADE_COLUMNS).distinct()


def trade_order() -> Column:
    return time_sort_key("timestamp", "trade_id")


def trade_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce a group of trades to a partial bar."""
    shares = F.col("size").cast("double")
    return [
        F.min_by("price", trade_order()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", trade_order()).alias("close"),
        F.sum(shares).alias("volume"),
        F.sum(shares).alias("priced_volume"),
        F.sum(shares * F.col("price")).alias("notional"),
        F.count("*").alias("transactions"),
    ]


def merge_aggregates(
    open_order_col: str = "timestamp", close_order_col: str = "timestamp"
) -> list[Column]:
    """Return the aggregate expressions that merge partial bars.

    The open is taken at the minimum ``open_order_col``, the close at the maximum ``close_order_col``.
    """
    additive_cols = ("volume", "priced_volume", "notional", "transactions")
    return [
        F.min_by("open", open_order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_order_col).alias("close"),
        *[sum_or_zero(name).alias(name) for name in additive_cols],
    ]


def finalise_bars(partial_bars: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the VWAP of each partial bar and select ``keys`` and the bar value columns."""
    vwap = F.try_divide("notional", "priced_volume")
    return partial_bars.withColumn("vwap", vwap).select(
        *keys, *schemas.BAR_VALUES.names
    )


def build_bars(trades: DataFrame, width: BarInterval = HOURLY) -> DataFrame:
    """Build one bar per ticker and non-empty time bucket, timestamped at the bucket's start."""
    return finalise_bars(_bucket_trades(trades, width), *BAR_KEY)


def resample_bars(bars: DataFrame, width: BarInterval) -> DataFrame:
    """Resample consistent bars to ``width``, excluding invalid volumes and VWAPs from the sums."""
    return finalise_bars(_bucket_bars(bars, width), *BAR_KEY)


def build_bars_at_widths(trades: DataFrame, widths: Sequence[BarInterval]) -> DataFrame:
    """Like :func:`build_bars` for several widths, labelled by ``timespan`` and ``multiplier``."""
    return _roll_up(lambda width: _bucket_trades(trades, width), widths)


def resample_to_widths(bars: DataFrame, widths: Sequence[BarInterval]) -> DataFrame:
    """Like :func:`resample_bars` for several widths, labelled by ``timespan`` and ``multiplier``."""
    return _roll_up(lambda width: _bucket_bars(bars, width), widths)


def session_bars(hourly_bars: DataFrame, market_days: DataFrame) -> DataFrame:
    """Build one bar per ticker and session from the hourly bars overlapping regular trading hours."""
    lower_bound = F.col("open_at") - timedelta(hours=1)
    utc_days = F.explode(F.sequence(utc_date(lower_bound), utc_date("close_at")))
    # Safe to broadcast: the calendar has one row per date, regardless of the number of bars.
    sessions = F.broadcast(market_days.withColumn("utc_day", utc_days))
    overlaps_session = (F.col("timestamp") > lower_bound) & (
        F.col("timestamp") < F.col("close_at")
    )
    merged = (
        _to_partial_bars(hourly_bars)
        .withColumn("utc_day", utc_date("timestamp"))
        .join(sessions, "utc_day")
        .where(overlaps_session)
        .groupBy("ticker", "session_date")
        .agg(F.count("*").alias("n_bars"), *merge_aggregates())
    )
    return finalise_bars(merged, "ticker", "session_date", "n_bars")


def _to_partial_bars(bars: DataFrame) -> DataFrame:
    volume = F.when(is_positive("volume"), F.col("volume"))
    priced_volume = F.when(is_finite("vwap"), volume)
    notional = priced_volume * F.col("vwap")
    return get_consistent_bars(bars).withColumns(
        {"volume": volume, "priced_volume": priced_volume, "notional": notional}
    )


def _aggregate_by_bucket(
    df: DataFrame, width: BarInterval, aggregates: list[Column]
) -> DataFrame:
    buckets = df.groupBy("ticker", width.start_of("timestamp").alias("start")).agg(
        *aggregates
    )
    return buckets.withColumnRenamed("start", "timestamp")


def _bucket_trades(trades: DataFrame, width: BarInterval) -> DataFrame:
    return _aggregate_by_bucket(
        deduplicate_valid_trades(trades), width, trade_aggregates()
    )


def _bucket_bars(bars: DataFrame, width: BarInterval) -> DataFrame:
    return _aggregate_by_bucket(_to_partial_bars(bars), width, merge_aggregates())


def _roll_up(
    build_partial_bars: Callable[[BarInterval], DataFrame],
    widths: Sequence[BarInterval],
) -> DataFrame:
    """Aggregate once at the greatest common divisor of ``widths`` and a day, then roll up to each."""
    if not widths:
        raise ValueError("at least one bar width is needed")
    base_width = BarInterval(
        "second", math.gcd(DAY_SECONDS, *[width.grid_seconds for width in widths])
    )
    target_buckets = [
        F.struct(
            F.lit(width.timespan).alias("timespan"),
            F.lit(width.multiplier).alias("multiplier"),
            width.start_of("timestamp").alias("start"),
        )
        for width in dict.fromkeys(widths)
    ]
    group_cols = ("timespan", "multiplier", "ticker")
    merged = (
        build_partial_bars(base_width)
        .select("*", F.inline(F.array(*target_buckets)))
        .groupBy(*group_cols, "start")
        .agg(*merge_aggregates())
    )
    return finalise_bars(merged, *group_cols, F.col("start").alias("timestamp"))
