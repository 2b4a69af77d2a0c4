"""Normalise and deduplicate vendor bars, and derive closes and returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import (
    exchange_date,
    timestamp_from_millis,
    time_sort_key,
    utc_month_start,
)
from barlake.functions.numbers import holds, is_positive, nan_to_null
from barlake.operators.series import Series

BAR_KEY = ("ticker", "timestamp")

# The version column that identifies the latest duplicate among bars read from a lake.
REVISION = "revision"


def normalise_bars(vendor_bars_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast vendor bars to the bar schema, parsing timestamps and nulling NaN. No row is dropped."""
    timestamp = timestamp_from_millis(F.col("timestamp").try_cast("long"))
    return vendor_bars_df.select(
        "ticker", timestamp.alias("timestamp"), *cast_bar_values(), *keep
    )


def cast_bar_values() -> list[Column]:
    """Cast the numeric bar columns to their declared types. NaN and failed casts become null."""
    columns = []
    for field in schemas.BAR_VALUES:
        value = F.col(field.name).try_cast(field.dataType)
        is_double = field.dataType == schemas.DOUBLE
        columns.append((nan_to_null(value) if is_double else value).alias(field.name))
    return columns


def has_key() -> Column:
    """Check that a bar has the non-empty ticker and the timestamp required to store it."""
    return holds(F.col("ticker") != "") & F.col("timestamp").isNotNull()


def filter_timestamped_bars(bars_df: DataFrame) -> DataFrame:
    return bars_df.where(F.col("timestamp").isNotNull())


def filter_priced_bars(bars_df: DataFrame) -> DataFrame:
    """Keep bars with a timestamp and a finite, positive close."""
    return filter_timestamped_bars(bars_df).where(is_positive("close"))


def arrival_order(bars_df: DataFrame) -> Column:
    """Return the column that orders duplicate bars: ``revision`` in a lake, otherwise ``seq``.

    If neither is present, fall back to a row hash, which is arbitrary but deterministic.
    """
    for name in (REVISION, "seq"):
        if name in bars_df.columns:
            return F.col(name)
    return F.xxhash64(*bars_df.columns)


def deduplicate_bars(bars_df: DataFrame, precedence: Column | None = None) -> DataFrame:
    """Keep one whole row per ticker and timestamp: the last to arrive, or highest ``precedence``.

    This uses an aggregate, so duplicates are reduced to one row per task before the shuffle.
    """
    precedence = arrival_order(bars_df) if precedence is None else precedence
    value_columns = [name for name in bars_df.columns if name not in BAR_KEY]
    aggregations = [F.max_by(name, precedence).alias(name) for name in value_columns]
    return filter_timestamped_bars(bars_df).groupBy(*BAR_KEY).agg(*aggregations)


def has_consistent_ohlc() -> Column:
    """Check that open and close are both between low and high, inclusive."""
    low, high = F.col("low"), F.col("high")
    return F.col("open").between(low, high) & F.col("close").between(low, high)


def get_consistent_bars(bars_df: DataFrame) -> DataFrame:
    """Filter to bars with consistent OHLC prices, then keep the latest version of each."""
    return deduplicate_bars(
        bars_df.where(is_positive("low") & is_positive("high") & has_consistent_ohlc())
    )


def ohlc_series(bars_df: DataFrame) -> Series:
    """Build a time series of consistent OHLC prices for each ticker."""
    columns = (*BAR_KEY, *schemas.PRICE_COLUMNS)
    return Series.of(
        bars_df, deduplicate=lambda df: get_consistent_bars(df).select(*columns)
    )


def close_series(bars_df: DataFrame, keep: Sequence[str] = ()) -> Series:
    """Build a deduplicated time series of valid closes per ticker, plus any ``keep`` columns."""
    columns = (*BAR_KEY, "close", *keep)
    return Series.of(
        bars_df,
        deduplicate=lambda df: deduplicate_bars(filter_priced_bars(df)).select(
            *columns
        ),
    )


def sort_by_time(bars_df: DataFrame) -> DataFrame:
    return bars_df.orderBy("timestamp", "ticker")


def get_earliest_bars(bars_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` earliest bars across all tickers, with a 1-based ``position``."""
    sort_columns = ["timestamp", "ticker", arrival_order(bars_df)]
    earliest_df = filter_timestamped_bars(bars_df).orderBy(*sort_columns).limit(n)
    # The unpartitioned window only processes the n rows left after the limit.
    position = F.row_number().over(Window.orderBy(*sort_columns))
    return earliest_df.select(position.alias("position"), *schemas.BAR.names)


def daily_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. The number of days bounds the partition size."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def lagged_return(window: WindowSpec, n: int = 1) -> Column:
    """Compute the simple return relative to the close ``n`` rows earlier."""
    return F.col("close") / F.lag("close", n).over(window) - 1


def _get_last_closes(bars_df: DataFrame, period: Column) -> DataFrame:
    keyed_df = filter_priced_bars(bars_df).withColumn(
        "order", time_sort_key("timestamp", arrival_order(bars_df))
    )
    return keyed_df.groupBy("ticker", period).agg(
        F.max_by("close", "order").alias("close")
    )


def daily_closes(bars_df: DataFrame) -> DataFrame:
    """Return the last valid ``close`` per ticker and ``trade_date`` in the exchange time zone."""
    return _get_last_closes(bars_df, exchange_date("timestamp").alias("trade_date"))


def daily_series(closes_df: DataFrame) -> Series:
    return Series.bounded(closes_df, "trade_date")


def daily_returns(closes_df: DataFrame) -> DataFrame:
    """Compute ``daily_return`` from each ticker's previous close, regardless of date gaps."""
    returns_df = closes_df.select(
        "ticker", "trade_date", lagged_return(daily_window()).alias("daily_return")
    )
    return returns_df.where(F.col("daily_return").isNotNull())


def monthly_returns(bars_df: DataFrame) -> DataFrame:
    """Compute ``monthly_return`` per ticker and UTC month, if the previous month has a close."""
    closes_df = _get_last_closes(
        bars_df, utc_month_start("timestamp").alias("month_start")
    )
    monthly_window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(monthly_window) == F.add_months(
        "month_start", -1
    )
    monthly_return = F.when(is_consecutive, lagged_return(monthly_window)).alias(
        "monthly_return"
    )
    return closes_df.select("ticker", "month_start", monthly_return).where(
        F.col("monthly_return").isNotNull()
    )


def traded_days(bars_df: DataFrame) -> DataFrame:
    """Return each distinct ticker and ``trade_date`` that has a bar, regardless of its prices."""
    trade_date = exchange_date("timestamp").alias("trade_date")
    return filter_timestamped_bars(bars_df).select("ticker", trade_date).distinct()
