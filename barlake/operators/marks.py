"""Point-in-time reference prices and post-trade markouts for trades."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import exchange_date, utc_date
from barlake.operators.asof import asof_join_by_time
from barlake.operators.bars import deduplicate_bars, filter_priced_bars
from barlake.operators.resample import filter_valid_trades
from barlake.operators.splits import with_split_factor

_TRADE_COLUMNS = ("trade_id", "ticker", "timestamp", "price")


def mark_trades(
    trades: DataFrame,
    bars: DataFrame,
    splits: DataFrame,
    *,
    bar_length: timedelta = timedelta(hours=1),
    max_age: timedelta | None = None,
) -> DataFrame:
    """Join each valid trade to the latest valid close of a bar that ended at or before the trade.

    ``bar_time`` is the start of that bar. Closes are split-adjusted up to their ``fetched_at`` but
    trade prices are unadjusted, so ``reference_price`` restates the close on the share basis of the
    trade date. ``price_ratio`` is ``price / reference_price``. All three are null if there is no
    such bar, or if it ended more than ``max_age`` before the trade.
    """
    closes = _get_bar_closes(bars, bar_length)
    joined = asof_join_by_time(
        _select_valid_trades(trades),
        closes,
        "timestamp",
        "bar_end",
        tolerance=max_age,
        distinct=True,
    )
    with_reference = _with_reference_price(joined, splits, bar_length)
    return with_reference.withColumn(
        "price_ratio", F.try_divide("price", "reference_price")
    )


def mark_out_trades(
    trades: DataFrame,
    bars: DataFrame,
    splits: DataFrame,
    horizon: timedelta,
    *,
    bar_length: timedelta = timedelta(hours=1),
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Join each valid trade to the first valid close at least ``horizon`` after it.

    ``bar_time`` and ``reference_price`` are as in :func:`mark_trades`, so a split within the
    horizon does not affect the result. ``markout`` is the buyer's return as a fraction of the trade
    price. All three are null if there is no such close, or none within ``max_wait`` of the horizon.
    """
    with_due_time = _select_valid_trades(trades).withColumn(
        "due", _shift_timestamp(horizon)
    )
    closes = _get_bar_closes(bars, bar_length)
    joined = asof_join_by_time(
        with_due_time,
        closes,
        "due",
        "bar_end",
        forward=True,
        tolerance=max_wait,
        distinct=True,
    )
    with_reference = _with_reference_price(joined, splits, bar_length)
    return with_reference.withColumn(
        "markout", F.col("reference_price") / F.col("price") - 1
    )


def _select_valid_trades(trades: DataFrame) -> DataFrame:
    """Select the valid trades, leaving deduplication to the as-of join."""
    return filter_valid_trades(trades).select(*_TRADE_COLUMNS)


def _shift_timestamp(offset: timedelta, time_col: str = "timestamp") -> Column:
    return F.timestamp_micros(
        F.unix_micros(time_col) + offset // timedelta(microseconds=1)
    )


def _get_bar_closes(bars: DataFrame, bar_length: timedelta) -> DataFrame:
    return deduplicate_bars(filter_priced_bars(bars)).select(
        "ticker",
        _shift_timestamp(bar_length).alias("bar_end"),
        "close",
        utc_date("fetched_at").alias("fetched_on"),
    )


def _with_reference_price(
    joined: DataFrame, splits: DataFrame, bar_length: timedelta
) -> DataFrame:
    traded_on = exchange_date("timestamp")
    fetched_on = F.col("fetched_on")
    factor = F.col("factor")
    date_range = {
        "after": F.least(traded_on, fetched_on),
        "through": F.greatest(traded_on, fetched_on),
    }
    close = F.col("close")
    reference_price = F.when(traded_on >= fetched_on, close * factor).otherwise(
        close / factor
    )
    with_factor = with_split_factor(joined, splits, **date_range)
    bar_time = _shift_timestamp(-bar_length, "bar_end").alias("bar_time")
    return with_factor.select(
        *_TRADE_COLUMNS, bar_time, reference_price.alias("reference_price")
    )
