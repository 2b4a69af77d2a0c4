"""Data quality checks for invalid bars, price spikes, stale prices and mismatches between feeds."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import (
    HOUR_SECONDS,
    exchange_date,
    hour_start,
    timestamp_from_millis,
    utc_date,
)
from barlake.functions.numbers import (
    exceeds,
    falls_below,
    holds,
    is_finite,
    is_positive,
)
from barlake.operators.bars import (
    BAR_KEY,
    deduplicate_bars,
    has_consistent_ohlc,
    normalise_bars,
)
from barlake.operators.joins import join_lookup
from barlake.operators.resample import deduplicate_valid_trades
from barlake.operators.series import Series
from barlake.operators.splits import with_split_factor


def _row_rejection_reason() -> Column:
    """Return the first row-level check that a vendor bar fails, or null if it passes them all."""
    has_key = (F.col("ticker") != "") & timestamp_from_millis("timestamp").isNotNull()
    has_valid_prices = reduce(and_, map(is_positive, schemas.PRICE_COLUMNS))
    return (
        F.when(~holds(has_key), "no_key")
        .when(F.col("timestamp") % (HOUR_SECONDS * 1000) != 0, "off_hour")
        .when(~holds(has_valid_prices), "bad_price")
        .when(~has_consistent_ohlc(), "bad_range")
        .when(~holds(is_finite("volume") & (F.col("volume") >= 0)), "bad_volume")
    )


def with_rejection_reason(vendor_bars: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` for each hourly vendor bar, or null if the bar is accepted.

    A valid bar is ``superseded`` if a later valid bar has the same ticker and timestamp.
    """
    validated = vendor_bars.withColumn("reason", _row_rejection_reason())
    duplicate_keys = (
        validated.where(F.col("reason").isNull())
        .groupBy(*BAR_KEY)
        .agg(F.max("seq").alias("last_seq"), F.count("*").alias("versions"))
        .where(F.col("versions") > 1)
    )
    reason = F.coalesce(
        "reason", F.when(F.col("seq") < F.col("last_seq"), "superseded")
    )
    joined = join_lookup(validated, duplicate_keys, BAR_KEY)
    return joined.select(*vendor_bars.columns, reason.alias("reason"))


def find_price_spikes(
    closes: Series, half_window: int = 5, tolerance: float = 0.15
) -> DataFrame:
    """Find closes that deviate from the centred rolling median by more than ``tolerance``.

    The window spans ``half_window`` bars on each side, so a lasting level shift is not flagged.
    """

    def collect_window_closes(window: WindowSpec) -> dict[str, Column]:
        offsets = range(-half_window, half_window + 1)
        return {
            "around": F.array(
                *[F.lead("close", offset).over(window) for offset in offsets]
            )
        }

    window_closes = F.col("around")
    return (
        closes.rolling(collect_window_closes, before=half_window, after=half_window)
        .frame.where(
            window_closes[0].isNotNull() & window_closes[2 * half_window].isNotNull()
        )
        .withColumn("local_median", F.sort_array(window_closes)[half_window])
        .withColumn("deviation", F.col("close") / F.col("local_median") - 1)
        .where(exceeds(F.abs("deviation"), tolerance))
        .select("ticker", closes.order, "close", "local_median", "deviation")
    )


def find_stale_runs(closes: Series, min_bars: int = 10) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with an identical close."""

    def mark_run_starts(window: WindowSpec) -> dict[str, Column]:
        is_unchanged = holds(F.lag("close").over(window) == F.col("close"))
        return {"started": F.when(~is_unchanged, F.col(closes.order))}

    return (
        closes.rolling(mark_run_starts, before=1)
        .running_max("first_bar", F.col("started"))
        .frame.groupBy("ticker", "first_bar")
        .agg(
            F.max(closes.order).alias("last_bar"),
            F.count("*").alias("n_bars"),
            F.max("close").alias("close"),
        )
        .where(F.col("n_bars") >= min_bars)
    )


def reconcile_trades(
    trades: DataFrame,
    vendor_bars: DataFrame,
    splits: DataFrame,
    tolerance: float = 0.01,
) -> DataFrame:
    """Count trades with no valid bar, and trades outside their bar's range, per ticker and day.

    Trade prices are unadjusted, so each is first split-adjusted up to its bar's fetch date.
    """
    # Trades span far less time than bars. Filter on raw epoch millis to allow predicate pushdown.
    hour_millis = F.unix_millis(hour_start("timestamp"))
    first_hour, last_hour = trades.agg(F.min(hour_millis), F.max(hour_millis)).first()
    bars_in_range = vendor_bars.where(
        F.col("timestamp").between(F.lit(first_hour), F.lit(last_hour))
    )
    valid_bars = deduplicate_bars(
        normalise_bars(bars_in_range, keep=("seq", "fetched_at"))
    ).where(is_positive("low") & is_positive("high") & (F.col("low") <= F.col("high")))
    price_ranges = with_split_factor(
        valid_bars,
        splits,
        after=exchange_date("timestamp"),
        through=utc_date("fetched_at"),
    ).select(*BAR_KEY, "low", "high", "factor")
    trades_by_hour = deduplicate_valid_trades(trades).withColumn(
        "timestamp", hour_start("timestamp")
    )
    adjusted_price = F.col("price") * F.col("factor")
    is_above_high = exceeds(adjusted_price / F.col("high"), 1 + tolerance)
    is_below_low = falls_below(adjusted_price / F.col("low"), 1 - tolerance)
    return (
        join_lookup(trades_by_hour, price_ranges, BAR_KEY)
        .groupBy("ticker", exchange_date("timestamp").alias("trade_date"))
        .agg(
            F.count("*").alias("n_trades"),
            F.count_if(F.col("low").isNull()).alias("n_no_bar"),
            F.count_if(is_above_high | is_below_low).alias("n_outside"),
        )
    )
