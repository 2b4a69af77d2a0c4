"""Jobs that build, resample, adjust and summarise bars."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.widths import HOURLY, BarInterval
from barlake.operators import profile, resample, splits
from barlake.operators.bars import get_earliest_bars
from barlake.operators.marks import mark_out_trades, mark_trades
from barlake.operators.sessions import forward_fill
from barlake.plans import inputs
from barlake.sources.tables import read_landed_bars, read_table
from barlake.storage import new_shared_path, write_and_read_back

TRADE_WIDTHS = (HOURLY, BarInterval("minute", 5))
CALENDAR_WIDTHS = tuple(map(BarInterval, ("day", "week", "month", "quarter", "year")))


def build_bars_from_trades(
    spark: SparkSession, data_dir: str, intervals: Sequence[BarInterval] = TRADE_WIDTHS
) -> DataFrame:
    """Aggregate trades into unadjusted bars at each interval."""
    return resample.build_bars_at_widths(
        read_table(spark, data_dir, "trades"), intervals
    )


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly bars, split-adjusted to the current share basis."""
    bars_df = resample.build_bars(read_table(spark, data_dir, "trades"))
    return splits.adjust_for_splits(bars_df, read_table(spark, data_dir, "splits"))


def rebase_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each vendor bar for splits that took effect after it was fetched."""
    return splits.rebase_bars(
        read_landed_bars(spark, data_dir), read_table(spark, data_dir, "splits")
    )


def mark_trades_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each trade to the last completed hourly close, adjusted to the trade's share basis."""
    trades_df, splits_df = (
        read_table(spark, data_dir, name) for name in ("trades", "splits")
    )
    return mark_trades(trades_df, read_landed_bars(spark, data_dir), splits_df)


def trade_markouts(
    spark: SparkSession, data_dir: str, horizon_hours: int = 24, max_wait_days: int = 4
) -> DataFrame:
    """Compute each trade's split-adjusted markout using the first close at or after the horizon."""
    trades_df, splits_df = (
        read_table(spark, data_dir, name) for name in ("trades", "splits")
    )
    markout_kwargs = {
        "horizon": timedelta(hours=horizon_hours),
        "max_wait": timedelta(days=max_wait_days),
    }
    return mark_out_trades(
        trades_df, read_landed_bars(spark, data_dir), splits_df, **markout_kwargs
    )


def resample_bars_fixed(
    spark: SparkSession, data_dir: str, timespan: str = "hour", multiplier: int = 4
) -> DataFrame:
    """Resample hourly bars to a coarser interval."""
    interval = BarInterval(timespan, multiplier)
    return resample.resample_bars(inputs.load_price_bars(spark, data_dir), interval)


def resample_bars_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to daily through yearly bars, write one directory per interval and read it back."""
    lake = inputs.create_empty_lake(spark)
    hourly_df = inputs.load_price_bars(spark, data_dir)
    lake.write_calendar_bars(resample.resample_to_widths(hourly_df, CALENDAR_WIDTHS))
    return lake.read_calendar_bars([interval.timespan for interval in CALENDAR_WIDTHS])


def regular_session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars for regular trading hours, handling holidays, early closes and DST."""
    calendar_df = read_table(spark, data_dir, "market_days")
    return resample.session_bars(inputs.load_price_bars(spark, data_dir), calendar_df)


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill daily closes to every session within each ticker's date range."""
    calendar_df = read_table(spark, data_dir, "market_days")
    return forward_fill(inputs.load_daily_closes(spark, data_dir), calendar_df)


def earliest_bars(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview the earliest ``n`` bars across all tickers."""
    return get_earliest_bars(inputs.load_price_bars(spark, data_dir), n)


def bars_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by descending bar count and flag those in the universe."""
    return profile.bar_counts(
        inputs.load_price_bars(spark, data_dir), inputs.universe(spark, data_dir)
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volume distribution by hour of day in exchange time."""
    return profile.volume_by_hour(inputs.load_price_bars(spark, data_dir))


def top_liquid_tickers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` universe tickers by dollar volume for each month."""
    universe_df = inputs.universe(spark, data_dir)
    return profile.top_tickers_by_dollar_volume(
        inputs.load_price_bars(spark, data_dir), universe_df, n
    )


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and trades per day, week and overall from stored daily sketches."""
    sketches_df = profile.daily_activity_sketches(read_table(spark, data_dir, "trades"))
    return profile.activity_from_sketches(
        write_and_read_back(sketches_df, new_shared_path(spark, "daily-activity"))
    )
