"""Data quality jobs that validate market data before it is used for trading."""

from pyspark.sql import DataFrame, SparkSession

from barlake.lake import intake
from barlake.operators import quality
from barlake.operators.sessions import compute_freshness, find_missing_sessions
from barlake.operators.splits import classify_split_jumps
from barlake.plans import inputs
from barlake.sources.tables import read_table
from barlake.storage import new_shared_path


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid and quarantined bars, and return each quarantined row with its reason."""
    result = intake.validate(
        read_table(spark, data_dir, "raw_bars"), new_shared_path(spark, "intake")
    )
    return result.quarantine.select("seq", "ticker", "reason")


def missing_session_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history: runs of consecutive trading days with no bars."""
    calendar = read_table(spark, data_dir, "market_days")
    return find_missing_sessions(inputs.load_price_bars(spark, data_dir), calendar)


def bar_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions each universe ticker lags the latest bar, to detect stalled feeds."""
    calendar = read_table(spark, data_dir, "market_days")
    return compute_freshness(
        inputs.universe(spark, data_dir),
        inputs.load_price_bars(spark, data_dir),
        calendar,
    )


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate enough from the rolling median to be likely bad prints."""
    return quality.find_price_spikes(inputs.load_hourly_closes(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged closes, which suggest a trading halt or a stale feed."""
    return quality.find_stale_runs(inputs.load_hourly_closes(spark, data_dir))


def unadjusted_split_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each split still appears as a price jump, so its ticker must be refetched."""
    return classify_split_jumps(
        inputs.load_daily_closes(spark, data_dir), read_table(spark, data_dir, "splits")
    )


def reconcile_trades_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades with no hourly vendor bar or priced outside its range, per ticker and day."""
    trades = read_table(spark, data_dir, "trades")
    splits = read_table(spark, data_dir, "splits")
    return quality.reconcile_trades(
        trades, read_table(spark, data_dir, "raw_bars"), splits
    )
