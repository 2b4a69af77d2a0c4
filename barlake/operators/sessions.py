"""Align daily data with the exchange calendar: forward fill, gap detection and freshness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import exchange_date
from barlake.functions.literals import array_literal
from barlake.operators.bars import daily_window, traded_days
from barlake.operators.series import cumulative_window
from barlake.storage import checkpoint_to_storage


def _expand_to_sessions(daily_df: DataFrame, market_days: DataFrame) -> DataFrame:
    """Repeat each daily row for every session from its date until the ticker's next row."""
    fill_end = F.coalesce(
        F.date_sub(F.lead("trade_date").over(daily_window()), 1), "trade_date"
    )
    # Safe to broadcast: the calendar has one row per date, regardless of the number of tickers.
    sessions = F.broadcast(market_days.select("session_date"))
    return (
        daily_df.withColumn("_last_covered", fill_end)
        .withColumn(
            "session_date", F.explode(F.sequence("trade_date", "_last_covered"))
        )
        .join(sessions, "session_date", "left_semi")
        .withColumn("filled", F.col("trade_date") < F.col("session_date"))
    )


def forward_fill(closes: DataFrame, market_days: DataFrame) -> DataFrame:
    """Return a close for every session within each ticker's history, forward-filling gaps."""
    return _expand_to_sessions(closes, market_days).select(
        "ticker",
        "session_date",
        "close",
        F.col("trade_date").alias("close_date"),
        "filled",
    )


def find_missing_sessions(bars: DataFrame, market_days: DataFrame) -> DataFrame:
    """Find runs of consecutive sessions with no bars within each ticker's history."""
    window = Window.partitionBy("ticker").orderBy("session_date")
    return (
        _expand_to_sessions(traded_days(bars), market_days)
        .withColumn(
            "sessions_traded",
            F.count_if(~F.col("filled")).over(cumulative_window(window)),
        )
        .where("filled")
        .groupBy("ticker", "sessions_traded")
        .agg(
            F.min("session_date").alias("first_missing"),
            F.max("session_date").alias("last_missing"),
            F.count("*").alias("n_sessions"),
        )
        .drop("sessions_traded")
    )


def compute_freshness(
    tickers: DataFrame, bars: DataFrame, market_days: DataFrame
) -> DataFrame:
    """Return each ticker's ``last_bar`` and how many sessions it lags the latest bar of any ticker.

    Both are null for a ticker without bars.
    """
    last_bars = checkpoint_to_storage(
        bars.groupBy("ticker").agg(F.max("timestamp").alias("last_bar"))
    )
    latest_date = last_bars.agg(F.max(exchange_date("last_bar"))).first()[0]
    past_sessions = market_days.where(
        F.col("session_date") <= F.lit(latest_date)
    ).select("session_date")
    session_dates = array_literal([day for (day,) in past_sessions.collect()], "date")
    sessions_behind = F.array_size(
        F.filter(session_dates, lambda day: day > F.col("last_date"))
    )
    lags = last_bars.withColumn("last_date", exchange_date("last_bar")).dropna()
    lags = lags.select("ticker", "last_bar", sessions_behind.alias("sessions_behind"))
    return tickers.join(lags, "ticker", "left")
