"""Monthly rebalanced momentum portfolio with compounding capital."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numbers import round_ratio
from barlake.operators.bars import daily_window
from barlake.operators.ranking import exceeds_single_task, with_rank
from barlake.operators.series import repartition_by_ticker
from barlake.storage import checkpoint_to_storage

# Below this volatility a price is effectively constant and would dominate the weights.
_MIN_VOLATILITY = 1e-6


def build_momentum_portfolio(
    closes: DataFrame, lookback: int = 60, share: float = 0.2
) -> DataFrame:
    """Return each month's holdings with their ``weight``, ``start_value`` and ``end_value``.

    A candidate needs a close in the previous month and ``lookback`` daily returns up to that close.
    The top ``share`` of candidates by momentum (rounded up) is held, with ties broken by ascending
    ticker. Weights are inversely proportional to volatility over the same returns. Capital starts
    at 1 and is unchanged in months without candidates.
    """
    if lookback < 2 or not 0 < share <= 1:
        raise ValueError(
            f"expected a lookback of 2 or more and a share, got {lookback}, {share}"
        )
    candidates = _candidates(
        checkpoint_to_storage(_compute_month_end_features(closes, lookback))
    )
    order_by = [round_ratio("momentum").desc(), "ticker"]
    ranked = with_rank(
        candidates, ["month_start"], order_by, split=exceeds_single_task(candidates)
    )
    holdings = ranked.where(
        F.col("rank") <= F.ceil(round_ratio(F.col("group_size") * share))
    )

    inverse_vol = 1 / F.col("volatility")
    growth = F.col("growth")
    # There is one row per month, so the unpartitioned window and the broadcast stay small.
    prior_months = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    capital = F.product(F.sum(inverse_vol * growth) / F.sum(inverse_vol)).over(
        prior_months
    )
    monthly_totals = holdings.groupBy("month_start").agg(
        F.sum(inverse_vol).alias("stakes"),
        F.coalesce(capital, F.lit(1.0)).alias("capital"),
    )
    weight = inverse_vol / F.col("stakes")
    return holdings.join(F.broadcast(monthly_totals), "month_start").select(
        "month_start",
        "ticker",
        weight.alias("weight"),
        (weight * F.col("capital")).alias("start_value"),
        (weight * F.col("capital") * growth).alias("end_value"),
    )


def _compute_month_end_features(closes: DataFrame, lookback: int) -> DataFrame:
    """Return the last close per ticker and ``month``, with momentum and volatility as of then."""
    close = F.col("close")
    month = F.trunc("trade_date", "month")
    lookback_window = daily_window().rowsBetween(1 - lookback, 0)
    return (
        repartition_by_ticker(closes)
        .withColumn("log_return", F.log(close / F.lag(close).over(daily_window())))
        .select(
            "ticker",
            "close",
            month.alias("month"),
            (close / F.lag(close, lookback).over(daily_window())).alias("momentum"),
            F.stddev_samp("log_return").over(lookback_window).alias("volatility"),
            F.lead(month).over(daily_window()).eqNullSafe(month).alias("month_goes_on"),
        )
        .where(~F.col("month_goes_on"))
    )


def _candidates(month_ends: DataFrame) -> DataFrame:
    """Return the eligible tickers for each month with data, and their ``growth`` in that month."""
    monthly_window = Window.partitionBy("ticker").orderBy("month")
    next_month = F.add_months("month", 1)
    trades_next_month = F.lead("month").over(monthly_window) == next_month
    growth = F.when(
        trades_next_month, F.lead("close").over(monthly_window) / F.col("close")
    )
    calendar = month_ends.select(F.col("month").alias("month_start")).distinct()
    return (
        month_ends.withColumns(
            {"month_start": next_month, "growth": growth.otherwise(1.0)}
        )
        .where(F.col("momentum").isNotNull() & (F.col("volatility") >= _MIN_VOLATILITY))
        .join(F.broadcast(calendar), "month_start", "left_semi")
    )
