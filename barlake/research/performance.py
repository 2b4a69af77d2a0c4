"""Buy-and-hold performance metrics: Sharpe ratio, drawdowns, CAGR and return distributions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import time_sort_key, utc_date, utc_month_start
from barlake.functions.numbers import finite_or_null
from barlake.operators.bars import (
    arrival_order,
    daily_window,
    filter_priced_bars,
    lagged_return,
)
from barlake.operators.ranking import with_rank
from barlake.operators.series import Series, cumulative_window

TRADING_DAYS_PER_YEAR = 252
DAYS_PER_YEAR = 365.25

# A smaller standard deviation is floating-point noise from constant returns.
MIN_DEVIATION = 1e-12


def sharpe_ratio(
    return_col: str,
    risk_free_rate: float = 0.0,
    periods_per_year: Column | int = TRADING_DAYS_PER_YEAR,
) -> Column:
    """Build an aggregate expression for the annualised Sharpe ratio.

    The result is null if the sample standard deviation is undefined or effectively zero.
    """
    mean_excess = F.avg(return_col) - risk_free_rate / periods_per_year
    stddev = F.stddev_samp(return_col)
    ratio = F.try_divide(mean_excess, stddev) * F.sqrt(F.lit(periods_per_year))
    return F.when(stddev >= MIN_DEVIATION, ratio)


def annualise_growth(growth: Column, days: Column) -> Column:
    """Convert a ``growth`` factor over ``days`` to a compound annual rate, or null if not finite."""
    return finite_or_null(F.pow(growth, F.try_divide(F.lit(DAYS_PER_YEAR), days)) - 1)


def yearly_sharpe(returns: DataFrame, risk_free_rate: float = 0.04) -> DataFrame:
    """Compute each ticker's Sharpe ratio per calendar year from daily returns."""
    return returns.groupBy("ticker", F.year("trade_date").alias("year")).agg(
        F.count("*").alias("n_returns"),
        (F.avg("daily_return") - risk_free_rate / TRADING_DAYS_PER_YEAR).alias(
            "mean_excess"
        ),
        F.stddev_samp("daily_return").alias("deviation"),
        sharpe_ratio("daily_return", risk_free_rate).alias("sharpe"),
    )


def compute_cagr(bars: DataFrame) -> DataFrame:
    """Compute each ticker's compound annual growth rate between its first and last valid close."""
    arrival = arrival_order(bars)
    closes = filter_priced_bars(bars).withColumns(
        {
            "latest_first": time_sort_key("timestamp", F.bitwise_not(arrival)),
            "latest_last": time_sort_key("timestamp", arrival),
        }
    )
    endpoints = closes.groupBy("ticker").agg(
        F.min_by("close", "latest_first").alias("first_close"),
        F.max_by("close", "latest_last").alias("last_close"),
        F.datediff(utc_date(F.max("timestamp")), utc_date(F.min("timestamp"))).alias(
            "days"
        ),
    )
    growth = F.col("last_close") / F.col("first_close")
    return endpoints.withColumn("cagr", annualise_growth(growth, F.col("days")))


def compute_drawdowns(closes: Series) -> DataFrame:
    """Compute each row's ``value`` (normalised to start at 1), running ``peak`` and ``drawdown``."""
    drawdown = F.col("close") / F.col("highest") - 1
    enriched = (
        closes.overall_min("first", F.struct(closes.order, "close"))
        .running_max("highest", F.col("close"))
        .overall_min("max_drawdown", drawdown)
    )
    return enriched.frame.select(
        "ticker",
        closes.order,
        (F.col("close") / F.col("first.close")).alias("value"),
        (F.col("highest") / F.col("first.close")).alias("peak"),
        drawdown.alias("drawdown"),
        "max_drawdown",
    )


def find_drawdown_episodes(closes: DataFrame) -> DataFrame:
    """Find each run of daily closes below the ticker's running maximum, from peak to recovery."""
    at_peak = F.col("close") == F.col("highest")
    return (
        closes.withColumn(
            "highest", F.max("close").over(cumulative_window(daily_window()))
        )
        .withColumn("next_date", F.lead("trade_date").over(daily_window()))
        .withColumn(
            "peak_date",
            F.max(F.when(at_peak, F.col("trade_date"))).over(
                cumulative_window(daily_window())
            ),
        )
        .where(~at_peak)
        .groupBy("ticker", "peak_date")
        .agg(
            F.min_by("trade_date", F.struct("close", "trade_date")).alias(
                "trough_date"
            ),
            F.max_by("next_date", "trade_date").alias("recovery_date"),
            (F.min("close") / F.max("highest") - 1).alias("depth"),
            F.count("*").alias("n_closes"),
        )
    )


def _with_bar_return(closes: Series) -> Series:
    return closes.rolling(
        lambda window: {"bar_return": lagged_return(window)}, before=1
    )


def return_profile(
    closes: Series, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Summarise each ticker: time range, bar count, and return mean, stddev and exact quantiles.

    Quantiles are interpolated from ranks because ``percentile`` would hold all of a ticker's
    returns in memory.
    """
    sort_order = [F.asc_nulls_last("bar_return"), closes.order]
    ranked = _with_bar_return(closes).apply(
        lambda unsegmented: with_rank(unsegmented, ["ticker"], sort_order, split=False),
        lambda segments: with_rank(segments, ["ticker"], sort_order, split=True),
    )
    n_returns = F.col("group_size") - 1

    def interpolate_quantile(percentile: int) -> Column:
        target_rank = 1 + (n_returns - 1) * percentile / 100
        lower = F.max(
            F.when(F.col("rank") == F.floor(target_rank), F.col("bar_return"))
        )
        upper = F.max(F.when(F.col("rank") == F.ceil(target_rank), F.col("bar_return")))
        return (lower + (upper - lower) * F.max(target_rank % 1)).alias(
            f"p{percentile:02d}"
        )

    return ranked.groupBy("ticker").agg(
        F.min(closes.order).alias("first_bar"),
        F.max(closes.order).alias("last_bar"),
        F.count("*").alias("n_bars"),
        F.avg("bar_return").alias("mean_return"),
        F.stddev_samp("bar_return").alias("deviation"),
        *map(interpolate_quantile, percentiles),
    )


def return_quantiles(
    closes: Series,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Approximate return quantiles across tickers, per UTC month (``YYYY-MM``) and overall (``all``).

    Each task keeps one bounded-size quantile sketch per period, and only the sketches are shuffled.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "bar_return", probabilities, math.ceil(1 / rank_error)
    )
    period = F.coalesce(
        F.col("month").cast("string").substr(1, len("YYYY-MM")), F.lit("all")
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        _with_bar_return(closes)
        .frame.where(F.col("bar_return").isNotNull())
        .withColumn("month", utc_month_start(closes.order))
        .rollup("month")
        .agg(F.count("*").alias("n_returns"), estimates.alias("estimates"))
        .select(period.alias("period"), "n_returns", F.explode(estimates_by_percentile))
        .selectExpr("period", "key AS percent", "n_returns", "value AS estimate")
    )
