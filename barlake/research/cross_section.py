"""Cross-sectional analyses that compare all tickers by date or month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.literals import array_literal
from barlake.functions.numbers import is_positive, round_ratio
from barlake.operators.bars import daily_window, daily_returns
from barlake.operators.fundamentals import market_caps, with_known_book_to_market
from barlake.operators.joins import asof_join
from barlake.operators.pulls import collect_pull_dates
from barlake.operators.ranking import exceeds_single_task, with_mean_rank, with_rank
from barlake.operators.series import cumulative_window, repartition_by_ticker
from barlake.operators.universe import (
    US_COMMON_STOCKS,
    Universe,
    universe_tickers,
    with_membership,
)


def _has_many_tickers(df: DataFrame) -> bool:
    """Check whether one date (at most one row per ticker) may be too large to rank in one task."""
    return exceeds_single_task(df.select("ticker").distinct())


def momentum_information_coefficient(
    closes: DataFrame, lookback: int = 20, min_tickers: int = 3
) -> DataFrame:
    """Compute the Spearman rank correlation between momentum and next-day return for each date."""
    close = F.col("close")
    ratios = closes.select(
        "ticker",
        "trade_date",
        round_ratio(close / F.lag(close, lookback).over(daily_window())).alias(
            "momentum"
        ),
        round_ratio(F.lead(close).over(daily_window()) / close).alias("outcome"),
    ).dropna()
    needs_split = _has_many_tickers(closes)
    ranks = with_mean_rank(ratios, ["trade_date"], "momentum", "x", split=needs_split)
    ranks = with_mean_rank(ranks, ["trade_date"], "outcome", "y", split=needs_split)
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
    )
    return (
        ranks.groupBy("trade_date")
        .agg(
            F.count("*").alias("n_tickers"),
            round_ratio(correlation).alias("rank_correlation"),
        )
        .where(F.col("n_tickers") >= min_tickers)
    )


def rolling_beta(closes: DataFrame, n: int = 60) -> DataFrame:
    """Compute beta and correlation to the equal-weighted market over the last ``n`` daily returns."""
    returns = daily_returns(repartition_by_ticker(closes))
    # Safe to broadcast: one row per date, regardless of the number of tickers.
    market_returns = F.broadcast(
        returns.groupBy("trade_date").agg(F.avg("daily_return").alias("market"))
    )
    rolling_window = daily_window().rowsBetween(1 - n, 0)
    moments = returns.join(market_returns, "trade_date").select(
        "ticker",
        "trade_date",
        F.row_number().over(daily_window()).alias("n_returns"),
        F.covar_pop("daily_return", "market").over(rolling_window).alias("covariance"),
        F.var_pop("daily_return").over(rolling_window).alias("own_variance"),
        F.var_pop("market").over(rolling_window).alias("market_variance"),
    )
    stddev_product = F.sqrt(F.col("own_variance") * F.col("market_variance"))
    return moments.where(F.col("n_returns") >= n).select(
        "ticker",
        "trade_date",
        F.try_divide("covariance", "market_variance").alias("beta"),
        F.try_divide("covariance", stddev_product).alias("correlation"),
    )


def cap_weighted(
    returns: DataFrame, details: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Build a daily index of all tickers, weighted by market cap as of the previous day."""
    weight = F.col("market_cap")
    index_returns = (
        asof_join(returns, market_caps(details), "trade_date", "cap_date", strict=True)
        .where(is_positive(weight))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_tickers"),
            F.sum(weight).alias("total_cap"),
            (F.sum(weight * F.col("daily_return")) / F.sum(weight)).alias(
                "index_return"
            ),
        )
    )
    # The aggregate has one row per date, so the unpartitioned window fits in a single task.
    growth = F.product(1 + F.col("index_return")).over(
        cumulative_window(Window.orderBy("trade_date"))
    )
    return index_returns.withColumn("index_level", base_level * growth)


def value_quintiles(
    returns: DataFrame, filings: DataFrame, details: DataFrame
) -> DataFrame:
    """Compute the mean monthly return per point-in-time book-to-market quintile (1 is lowest)."""
    valuations = with_known_book_to_market(
        returns, "month_start", filings, details
    ).where(is_positive("equity") & is_positive("market_cap"))
    order_cols = ["book_to_market", "ticker"]
    ranked = with_rank(
        valuations, ["month_start"], order_cols, split=_has_many_tickers(filings)
    )
    quintile = F.expr("5 * (rank - 1) DIV group_size + 1").cast("int")
    return ranked.groupBy("month_start", quintile.alias("quintile")).agg(
        F.count("*").alias("n_tickers"),
        F.avg("book_to_market").alias("mean_book_to_market"),
        F.avg("monthly_return").alias("mean_return"),
    )


def returns_after_filings(
    closes: DataFrame,
    filings: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    max_base_age_days: int = 7,
) -> DataFrame:
    """Compute forward returns per ticker and filing date, from the last close before the filing."""
    current_close = F.struct("trade_date", "close")
    shifted_closes = closes.select(
        "*",
        F.lag(current_close).over(daily_window()).alias("previous"),
        *[
            F.lead("close", n).over(daily_window()).alias(f"close_{n}")
            for n in horizons
        ],
    )
    events = filings.select("ticker", "filing_date").dropna().distinct()
    base_close = F.when(
        F.col("trade_date") < F.col("filing_date"), current_close
    ).otherwise(F.col("previous"))
    forward_returns = {
        f"return_{n}": F.col(f"close_{n}") / F.col("base.close") - 1 for n in horizons
    }
    return (
        asof_join(events, shifted_closes, "filing_date", "trade_date")
        .withColumn("base", base_close)
        .where(F.datediff("filing_date", "base.trade_date") <= max_base_age_days)
        .withColumns({"base_date": F.col("base.trade_date"), **forward_returns})
        .select("ticker", "filing_date", "base_date", *forward_returns)
    )


def measure_survivorship_bias(
    returns: DataFrame,
    listing: DataFrame,
    pulls: DataFrame,
    universe: Universe = US_COMMON_STOCKS,
) -> DataFrame:
    """Compare mean monthly returns of the current universe and the universe as of month start."""
    pull_dates = array_literal(collect_pull_dates(pulls), "date")
    asof_pull_date = F.array_max(
        F.filter(pull_dates, lambda pull_date: pull_date <= F.col("month_start"))
    )
    # Safe to broadcast: one row per month, regardless of the number of tickers.
    months = F.broadcast(
        returns.select("month_start").distinct().withColumn("pulled_on", asof_pull_date)
    )
    historical_members = (
        pulls.where(universe.admits()).select("pulled_on", "ticker").distinct()
    )
    flagged = with_membership(
        returns.join(months, "month_start"), historical_members, "then"
    )
    flagged = with_membership(flagged, universe_tickers(listing, universe), "today")
    agg_exprs = []
    for flag_col in ("today", "then"):
        member_return = F.when(F.col(flag_col), F.col("monthly_return"))
        agg_exprs += [
            F.count(member_return).alias(f"n_{flag_col}"),
            F.avg(member_return).alias(f"mean_{flag_col}"),
        ]
    return flagged.groupBy("month_start").agg(*agg_exprs)
