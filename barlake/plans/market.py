"""Cross-sectional jobs that compare tickers with each other and with the market."""

from pyspark.sql import DataFrame, SparkSession

from barlake.learning.factors import compute_explained_variance
from barlake.operators.bars import daily_returns, monthly_returns
from barlake.plans import inputs
from barlake.research import correlation, cross_section
from barlake.sources.tables import read_table


def momentum_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between momentum and next-day returns across tickers."""
    return cross_section.momentum_information_coefficient(
        inputs.load_daily_closes(spark, data_dir)
    )


def rolling_market_beta(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """Compute each ticker's market beta over a rolling window of ``n`` daily returns."""
    return cross_section.rolling_beta(inputs.load_daily_closes(spark, data_dir), n)


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly returns of the current universe with those of the point-in-time universe."""
    return cross_section.measure_survivorship_bias(
        monthly_returns(inputs.load_price_bars(spark, data_dir)),
        read_table(spark, data_dir, "tickers_raw"),
        read_table(spark, data_dir, "listing_pulls"),
    )


def top_correlated_peers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each ticker's top ``n`` peers by correlation of daily returns."""
    return correlation.find_top_peers(inputs.load_daily_returns(spark, data_dir), n)


def correlation_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find connected components of tickers linked by a return correlation >= ``threshold``."""
    closes = inputs.load_daily_closes(spark, data_dir)
    tickers = closes.select("ticker").distinct()
    return correlation.find_correlated_groups(tickers, daily_returns(closes), threshold)


def return_factors(spark: SparkSession, data_dir: str, n_factors: int = 3) -> DataFrame:
    """Compute the share of each ticker's return variance explained by the top common factors."""
    return compute_explained_variance(
        inputs.load_daily_returns(spark, data_dir), n_factors
    )
