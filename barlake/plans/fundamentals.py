"""Jobs that analyse company filings and market caps."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import fundamentals
from barlake.operators.bars import monthly_returns, traded_days
from barlake.plans import inputs
from barlake.research import cross_section
from barlake.sources.tables import read_table


def _read_filings_and_details(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "filings"), read_table(
        spark, data_dir, "ticker_details"
    )


def filing_book_equity(
    spark: SparkSession,
    data_dir: str,
    timeframe: str = "annual",
    tickers: Collection[str] | None = None,
) -> DataFrame:
    """Return the reporting period and book equity of each filing with the given timeframe."""
    return fundamentals.book_equity(
        read_table(spark, data_dir, "filings"), timeframe, tickers
    )


def book_to_market_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each company's latest annual book equity by its market cap at fiscal year end."""
    return fundamentals.latest_book_to_market(
        *_read_filings_and_details(spark, data_dir)
    )


def book_to_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual and quarterly book-to-market as of each period end and filing date."""
    return fundamentals.book_to_market_by_period(
        *_read_filings_and_details(spark, data_dir)
    )


def book_to_market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time book-to-market using only data published before each trade date."""
    traded_days_df = traded_days(inputs.load_price_bars(spark, data_dir))
    filings_df, details_df = _read_filings_and_details(spark, data_dir)
    return fundamentals.with_known_book_to_market(
        traded_days_df, "trade_date", filings_df, details_df
    )


def value_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the value factor with monthly returns by point-in-time book-to-market quintile."""
    returns_df = monthly_returns(inputs.load_price_bars(spark, data_dir))
    return cross_section.value_quintiles(
        returns_df, *_read_filings_and_details(spark, data_dir)
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily benchmark index weighted by market cap as of the previous day."""
    details_df = read_table(spark, data_dir, "ticker_details")
    return cross_section.cap_weighted(
        inputs.load_daily_returns(spark, data_dir), details_df
    )


def filing_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over the 1, 5 and 20 daily closes following each filing."""
    filings_df = read_table(spark, data_dir, "filings")
    return cross_section.returns_after_filings(
        inputs.load_daily_closes(spark, data_dir), filings_df
    )
