"""Book equity, market caps and the book-to-market ratio.

If the selected filing or snapshot has a null amount, there is no fallback to an older one. Filings
and snapshots are first deduplicated by ticker and date, which prevents skew in the as-of joins
regardless of how many restatements a company has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numbers import nonzero_or_null
from barlake.operators.joins import Tickers, asof_join, filter_tickers
from barlake.operators.series import cumulative_window


def _equity() -> Column:
    return nonzero_or_null("financials.balance_sheet.equity.value").alias("equity")


def _latest_report() -> Column:
    """Select a group's latest filing, ordered by period end, filing date and arrival order."""
    return F.max(F.struct("end_date", "filing_date", "seq", _equity())).alias("report")


def _filter_dated_reports(filings_df: DataFrame, *timeframes: str) -> DataFrame:
    return filings_df.where(
        F.col("timeframe").isin(*timeframes) & F.col("end_date").isNotNull()
    )


def _ratio() -> Column:
    return F.col("equity") / F.col("market_cap")


def book_equity(
    filings_df: DataFrame, timeframe: str = "annual", tickers: Tickers | None = None
) -> DataFrame:
    """Return the period and equity of each filing for a timeframe. Zero and NaN become null."""
    filtered_df = filter_tickers(
        filings_df.where(F.col("timeframe") == timeframe), tickers
    )
    return filtered_df.select(
        "seq", "ticker", "start_date", "end_date", "filing_date", _equity()
    )


def market_caps(details_df: DataFrame) -> DataFrame:
    """Return the last ``market_cap`` received for each ticker and ``cap_date``."""
    latest_cap = F.max_by(nonzero_or_null("market_cap"), "seq").alias("market_cap")
    return details_df.groupBy("ticker", F.col("as_of").alias("cap_date")).agg(
        latest_cap
    )


def latest_book_to_market(
    filings_df: DataFrame, details_df: DataFrame, cap_at: str = "end_date"
) -> DataFrame:
    """Divide each ticker's latest annual equity by its market cap as of ``end_date`` or ``filing_date``."""
    if cap_at not in ("end_date", "filing_date"):
        raise ValueError(f"cap_at must be 'end_date' or 'filing_date', got {cap_at!r}")
    reports_df = (
        _filter_dated_reports(filings_df, "annual")
        .groupBy("ticker")
        .agg(_latest_report())
        .select("ticker", "report.end_date", "report.filing_date", "report.equity")
    )
    with_cap_df = asof_join(reports_df, market_caps(details_df), cap_at, "cap_date")
    return with_cap_df.withColumn("book_to_market", _ratio())


def annual_book_to_market(
    dim_df: DataFrame, filings_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Compute book-to-market per fiscal year for the tickers in the dimension table.

    Each year uses its latest filed equity and the market cap as of the fiscal year end.
    """
    annual_reports_df = (
        _filter_dated_reports(filings_df, "annual")
        .groupBy("ticker", "end_date")
        .agg(F.count("*").alias("n_filings"), _latest_report())
        .join(dim_df, "ticker")
        .select(
            "ticker",
            "end_date",
            "cik",
            "n_filings",
            "report.filing_date",
            "report.equity",
        )
    )
    with_cap_df = asof_join(
        annual_reports_df, market_caps(details_df), "end_date", "cap_date"
    ).drop("cap_date")
    return with_cap_df.withColumn("book_to_market", _ratio())


def book_to_market_by_period(filings_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Compute book-to-market as of the end and filing dates of each annual and quarterly period.

    Each period uses its latest filing.
    """
    period_key = ("ticker", "timeframe", "end_date")
    reports_df = (
        _filter_dated_reports(filings_df, "annual", "quarterly")
        .groupBy(*period_key)
        .agg(_latest_report())
        .select(*period_key, "report.filing_date", "report.equity")
    )
    valuation_dates_df = reports_df.select(
        "*",
        F.posexplode(F.array("end_date", "filing_date")).alias("moment", "valued_on"),
    )
    return (
        asof_join(valuation_dates_df, market_caps(details_df), "valued_on", "cap_date")
        .groupBy(*reports_df.columns)
        .agg(
            F.min_by(_ratio(), "moment").alias("bm_at_end"),
            F.max_by(_ratio(), "moment").alias("bm_at_filing"),
        )
    )


def with_known_book_to_market(
    dates_df: DataFrame, date_col: str, filings_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Add point-in-time annual equity, market cap and book-to-market.

    Only data published strictly before ``date_col`` is used. A late amendment to an earlier fiscal
    year never supersedes a more recent year.
    """
    filing_window = Window.partitionBy("ticker").orderBy("filing_date")
    point_in_time_df = (
        _filter_dated_reports(filings_df, "annual")
        .where(F.col("filing_date").isNotNull())
        .groupBy("ticker", "filing_date")
        .agg(_latest_report())
        .withColumn("report", F.max("report").over(cumulative_window(filing_window)))
        .select("ticker", "filing_date", "report.end_date", "report.equity")
    )
    with_equity_df = asof_join(
        dates_df, point_in_time_df, date_col, "filing_date", strict=True
    ).drop("filing_date")
    with_cap_df = asof_join(
        with_equity_df, market_caps(details_df), date_col, "cap_date", strict=True
    )
    return with_cap_df.drop("cap_date").withColumn("book_to_market", _ratio())
