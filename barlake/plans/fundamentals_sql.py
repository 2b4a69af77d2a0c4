"""DuckDB reference queries for the filing and market cap jobs."""

from barlake.plans.inputs_sql import (
    DAILY_CLOSES,
    DAILY_RETURNS,
    MONTHLY_RETURNS,
    TRADED_DAYS,
    null_if_nan_or_zero,
    positive,
)

_REPORTS_SQL = f"""(
    SELECT * EXCLUDE (financials), {null_if_nan_or_zero("financials.balance_sheet.equity.value")} AS equity
    FROM filings)"""
_LATEST_FIRST_SQL = "ORDER BY end_date DESC, filing_date DESC NULLS LAST, seq DESC"


def _market_cap_snapshot_sql(condition: str) -> str:
    return f"""(
        SELECT {{as_of: as_of, cap: {null_if_nan_or_zero("market_cap")}}} FROM ticker_details d
        WHERE d.ticker = t.ticker AND {condition} ORDER BY as_of DESC, d.seq DESC LIMIT 1)"""


def _point_in_time_book_to_market_sql(source_sql: str, date_col: str) -> str:
    return f"""(
        SELECT * EXCLUDE (report, snapshot), report.end_date, report.equity,
               snapshot.cap AS market_cap, report.equity / snapshot.cap AS book_to_market
        FROM (SELECT *, {_market_cap_snapshot_sql(f"as_of < {date_col}")} AS snapshot,
                     (SELECT {{end_date: end_date, equity: equity}} FROM {_REPORTS_SQL} f
                      WHERE f.ticker = t.ticker AND timeframe = 'annual' AND end_date IS NOT NULL
                        AND filing_date < {date_col} {_LATEST_FIRST_SQL} LIMIT 1) AS report
              FROM {source_sql} t))"""


FILING_BOOK_EQUITY_SQL = f"""
SELECT seq, ticker, start_date, end_date, filing_date, equity
FROM {_REPORTS_SQL} WHERE timeframe = 'annual'"""

BOOK_TO_MARKET_LATEST_SQL = f"""
WITH newest AS (
    SELECT * FROM {_REPORTS_SQL} WHERE timeframe = 'annual' AND end_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker {_LATEST_FIRST_SQL}) = 1)
SELECT ticker, end_date, filing_date, equity, snapshot.as_of AS cap_date,
       snapshot.cap AS market_cap, equity / snapshot.cap AS book_to_market
FROM (SELECT *, {_market_cap_snapshot_sql("as_of <= end_date")} AS snapshot FROM newest t)"""

BOOK_TO_MARKET_HISTORY_SQL = f"""
WITH periods AS (
    SELECT * FROM {_REPORTS_SQL} WHERE timeframe IN ('annual', 'quarterly') AND end_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, timeframe, end_date {_LATEST_FIRST_SQL}) = 1)
SELECT ticker, timeframe, end_date, filing_date, equity,
       equity / {_market_cap_snapshot_sql("as_of <= end_date")}.cap AS bm_at_end,
       equity / {_market_cap_snapshot_sql("as_of <= filing_date")}.cap AS bm_at_filing
FROM periods t"""

BOOK_TO_MARKET_DAILY_SQL = (
    f"SELECT * FROM {_point_in_time_book_to_market_sql(TRADED_DAYS, 'trade_date')}"
)

VALUE_QUINTILE_RETURNS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY book_to_market, ticker) AS place,
           count(*) OVER (PARTITION BY month_start) AS n
    FROM {_point_in_time_book_to_market_sql(MONTHLY_RETURNS, "month_start")}
    WHERE {positive("equity")} AND {positive("market_cap")})
SELECT month_start, CAST(5 * (place - 1) // n + 1 AS INT) AS quintile, count(*) AS n_tickers,
       avg(book_to_market) AS mean_book_to_market, avg(r) AS mean_return
FROM ranked GROUP BY ALL"""

CAP_WEIGHTED_INDEX_SQL = f"""
WITH weighted AS (SELECT *, {_market_cap_snapshot_sql("as_of < trade_date")}.cap AS cap FROM {DAILY_RETURNS} t),
days AS (
    SELECT trade_date, count(*) AS n_tickers, sum(cap) AS total_cap,
           sum(cap * r) / sum(cap) AS index_return
    FROM weighted WHERE {positive("cap")} GROUP BY ALL)
SELECT *, 100 * product(1 + index_return) OVER (ORDER BY trade_date) AS index_level FROM days"""

FILING_EVENT_RETURNS_SQL = f"""
WITH around AS (
    SELECT ticker, filing_date,
           max({{day: trade_date, close: close}})
               FILTER (filing_date - trade_date BETWEEN 1 AND 7) AS base,
           list(close ORDER BY trade_date) FILTER (trade_date > filing_date) AS later
    FROM (SELECT DISTINCT ticker, filing_date FROM filings) JOIN {DAILY_CLOSES} USING (ticker)
    GROUP BY ALL)
SELECT ticker, filing_date, base.day AS base_date, later[1] / base.close - 1 AS return_1,
       later[5] / base.close - 1 AS return_5, later[20] / base.close - 1 AS return_20
FROM around WHERE base.day IS NOT NULL"""
