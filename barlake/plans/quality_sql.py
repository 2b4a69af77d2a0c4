"""DuckDB SQL equivalents of the data quality jobs."""

from barlake.plans.inputs_sql import (
    BY_TIME,
    DAILY_CLOSES,
    HOURLY_CLOSES,
    SPLITS,
    TIMESTAMPED_BARS,
    TRADED_DAYS,
    TRADES,
    UNIVERSE,
    to_exchange_date,
    latest,
    positive,
)

VALIDATE_BARS_SQL = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN timestamp IS NULL OR ticker = '' THEN 'no_key'
        WHEN timestamp % 3600000 <> 0 THEN 'off_hour'
        WHEN ({positive("open")} AND {positive("high")} AND {positive("low")}
              AND {positive("close")}) IS NOT TRUE THEN 'bad_price'
        WHEN open < low OR open > high OR close < low OR close > high THEN 'bad_range'
        WHEN volume IS NULL OR NOT isfinite(volume) OR volume < 0 THEN 'bad_volume' END AS fault
    FROM raw_bars)
SELECT seq, ticker,
       coalesce(fault, CASE WHEN seq < max(seq) OVER (PARTITION BY ticker, timestamp, fault)
                            THEN 'superseded' END) AS reason
FROM checked QUALIFY reason IS NOT NULL"""

MISSING_SESSION_RUNS_SQL = f"""
WITH present AS {TRADED_DAYS},
spans AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi FROM present GROUP BY ALL),
sessions AS (
    SELECT session_date AS trade_date, row_number() OVER (ORDER BY session_date) AS number
    FROM market_days),
missing AS (
    SELECT *, number - row_number() OVER (PARTITION BY ticker ORDER BY number) AS run
    FROM (SELECT * FROM spans JOIN sessions ON trade_date > lo AND trade_date < hi)
    ANTI JOIN present USING (ticker, trade_date))
SELECT ticker, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
       count(*) AS n_sessions
FROM missing GROUP BY ticker, run"""

BAR_FRESHNESS_SQL = f"""
WITH ends AS (
    SELECT ticker, max(timestamp) AS last_bar, max({to_exchange_date("timestamp")}) AS last_date
    FROM {TIMESTAMPED_BARS} GROUP BY ticker),
lags AS (
    SELECT ticker, last_bar, CAST(count(session_date) AS INT) AS sessions_behind
    FROM (SELECT *, max(last_date) OVER () AS newest FROM ends)
    LEFT JOIN market_days ON session_date > last_date AND session_date <= newest GROUP BY ALL)
SELECT * FROM {UNIVERSE} LEFT JOIN lags USING (ticker)"""

PRICE_SPIKE_OUTLIERS_SQL = f"""
SELECT ticker, timestamp, close, median(close) OVER around AS local_median,
       close / local_median - 1 AS deviation
FROM {HOURLY_CLOSES} WINDOW around AS ({BY_TIME} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around = 11 AND round(abs(deviation), 9) > 0.15"""

STALE_PRICE_RUNS_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER ({BY_TIME})
              - row_number() OVER (PARTITION BY ticker, close ORDER BY timestamp) AS run
    FROM {HOURLY_CLOSES})
SELECT ticker, min(timestamp) AS first_bar, max(timestamp) AS last_bar, count(*) AS n_bars, close
FROM runs GROUP BY ticker, close, run HAVING count(*) >= 10"""

UNADJUSTED_SPLIT_JUMPS_SQL = f"""
WITH moves AS (
    SELECT ticker, ex_date, expected,
           arg_min(close, trade_date) FILTER (trade_date >= ex_date)
           / arg_max(close, trade_date) FILTER (trade_date < ex_date) AS observed
    FROM (SELECT ticker, ex_date, product(ratio) AS expected FROM {SPLITS} GROUP BY ALL)
    JOIN {DAILY_CLOSES} USING (ticker) GROUP BY ALL)
SELECT *, abs(ln(observed) - ln(expected)) + 1e-9 < abs(ln(observed)) AS unadjusted
FROM moves WHERE observed IS NOT NULL"""

RECONCILE_TRADES_WITH_BARS_SQL = f"""
WITH usable AS (
    SELECT * FROM {latest("raw_bars")} WHERE isfinite(high) AND 0 < low AND low <= high),
matched AS (
    SELECT t.ticker, {to_exchange_date("traded_at")} AS trade_date, price, low, high, fetched_on
    FROM {TRADES} t LEFT JOIN usable b
      ON b.ticker = t.ticker AND b.timestamp = date_trunc('hour', traded_at)),
adjusted AS (
    SELECT *, price * coalesce((
        SELECT product(ratio) FROM {SPLITS} s
        WHERE s.ticker = m.ticker AND ex_date > trade_date AND ex_date <= fetched_on), 1) AS paid
    FROM matched m)
SELECT ticker, trade_date, count(*) AS n_trades, count(*) - count(low) AS n_no_bar,
       count(*) FILTER (round(paid / high, 9) > 1.01 OR round(paid / low, 9) < 0.99) AS n_outside
FROM adjusted GROUP BY ALL"""
