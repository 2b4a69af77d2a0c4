"""DuckDB reference queries for the bar jobs."""

from barlake.plans.inputs_sql import (
    BAR_COLUMNS,
    DAILY_CLOSES,
    HOURLY_CLOSES,
    MONTH_START,
    VALID_OHLC_BARS,
    SPLITS,
    TIMESTAMPED_BARS,
    TRADE_BAR_AGGREGATES,
    TRADES,
    UNIVERSE,
    to_exchange_date,
    to_exchange_time,
    latest,
    positive,
    cumulative_split_factor,
)

_VWAP_FILTER_SQL = f"FILTER ({positive('b.volume')} AND isfinite(b.vwap))"
_RESAMPLE_AGGREGATES_SQL = f"""
    first(open ORDER BY b.timestamp) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY b.timestamp) AS close,
    coalesce(sum(b.volume) FILTER ({positive("b.volume")}), 0) AS volume,
    sum(b.vwap * b.volume) {_VWAP_FILTER_SQL} / sum(b.volume) {_VWAP_FILTER_SQL} AS vwap,
    CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions"""


def _split_adjusted_sql(bars_sql: str, basis_date: str) -> str:
    return f"""
    SELECT ticker, timestamp, open * factor AS open, high * factor AS high, low * factor AS low,
           close * factor AS close, volume / factor AS volume, vwap * factor AS vwap,
           transactions, factor
    FROM (SELECT *, coalesce((SELECT product(ratio) FROM {SPLITS} s
                              WHERE s.ticker = b.ticker AND ex_date > {basis_date}), 1) AS factor
          FROM {bars_sql} b)"""


BUILD_BARS_FROM_TRADES_SQL = f"""
SELECT timespan, multiplier, ticker, time_bucket(width, traded_at) AS timestamp, {TRADE_BAR_AGGREGATES}
FROM {TRADES}, (VALUES ('hour', 1, INTERVAL 1 HOUR), ('minute', 5, INTERVAL 5 MINUTE))
     widths(timespan, multiplier, width)
GROUP BY ALL"""

SPLIT_ADJUSTED_BARS_SQL = _split_adjusted_sql(
    f"(SELECT * FROM ({BUILD_BARS_FROM_TRADES_SQL}) WHERE timespan = 'hour')",
    to_exchange_date("b.timestamp"),
)

REBASE_STORED_BARS_SQL = _split_adjusted_sql(latest("raw_bars"), "b.fetched_on")

RESAMPLE_BARS_FIXED_SQL = f"""
SELECT ticker, time_bucket(INTERVAL 4 HOUR, b.timestamp) AS timestamp, {_RESAMPLE_AGGREGATES_SQL}
FROM {VALID_OHLC_BARS} b GROUP BY 1, 2"""

RESAMPLE_BARS_CALENDAR_SQL = f"""
SELECT timespan, ticker, date_trunc(timespan, b.timestamp) AS timestamp, {_RESAMPLE_AGGREGATES_SQL}
FROM {VALID_OHLC_BARS} b, (SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS timespan)
GROUP BY 1, 2, 3"""

REGULAR_SESSION_BARS_SQL = f"""
SELECT ticker, session_date, count(*) AS n_bars, {_RESAMPLE_AGGREGATES_SQL}
FROM {VALID_OHLC_BARS} b JOIN market_days
  ON b.timestamp < timezone('UTC', close_at)
 AND b.timestamp + INTERVAL 1 HOUR > timezone('UTC', open_at)
GROUP BY 1, 2"""

FORWARD_FILLED_CLOSES_SQL = f"""
WITH closes AS {DAILY_CLOSES},
spans AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi FROM closes GROUP BY ALL),
panel AS (SELECT ticker, session_date FROM spans JOIN market_days ON session_date BETWEEN lo AND hi)
SELECT p.ticker, session_date, close, trade_date AS close_date, trade_date < session_date AS filled
FROM panel p ASOF JOIN closes c ON p.ticker = c.ticker AND session_date >= trade_date"""

EARLIEST_BARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY timestamp, ticker, seq) AS INT) AS position, {BAR_COLUMNS}
FROM {TIMESTAMPED_BARS} QUALIFY position <= 10"""

BARS_PER_TICKER_SQL = f"""
SELECT ticker, count(*) AS n_bars, count(DISTINCT timestamp) AS n_times,
       ticker IN {UNIVERSE} AS in_universe,
       row_number() OVER (ORDER BY count(*) DESC, ticker) AS position
FROM raw_bars GROUP BY ticker"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
SELECT ticker, CAST(hour({to_exchange_time("timestamp")}) AS INT) AS local_hour, count(*) AS n_bars,
       avg(volume) AS mean_volume,
       sum(volume) / sum(sum(volume)) OVER (PARTITION BY ticker) AS volume_share
FROM {latest("raw_bars", positive("volume"))} GROUP BY 1, 2"""

_TRADED_BARS_SQL = latest("raw_bars", f"{positive('close')} AND {positive('volume')}")

TOP_LIQUID_TICKERS_SQL = f"""
WITH turnover AS (
    SELECT {MONTH_START} AS month_start, ticker, sum(close * volume) AS dollar_volume
    FROM {_TRADED_BARS_SQL} SEMI JOIN {UNIVERSE} USING (ticker) GROUP BY ALL)
SELECT month_start,
       CAST(row_number() OVER (PARTITION BY month_start ORDER BY round(dollar_volume) DESC, ticker)
            AS INT) AS position,
       ticker, dollar_volume,
       dollar_volume / sum(dollar_volume) OVER (PARTITION BY month_start) AS share
FROM turnover QUALIFY position <= 20"""

# Exact counts to compare with the sketch estimates.
EXACT_ACTIVITY_SQL = """
WITH days AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM trades),
periods AS (
    SELECT *, 'day' AS grain, day AS period_start FROM days
    UNION ALL SELECT *, 'week', CAST(date_trunc('week', day) AS DATE) FROM days
    UNION ALL SELECT *, 'all', min(day) OVER () FROM days)
SELECT grain, period_start, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       count(DISTINCT trade_id) AS n_trades
FROM periods GROUP BY ALL"""

MARK_TRADES_TO_BARS_SQL = f"""
WITH marked AS (
    SELECT t.*, b.timestamp AS bar_time, close, fetched_on, {to_exchange_date("traded_at")} AS day
    FROM {TRADES} t ASOF LEFT JOIN {HOURLY_CLOSES} b
      ON t.ticker = b.ticker AND t.traded_at - INTERVAL 1 HOUR >= b.timestamp),
restated AS (
    SELECT trade_id, ticker, traded_at AS timestamp, price, bar_time,
           close * {cumulative_split_factor("m.ticker", "m.day")}
                 / {cumulative_split_factor("m.ticker", "m.fetched_on")} AS reference_price
    FROM marked m)
SELECT *, price / reference_price AS price_ratio FROM restated"""

TRADE_MARKOUTS_SQL = f"""
WITH marked AS (
    SELECT t.*, if(b.timestamp <= traded_at + INTERVAL '4 days 23 hours', b.timestamp, NULL) AS bar,
           if(bar IS NULL, NULL, b.close) AS close, fetched_on, {to_exchange_date("traded_at")} AS day
    FROM {TRADES} t ASOF LEFT JOIN {HOURLY_CLOSES} b
      ON t.ticker = b.ticker AND t.traded_at + INTERVAL 23 HOUR <= b.timestamp),
restated AS (
    SELECT trade_id, ticker, traded_at AS timestamp, price, bar AS bar_time,
           close * {cumulative_split_factor("m.ticker", "m.day")}
                 / {cumulative_split_factor("m.ticker", "m.fetched_on")} AS reference_price
    FROM marked m)
SELECT *, reference_price / price - 1 AS markout FROM restated"""
