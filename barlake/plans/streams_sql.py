"""DuckDB reference queries for the final output of the streaming jobs."""

from barlake.plans.inputs_sql import (
    DIM,
    MERGED_BARS,
    MONTH_COLUMNS,
    TIMESTAMPED_BARS,
    TRADE_BAR_AGGREGATES,
    TRADES,
    to_exchange_date,
    positive,
)

_IS_LATE = "reported_at >= date_trunc('hour', traded_at) + INTERVAL 2 HOUR"

LATE_TRADE_IDS_SQL = f"SELECT trade_id FROM {TRADES} WHERE {_IS_LATE}"

STREAM_HOURLY_BARS_SQL = f"""
WITH on_time AS (SELECT * FROM {TRADES} WHERE NOT {_IS_LATE})
SELECT ticker, date_trunc('hour', traded_at) AS timestamp, {TRADE_BAR_AGGREGATES}
FROM on_time
WHERE date_trunc('hour', traded_at) + INTERVAL 2 HOUR <= (SELECT max(traded_at) FROM on_time)
GROUP BY ALL"""

STREAM_TRADES_TO_LAKE_SQL = f"""
SELECT ticker, {to_exchange_date("traded_at")} AS trade_date, {TRADE_BAR_AGGREGATES}
FROM {TRADES} GROUP BY ALL"""

STREAM_LATEST_PRICES_SQL = f"""
SELECT ticker, name, primary_exchange, trade_id, traded_at AS timestamp, price
FROM {TRADES} JOIN {DIM} USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY traded_at DESC, trade_id DESC) = 1"""

STREAM_BREAKOUT_ALERTS_SQL = f"""
WITH accepted AS (
    SELECT * FROM {TIMESTAMPED_BARS} WHERE {positive("close")}
    QUALIFY (timestamp > max(timestamp) OVER (
        PARTITION BY ticker ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        IS NOT FALSE),
ranges AS (
    SELECT *, max(close) OVER recent AS highest, min(close) OVER recent AS lowest FROM accepted
    WINDOW recent AS (PARTITION BY ticker ORDER BY seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 20)
SELECT ticker, timestamp, if(close > highest, 'up', 'down') AS direction, close,
       if(close > highest, highest, lowest) AS level
FROM ranges WHERE close NOT BETWEEN lowest AND highest"""

STREAM_BAR_UPSERTS_SQL = f"""
SELECT ticker, {MONTH_COLUMNS}, count(*) AS n_bars, count(*) FILTER (is_update) AS n_updated,
       max(timestamp) AS last_bar, last(close ORDER BY timestamp) AS last_close,
       coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume
FROM {MERGED_BARS} GROUP BY ALL"""
