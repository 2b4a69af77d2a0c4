"""DuckDB SQL equivalents of the pattern jobs."""

from barlake.plans.inputs_sql import (
    BY_DAY,
    BY_TIME,
    DAILY_CLOSES,
    HOURLY_CLOSES,
    VALID_OHLC_BARS,
)

PRICE_PATTERN_FLAGS_SQL = f"""
SELECT ticker, timestamp,
       count(*) OVER recent = 20 AND close > max(high) OVER recent AS breakout_up,
       count(*) OVER recent = 20 AND close < min(low) OVER recent AS breakout_down,
       (low > lag(high) OVER bars) IS TRUE AS gap_up,
       (high < lag(low) OVER bars) IS TRUE AS gap_down,
       (high < lag(high) OVER bars AND low > lag(low) OVER bars) IS TRUE AS inside_bar
FROM {VALID_OHLC_BARS}
WINDOW bars AS ({BY_TIME}), recent AS ({BY_TIME} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""

PATTERN_FORWARD_RETURNS_SQL = f"""
WITH events AS (
    SELECT * FROM (SELECT *, true AS "any" FROM ({PRICE_PATTERN_FLAGS_SQL}))
    UNPIVOT (shows FOR pattern IN ("any", breakout_up, breakout_down, gap_up, gap_down, inside_bar))
    WHERE shows),
outcomes AS (
    SELECT ticker, timestamp, horizon,
           lead(close, horizon) OVER (PARTITION BY horizon, ticker ORDER BY timestamp) / close - 1
           AS r
    FROM {VALID_OHLC_BARS}, unnest([1, 5, 20]) h(horizon))
SELECT pattern, horizon, count(*) AS n_events, avg(r) AS mean_return,
       avg(CAST(r > 0 AS INT)) AS hit_rate
FROM events JOIN outcomes USING (ticker, timestamp) WHERE r IS NOT NULL GROUP BY ALL"""

SWING_PIVOTS_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT ticker, {{time: timestamp, close: close}} AS bar, row_number() OVER ({BY_TIME}) AS n
    FROM {HOURLY_CLOSES}),
steps AS (
    SELECT ticker, n, true AS seeks_peak, bar AS candidate, if(false, bar, NULL) AS confirmed
    FROM closes WHERE n = 1
    UNION ALL
    SELECT ticker, n, seeks_peak <> confirms, if(confirms OR improves, bar, candidate),
           if(confirms, candidate, NULL)
    FROM (SELECT c.*, seeks_peak, candidate, round(bar.close / candidate.close, 9) AS ratio,
                 if(seeks_peak, ratio <= 0.95, ratio >= 1.05) AS confirms,
                 if(seeks_peak, bar.close > candidate.close, bar.close < candidate.close)
                 AS improves
          FROM steps s JOIN closes c ON c.ticker = s.ticker AND c.n = s.n + 1))
SELECT ticker, confirmed.time AS timestamp, confirmed.close AS close,
       if(seeks_peak, 'trough', 'peak') AS kind, candidate.time AS confirmed_at
FROM steps WHERE confirmed.time IS NOT NULL"""

CHART_FORMATIONS_SQL = f"""
WITH closes AS {DAILY_CLOSES},
tops AS (
    SELECT *, max(trade_date) OVER around AS known_on FROM closes
    WINDOW around AS ({BY_DAY} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(close) OVER around = 6 AND close > max(close) OVER around),
peaks AS (SELECT *, row_number() OVER ({BY_DAY}) AS n FROM tops)
SELECT a.ticker, 'double_top' AS formation, a.trade_date AS start_date, b.trade_date AS end_date,
       b.known_on, greatest(a.close, b.close) AS top
FROM peaks a JOIN peaks b ON b.ticker = a.ticker AND b.n = a.n + 1
WHERE round(least(a.close, b.close) / greatest(a.close, b.close), 9) >= 0.98
  AND EXISTS (
    SELECT 1 FROM closes d
    WHERE d.ticker = a.ticker AND d.trade_date > a.trade_date AND d.trade_date < b.trade_date
      AND round(d.close / least(a.close, b.close), 9) <= 0.95)
UNION ALL
SELECT a.ticker, 'head_and_shoulders', a.trade_date, c.trade_date, c.known_on, b.close
FROM peaks a JOIN peaks b ON b.ticker = a.ticker AND b.n = a.n + 1
JOIN peaks c ON c.ticker = a.ticker AND c.n = a.n + 2
WHERE round(b.close / a.close, 9) >= 1.03 AND round(b.close / c.close, 9) >= 1.03
  AND round(least(a.close, c.close) / greatest(a.close, c.close), 9) >= 0.97"""

# Z-score normalised price windows, the input to shape clustering and similarity search.
PRICE_SHAPES_SQL = f"""
WITH windows AS (
    SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, avg(close) AS mean,
           stddev_pop(close) AS deviation, list(close ORDER BY trade_date) AS closes
    FROM (SELECT *, (row_number() OVER ({BY_DAY} DESC) - 1) // 20 AS age FROM {DAILY_CLOSES})
    GROUP BY ticker, age HAVING count(*) = 20 AND min(close) < max(close))
SELECT ticker, start_date, end_date, [(close - mean) / deviation FOR close IN closes] AS shape
FROM windows"""
