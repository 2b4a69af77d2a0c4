"""DuckDB SQL equivalents of the cross-sectional jobs."""

from barlake.plans.inputs_sql import (
    UNIVERSE_FILTER,
    BY_DAY,
    DAILY_CLOSES,
    DAILY_RETURNS,
    MONTHLY_RETURNS,
    UNIVERSE,
)


def _average_rank(column: str) -> str:
    return f"""rank() OVER (PARTITION BY trade_date ORDER BY {column})
               + (count(*) OVER (PARTITION BY trade_date, {column}) - 1) / 2"""


_CORRELATIONS = f"""(
    SELECT a.ticker, b.ticker AS peer, round(corr(a.r, b.r), 9) AS correlation, count(*) AS n_days
    FROM {DAILY_RETURNS} a JOIN {DAILY_RETURNS} b USING (trade_date) WHERE a.ticker <> b.ticker
    GROUP BY ALL HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))"""

MOMENTUM_RANK_CORRELATION_SQL = f"""
WITH ratios AS (
    SELECT trade_date, round(close / lag(close, 20) OVER ({BY_DAY}), 9) AS momentum,
           round(lead(close) OVER ({BY_DAY}) / close, 9) AS outcome
    FROM {DAILY_CLOSES} QUALIFY momentum IS NOT NULL AND outcome IS NOT NULL),
ranks AS (SELECT *, {_average_rank("momentum")} AS x, {_average_rank("outcome")} AS y FROM ratios)
SELECT trade_date, count(*) AS n_tickers,
       if(min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 9), NULL) AS rank_correlation
FROM ranks GROUP BY trade_date HAVING count(*) >= 3"""

ROLLING_MARKET_BETA_SQL = f"""
WITH paired AS (SELECT *, avg(r) OVER (PARTITION BY trade_date) AS m FROM {DAILY_RETURNS}),
windows AS (
    SELECT ticker, trade_date, regr_slope(r, m) OVER recent AS slope, corr(r, m) OVER recent AS fit,
           min(m) OVER recent < max(m) OVER recent AS market_moves,
           min(r) OVER recent < max(r) OVER recent AS ticker_moves
    FROM paired WINDOW recent AS ({BY_DAY} ROWS 59 PRECEDING) QUALIFY count(*) OVER recent = 60)
SELECT ticker, trade_date, if(market_moves, if(ticker_moves, slope, 0), NULL) AS beta,
       if(market_moves AND ticker_moves, fit, NULL) AS correlation
FROM windows"""

SURVIVORSHIP_BIAS_SQL = f"""
WITH dated AS (
    SELECT *, (SELECT max(pulled_on) FROM listing_pulls WHERE pulled_on <= month_start) AS own_pull
    FROM {MONTHLY_RETURNS}),
marked AS (
    SELECT *, ticker IN {UNIVERSE} AS in_today,
           ticker IN (SELECT ticker FROM listing_pulls WHERE pulled_on = own_pull AND {UNIVERSE_FILTER})
           AS in_own
    FROM dated)
SELECT month_start, count(*) FILTER (in_today) AS n_today, avg(r) FILTER (in_today) AS mean_today,
       count(*) FILTER (in_own) AS n_then, avg(r) FILTER (in_own) AS mean_then
FROM marked GROUP BY month_start"""

TOP_CORRELATED_PEERS_SQL = f"""
SELECT ticker,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INT)
       AS position, peer, correlation, n_days
FROM {_CORRELATIONS} QUALIFY position <= 5"""

CORRELATION_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {_CORRELATIONS} WHERE correlation >= 0.7),
reach(ticker, member) AS (
    SELECT ticker, ticker FROM {DAILY_CLOSES}
    UNION SELECT reach.ticker, peer FROM reach JOIN links ON links.ticker = member)
SELECT ticker, min(member) AS leader, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS n_links
FROM reach GROUP BY ticker"""
