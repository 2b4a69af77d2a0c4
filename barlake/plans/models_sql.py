"""DuckDB SQL equivalents of the model inputs. Model training has no SQL equivalent."""

from barlake.plans.inputs_sql import BY_DAY, DAILY_CLOSES

REGIME_FEATURES_SQL = f"""
WITH moves AS (SELECT *, ln(close / lag(close) OVER ({BY_DAY})) AS move FROM {DAILY_CLOSES})
SELECT ticker, trade_date, ln(close / lag(close, 20) OVER ({BY_DAY})) AS trend,
       stddev_samp(move) OVER ({BY_DAY} ROWS 19 PRECEDING) AS volatility
FROM moves QUALIFY trend IS NOT NULL"""

DIRECTION_EXAMPLES_SQL = f"""
SELECT ticker, trade_date, ln(close / lag(close, 1) OVER days) AS x1,
       ln(close / lag(close, 5) OVER days) AS x5, ln(close / lag(close, 20) OVER days) AS x20,
       lead(trade_date) OVER days AS known_on, lead(close) OVER days > close AS went_up
FROM {DAILY_CLOSES} WINDOW days AS ({BY_DAY}) QUALIFY x20 IS NOT NULL AND known_on IS NOT NULL"""
