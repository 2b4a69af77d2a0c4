"""DuckDB reference queries for the signal, backtest and performance jobs."""

from barlake.plans.ingestion_sql import BACKFILLED_BARS
from barlake.plans.inputs_sql import (
    UNIVERSE_FILTER,
    BY_DAY,
    BY_TIME,
    DAILY_CLOSES,
    DAILY_RETURNS,
    HOURLY_CLOSES,
    HOURLY_RETURNS,
    MONTH_START,
    VALID_OHLC_BARS,
    UNIVERSE,
    daily_closes,
)

_SHARPE_RATIO = "avg(p) / nullif(stddev_samp(p), 0) * sqrt(252)"


def _crossover_signal(fast: str, slow: str) -> str:
    return f"CAST(if(abs({fast} - {slow}) > 1e-9 * {slow}, sign({fast} - {slow}), 0) AS INT)"


def _momentum_signal(lookback: int | str, window: str) -> str:
    return f"CAST(coalesce(sign(close - lag(close, {lookback}) OVER ({window})), 0) AS INT)"


def _finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _daily_strategy_returns(closes_sql: str) -> str:
    return f"""(
    WITH signals AS (
        SELECT *, 'hold' AS strategy, 1 AS signal FROM {closes_sql}
        UNION ALL SELECT *, 'momentum', {_momentum_signal(20, BY_DAY)} FROM {closes_sql}),
    earnings AS (
        SELECT *, lag(signal) OVER days * (close / lag(close) OVER days - 1) AS earning,
               abs(lag(signal) OVER days - lag(signal, 2, 0) OVER days) AS traded
        FROM signals WINDOW days AS (PARTITION BY strategy, ticker ORDER BY trade_date)
        QUALIFY lag(tradable) OVER days)
    SELECT strategy, trade_date, avg(earning) AS p, avg(traded) AS turnover, count(*) AS n_tickers
    FROM earnings GROUP BY ALL)"""


def _build_backtest_sql(closes_sql: str) -> str:
    return f"""
    WITH curve AS (
        SELECT *, product(greatest(1 + p, 0)) OVER days AS value
        FROM {_daily_strategy_returns(closes_sql)} WINDOW days AS (PARTITION BY strategy ORDER BY trade_date)),
    peaks AS (
        SELECT *, greatest(max(value) OVER (PARTITION BY strategy ORDER BY trade_date), 1) AS peak
        FROM curve),
    report AS (
        SELECT strategy, count(p) AS n_days, arg_max(value, trade_date) AS final_value,
               {_SHARPE_RATIO} AS sharpe, min(value / peak - 1) AS max_drawdown,
               (SELECT nullif(max(trade_date) - min(trade_date), 0) FROM {closes_sql}) AS days
        FROM (VALUES ('hold'), ('momentum')) names(strategy) LEFT JOIN peaks USING (strategy)
        GROUP BY strategy)
    SELECT * EXCLUDE (days), {_finite_or_null("pow(final_value, 365.25 / days) - 1")} AS cagr
    FROM report"""


MA_CROSSOVER_SIGNAL_SQL = f"""
WITH means AS (
    SELECT ticker, timestamp,
           CASE WHEN count(*) OVER short = 10 THEN avg(close) OVER short END AS fast,
           CASE WHEN count(*) OVER long = 50 THEN avg(close) OVER long END AS slow
    FROM {HOURLY_CLOSES}
    WINDOW short AS ({BY_TIME} ROWS 9 PRECEDING), long AS ({BY_TIME} ROWS 49 PRECEDING))
SELECT *, {_crossover_signal("fast", "slow")} AS signal FROM means"""

MOMENTUM_SIGNAL_SQL = f"""
SELECT ticker, timestamp, r AS bar_return, close / lag(close, 20) OVER ({BY_TIME}) - 1 AS momentum,
       {_momentum_signal(20, BY_TIME)} AS signal
FROM {HOURLY_RETURNS}"""

EMA_CROSSOVER_SIGNAL_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT ticker, timestamp, close, row_number() OVER ({BY_TIME}) AS n FROM {HOURLY_CLOSES}),
averages AS (
    SELECT ticker, timestamp, n, close AS fast, close AS slow FROM closes WHERE n = 1
    UNION ALL
    SELECT c.ticker, c.timestamp, c.n,
           fast + (close - fast) * 2 / 13, slow + (close - slow) * 2 / 27
    FROM averages a JOIN closes c ON c.ticker = a.ticker AND c.n = a.n + 1)
SELECT ticker, timestamp, fast, slow, if(n > 25, {_crossover_signal("fast", "slow")}, 0) AS signal
FROM averages"""

STRATEGY_PERIOD_RETURNS_SQL = f"""
WITH earnings AS (
    SELECT timestamp, lag(signal) OVER ({BY_TIME}) * bar_return AS earning
    FROM ({MOMENTUM_SIGNAL_SQL})),
steps AS (SELECT timestamp, avg(earning) AS p FROM earnings WHERE earning IS NOT NULL GROUP BY ALL)
SELECT {MONTH_START} AS month_start, count(*) AS n_steps, avg(p) AS mean_return,
       product(greatest(1 + p, 0)) AS growth
FROM steps GROUP BY ALL"""

_UNIVERSE_CLOSES = f"""(
    SELECT *, true AS tradable FROM {DAILY_CLOSES} SEMI JOIN {UNIVERSE} USING (ticker))"""

BACKTEST_REPORT_SQL = _build_backtest_sql(_UNIVERSE_CLOSES)

BACKTEST_FROM_LAKE_SQL = f"""
WITH curve AS (
    SELECT strategy, trade_date, n_tickers, greatest(1 + p, 0) AS growth,
           product(greatest(1 + p, 0)) OVER (PARTITION BY strategy ORDER BY trade_date) AS value
    FROM {_daily_strategy_returns(f"(SELECT *, true AS tradable FROM {daily_closes(BACKFILLED_BARS)})")})
SELECT *, greatest(max(value) OVER (PARTITION BY strategy ORDER BY trade_date), 1) AS peak
FROM curve"""

WALK_FORWARD_PORTFOLIO_SQL = f"""
WITH closes AS MATERIALIZED (
    SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS m,
           ln(close / lag(close) OVER days) AS r, close / lag(close, 60) OVER days AS momentum
    FROM {DAILY_CLOSES} WINDOW days AS ({BY_DAY})),
measured AS (SELECT *, stddev_samp(r) OVER ({BY_DAY} ROWS 59 PRECEDING) AS volatility FROM closes),
candidates AS (
    SELECT month_start, ticker, close, momentum, volatility
    FROM measured JOIN (SELECT DISTINCT m AS month_start FROM closes)
      ON m + INTERVAL 1 MONTH = month_start
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, m)),
held AS (
    SELECT * FROM candidates WHERE momentum IS NOT NULL AND volatility >= 1e-6
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY round(momentum, 9) DESC, ticker)
            <= (count(*) OVER (PARTITION BY month_start) + 4) // 5),
weighted AS (
    SELECT month_start, h.ticker, c.close / h.close AS growth,
           1 / volatility / sum(1 / volatility) OVER (PARTITION BY month_start) AS weight
    FROM held h ASOF JOIN closes c ON h.ticker = c.ticker AND last_day(month_start) >= trade_date),
capitals AS (
    SELECT month_start, coalesce(product(sum(weight * growth)) OVER (
        ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS capital
    FROM weighted GROUP BY month_start)
SELECT month_start, ticker, weight, weight * capital AS start_value,
       weight * capital * growth AS end_value
FROM weighted JOIN capitals USING (month_start)"""

BREAKOUT_TRADE_LOG_SQL = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER ({BY_TIME}) AS i,
           close > max(high) OVER ({BY_TIME} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS breaks
    FROM {VALID_OHLC_BARS}),
offers AS MATERIALIZED (
    SELECT s.ticker, e.timestamp AS entry_time, x.timestamp AS exit_time, e.open AS entry_price,
           CASE WHEN round(x.low / e.open, 9) <= 0.95 THEN 'stop'
                WHEN round(x.high / e.open, 9) >= 1.1 THEN 'target'
                WHEN x.i - s.i = 40 THEN 'time' WHEN x.i = n THEN 'end' END AS reason,
           CASE reason WHEN 'stop' THEN least(x.open, 0.95 * e.open)
                       WHEN 'target' THEN greatest(x.open, 1.1 * e.open)
                       ELSE x.close END AS exit_price,
           CAST(x.i - s.i AS INT) AS n_bars
    FROM bars s JOIN (SELECT ticker, count(*) AS n FROM bars GROUP BY ticker) USING (ticker)
    JOIN bars e ON e.ticker = s.ticker AND e.i = s.i + 1
    JOIN bars x ON x.ticker = s.ticker AND x.i BETWEEN s.i + 1 AND s.i + 40
    WHERE s.breaks AND s.i > 20 AND reason IS NOT NULL
    QUALIFY x.i = min(x.i) OVER (PARTITION BY s.ticker, s.i)),
taken AS (
    SELECT * FROM offers QUALIFY entry_time = min(entry_time) OVER (PARTITION BY ticker)
    UNION ALL
    SELECT o.* FROM taken t JOIN offers o ON o.ticker = t.ticker AND o.entry_time > t.exit_time
    QUALIFY o.entry_time = min(o.entry_time) OVER (PARTITION BY o.ticker))
SELECT ticker, entry_time, exit_time, entry_price, exit_price, reason, n_bars FROM taken"""

POINT_IN_TIME_BACKTEST_SQL = _build_backtest_sql(f"""(
    SELECT *, ticker IN (SELECT ticker FROM listing_pulls WHERE pulled_on = pull AND {UNIVERSE_FILTER})
              AS tradable
    FROM (SELECT *, (SELECT max(pulled_on) FROM listing_pulls WHERE pulled_on <= trade_date) AS pull
          FROM {DAILY_CLOSES}))""")

TRADING_COST_SENSITIVITY_SQL = f"""
SELECT strategy, cost_bps, avg(turnover) AS daily_turnover, avg(p) AS mean_return,
       {_SHARPE_RATIO} AS sharpe, product(greatest(1 + p, 0)) AS final_value
FROM (SELECT * REPLACE (p - turnover * cost_bps * 1e-4 AS p)
      FROM {_daily_strategy_returns(_UNIVERSE_CLOSES)}, unnest([0, 5, 10, 25]) costs(cost_bps))
GROUP BY ALL"""

CROSSOVER_PARAMETER_SWEEP_SQL = f"""
WITH grid AS (SELECT * FROM unnest([5, 10, 20]) f(fast), unnest([30, 50, 100]) s(slow)),
means AS (
    SELECT *, row_number() OVER days AS n,
           avg(close) OVER (days ROWS fast - 1 PRECEDING) AS a,
           avg(close) OVER (days ROWS slow - 1 PRECEDING) AS b
    FROM {DAILY_CLOSES}, grid WINDOW days AS (PARTITION BY fast, slow, ticker ORDER BY trade_date)),
signals AS (SELECT *, if(n >= slow, {_crossover_signal("a", "b")}, 0) AS signal FROM means),
positions AS (
    SELECT *, lag(signal) OVER days AS held, close / lag(close) OVER days - 1 AS r
    FROM signals WINDOW days AS (PARTITION BY fast, slow, ticker ORDER BY trade_date)),
steps AS (
    SELECT fast, slow, trade_date, avg(held * r) AS p, count(*) FILTER (held <> signal) AS switches
    FROM positions GROUP BY ALL)
SELECT fast, slow, count(p) AS n_days, avg(p) AS mean_return, {_SHARPE_RATIO} AS sharpe,
       CAST(coalesce(sum(switches), 0) AS BIGINT) AS n_switches
FROM grid LEFT JOIN steps USING (fast, slow) GROUP BY ALL"""

WALK_FORWARD_SELECTION_SQL = f"""
WITH signals AS (
    SELECT *, {_momentum_signal("lookback", "PARTITION BY lookback, ticker ORDER BY trade_date")} AS signal
    FROM {DAILY_CLOSES}, unnest([5, 10, 20, 60]) l(lookback)),
earnings AS (
    SELECT ticker, lookback, CAST(date_trunc('quarter', trade_date) AS DATE) AS earned_in,
           lag(signal) OVER days * (close / lag(close) OVER days - 1) AS earning
    FROM signals WINDOW days AS (PARTITION BY lookback, ticker ORDER BY trade_date)
    QUALIFY earning IS NOT NULL),
scores AS (
    SELECT ticker, quarter_start, lookback,
           round(sum(earning) FILTER (earned_in < quarter_start), 9) AS train,
           count(*) FILTER (earned_in < quarter_start) AS n_train,
           sum(earning) FILTER (earned_in = quarter_start) AS test,
           count(*) FILTER (earned_in = quarter_start) AS n_test
    FROM (SELECT DISTINCT ticker, earned_in AS quarter_start FROM earnings)
    JOIN earnings USING (ticker)
    WHERE earned_in BETWEEN quarter_start - INTERVAL 6 MONTH AND quarter_start GROUP BY ALL)
SELECT ticker, quarter_start, lookback, 1 + train AS train_score, 1 + test AS test_score, n_test
FROM scores WHERE n_train >= 20
QUALIFY row_number() OVER (PARTITION BY ticker, quarter_start ORDER BY train DESC, lookback) = 1"""

SHARPE_RATIOS_SQL = f"""
SELECT ticker, CAST(year(trade_date) AS INT) AS year, count(*) AS n_returns,
       avg(r - 0.04 / 252) AS mean_excess, stddev_samp(r) AS deviation,
       CASE WHEN deviation >= 1e-12 THEN mean_excess / deviation * sqrt(252) END AS sharpe
FROM {DAILY_RETURNS} GROUP BY 1, 2"""

DRAWDOWN_SERIES_SQL = f"""
WITH holdings AS (
    SELECT ticker, timestamp, close / first_value(close) OVER ({BY_TIME}) AS value
    FROM {HOURLY_CLOSES}),
falls AS (
    SELECT *, max(value) OVER ({BY_TIME}) AS peak, value / peak - 1 AS drawdown FROM holdings)
SELECT *, min(drawdown) OVER (PARTITION BY ticker) AS max_drawdown FROM falls"""

DRAWDOWN_EPISODES_SQL = f"""
WITH days AS (
    SELECT *, max(close) OVER ({BY_DAY}) AS peak, row_number() OVER ({BY_DAY}) AS n,
           lag(trade_date) OVER ({BY_DAY}) AS day_before,
           lead(trade_date) OVER ({BY_DAY}) AS day_after
    FROM {DAILY_CLOSES}),
losing AS (SELECT *, n - row_number() OVER ({BY_DAY}) AS run FROM days WHERE close < peak)
SELECT ticker, min(day_before) AS peak_date,
       first(trade_date ORDER BY close, trade_date) AS trough_date,
       last(day_after ORDER BY trade_date) AS recovery_date,
       min(close / peak) - 1 AS depth, count(*) AS n_closes
FROM losing GROUP BY ticker, run"""

TICKER_CAGR_SQL = f"""
WITH ends AS (
    SELECT ticker, arg_min(close, timestamp) AS first_close,
           arg_max(close, timestamp) AS last_close,
           CAST(CAST(max(timestamp) AS DATE) - CAST(min(timestamp) AS DATE) AS INT) AS days
    FROM {HOURLY_CLOSES} GROUP BY ticker)
SELECT *, {_finite_or_null("pow(last_close / first_close, 365.25 / nullif(days, 0)) - 1")} AS cagr
FROM ends"""

PRICE_PROFILE_SQL = f"""
SELECT ticker, min(timestamp) AS first_bar, max(timestamp) AS last_bar, count(*) AS n_bars,
       avg(r) AS mean_return, stddev_samp(r) AS deviation, quantile_cont(r, 0.05) AS p05,
       quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.95) AS p95
FROM {HOURLY_RETURNS} GROUP BY ticker"""

# Lower and upper bounds for each approximate return quantile, allowing a 0.2% rank error.
RETURN_QUANTILE_BOUNDS_SQL = f"""
WITH periods AS (
    SELECT period, count(*) AS n, list(r ORDER BY r) AS sorted
    FROM {HOURLY_RETURNS}, unnest([strftime(timestamp, '%Y-%m'), 'all']) p(period)
    WHERE r IS NOT NULL GROUP BY period)
SELECT period, q AS "percent", n AS n_returns,
       sorted[greatest(CAST(floor(n * (q / 100 - 0.002)) AS BIGINT), 1)] AS lowest,
       sorted[least(CAST(ceil(1 + n * (q / 100 + 0.002)) AS BIGINT), n)] AS highest
FROM periods, unnest([1, 5, 50, 95, 99]) percents(q)"""

PAIRS_TRADING_BACKTEST_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, CAST(date_trunc('quarter', trade_date) AS DATE) AS q FROM {DAILY_CLOSES}),
shared AS MATERIALIZED (
    SELECT x.ticker AS ticker_a, y.ticker AS ticker_b, trade_date, x.q, x.close AS a, y.close AS b
    FROM closes x JOIN closes y USING (trade_date) WHERE x.ticker <> y.ticker),
formed AS (
    SELECT quarter_start, ticker_a, ticker_b, avg(ln(a / b)) AS mean,
           stddev_samp(ln(a / b)) AS deviation
    FROM shared JOIN (SELECT DISTINCT q AS quarter_start FROM closes)
      ON q < quarter_start AND q >= quarter_start - INTERVAL 6 MONTH
    GROUP BY ALL HAVING count(*) >= 60 AND round(deviation, 9) > 1e-6),
chosen AS MATERIALIZED (
    SELECT * FROM formed QUALIFY row_number() OVER (
        PARTITION BY quarter_start, ticker_a ORDER BY round(deviation, 9), ticker_b) = 1),
pairs AS MATERIALIZED (
    SELECT x.*, row_number() OVER (ORDER BY x.quarter_start, x.ticker_a) AS pair
    FROM chosen x SEMI JOIN chosen y
      ON x.quarter_start = y.quarter_start AND x.ticker_a = y.ticker_b AND x.ticker_b = y.ticker_a
    WHERE x.ticker_a < x.ticker_b),
days AS MATERIALIZED (
    SELECT pair, row_number() OVER w AS n, round((ln(a / b) - mean) / deviation, 9) AS z,
           coalesce(a / lag(a) OVER w - b / lag(b) OVER w, 0) / 2 AS gap
    FROM pairs JOIN shared USING (ticker_a, ticker_b) WHERE q = quarter_start
    WINDOW w AS (PARTITION BY pair ORDER BY trade_date)),
walk(pair, n, side, n_trades, growth) AS (
    SELECT pair, 0::BIGINT, 0, 0::BIGINT, 1::DOUBLE FROM pairs
    UNION ALL
    SELECT w.pair, d.n, if(side * z < 0, side, if(abs(z) > 2, -sign(z), 0)),
           n_trades + if(side * z >= 0 AND abs(z) > 2, 1, 0), growth * greatest(1 + side * gap, 0)
    FROM walk w JOIN days d ON d.pair = w.pair AND d.n = w.n + 1)
SELECT quarter_start, ticker_a, ticker_b, deviation, n AS n_days, n_trades, growth
FROM pairs JOIN walk USING (pair) QUALIFY n = max(n) OVER (PARTITION BY pair)"""

# Input returns for the bootstrap. The bootstrap estimates are random and have no SQL equivalent.
MOMENTUM_EARNINGS_SQL = f"""
SELECT ticker, trade_date, sign(lag(close) OVER days - lag(close, 21) OVER days)
       * (close / lag(close) OVER days - 1) AS earning
FROM {DAILY_CLOSES} WINDOW days AS ({BY_DAY}) QUALIFY earning IS NOT NULL"""
