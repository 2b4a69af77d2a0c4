"""Jobs that compute signals, backtest them and measure performance."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barlake.lake.backfill import DEFAULT_END, DEFAULT_START, backfill
from barlake.operators.bars import ohlc_series
from barlake.operators.joins import filter_tickers
from barlake.operators.pulls import build_dim_versions, with_point_in_time_membership
from barlake.plans import inputs
from barlake.research import backtest, performance
from barlake.research.bootstrap import (
    BootstrapConfig,
    compute_bootstrap_intervals,
    compute_rule_returns,
)
from barlake.research.ema import ema_crossover
from barlake.research.lake_backtest import backtest_lake
from barlake.research.pairs import PairsRule, backtest_pairs
from barlake.research.portfolio import build_momentum_portfolio
from barlake.research.signals import (
    Breakout,
    Hold,
    Momentum,
    MovingAverageCrossover,
    SignalRule,
    with_signals,
)
from barlake.research.trade_log import ExitRules, round_trips
from barlake.sources.tables import LandedTableSource, read_table
from barlake.storage import new_shared_path, write_and_read_back

logger = logging.getLogger(__name__)

MOMENTUM = Momentum(20)
MOMENTUM_VS_HOLD = {"hold": Hold(), "momentum": MOMENTUM}


def ma_crossover_signal(
    spark: SparkSession, data_dir: str, fast: int = 10, slow: int = 50
) -> DataFrame:
    """Every bar's two moving averages and their signal."""
    rule = MovingAverageCrossover(fast, slow)
    fast_mean, slow_mean = rule.means()
    return with_signals(inputs.load_hourly_closes(spark, data_dir), rule).select(
        "ticker",
        "timestamp",
        fast_mean.alias("fast"),
        slow_mean.alias("slow"),
        "signal",
    )


def momentum_signal(
    spark: SparkSession, data_dir: str, lookback: int = 20
) -> DataFrame:
    """Compute the return, momentum and signal for each bar."""
    rule = Momentum(lookback)
    return with_signals(inputs.load_hourly_closes(spark, data_dir), rule).select(
        "ticker", "timestamp", "bar_return", rule.momentum().alias("momentum"), "signal"
    )


def ema_crossover_signal(
    spark: SparkSession, data_dir: str, fast: int = 12, slow: int = 26
) -> DataFrame:
    """Every bar's two exponential averages and their signal."""
    return ema_crossover(inputs.load_hourly_closes(spark, data_dir), fast, slow)


def strategy_period_returns(
    spark: SparkSession, data_dir: str, rule: SignalRule = MOMENTUM
) -> DataFrame:
    """Compute a rule's monthly performance on hourly bars, equally weighted across tickers."""
    return backtest.monthly_performance(
        inputs.load_hourly_closes(spark, data_dir), rule
    )


def backtest_report(
    spark: SparkSession,
    data_dir: str,
    strategies: Mapping[str, SignalRule] = MOMENTUM_VS_HOLD,
) -> DataFrame:
    """Report final value, Sharpe ratio, drawdown and growth of daily strategies on the universe."""
    closes = filter_tickers(
        inputs.load_daily_closes(spark, data_dir), inputs.universe(spark, data_dir)
    )
    return backtest.evaluate_strategies(closes, strategies)


def backtest_from_lake(
    spark: SparkSession,
    data_dir: str,
    strategies: Mapping[str, SignalRule] = MOMENTUM_VS_HOLD,
) -> DataFrame:
    """Backfill the universe, backtest on the stored bars, and return the daily equity curves.

    The per-strategy summary is saved and logged.
    """
    source = LandedTableSource(spark, data_dir)
    lake = backfill(
        spark, source, new_shared_path(spark, "lake"), refresh_dim=True
    ).lake
    result = backtest_lake(lake, DEFAULT_START, DEFAULT_END, strategies)
    path = new_shared_path(spark, "backtest-summary")
    logger.info(
        "backtest: %s, stored at %s",
        write_and_read_back(result.summary, path).collect(),
        path,
    )
    return result.curves


def walk_forward_portfolio(
    spark: SparkSession, data_dir: str, lookback: int = 60, top_fraction: float = 0.2
) -> DataFrame:
    """Backtest a compounding momentum portfolio, rebalanced monthly by inverse volatility."""
    return build_momentum_portfolio(
        inputs.load_daily_closes(spark, data_dir), lookback, top_fraction
    )


def breakout_trade_log(
    spark: SparkSession,
    data_dir: str,
    entry_rule: SignalRule = Breakout(20),
    exit_rules: ExitRules = ExitRules(),
) -> DataFrame:
    """List round-trip trades that buy breakouts and exit on a stop loss, target or time limit."""
    return round_trips(
        ohlc_series(inputs.load_price_bars(spark, data_dir)), entry_rule, exit_rules
    )


def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    strategies: Mapping[str, SignalRule] = MOMENTUM_VS_HOLD,
) -> DataFrame:
    """Backtest daily strategies on the point-in-time universe to avoid survivorship bias."""
    versions = build_dim_versions(read_table(spark, data_dir, "listing_pulls"))
    closes = with_point_in_time_membership(
        inputs.load_daily_closes(spark, data_dir), "trade_date", versions
    )
    return backtest.evaluate_strategies(closes, strategies, tradable="was_member")


def trading_cost_sensitivity(
    spark: SparkSession,
    data_dir: str,
    strategies: Mapping[str, SignalRule] = MOMENTUM_VS_HOLD,
    costs_bps: Sequence[int] = (0, 5, 10, 25),
) -> DataFrame:
    """Compute each strategy's net performance on the universe at each trading cost level."""
    closes = filter_tickers(
        inputs.load_daily_closes(spark, data_dir), inputs.universe(spark, data_dir)
    )
    return backtest.evaluate_net_of_costs(closes, strategies, costs_bps)


def crossover_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    fast_windows: Sequence[int] = (5, 10, 20),
    slow_windows: Sequence[int] = (30, 50, 100),
) -> DataFrame:
    """Compute performance and turnover over a grid of moving-average window lengths."""
    return backtest.sweep_crossovers(
        inputs.load_daily_closes(spark, data_dir), fast_windows, slow_windows
    )


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ticker's best momentum lookback over six months and test it the next quarter."""
    return backtest.select_lookbacks_walk_forward(
        inputs.load_daily_closes(spark, data_dir)
    )


def pairs_trading_backtest(
    spark: SparkSession,
    data_dir: str,
    formation_quarters: int = 2,
    entry_threshold: float = 2.0,
) -> DataFrame:
    """Pair tickers by minimum price distance each quarter and backtest trading their spread."""
    rule = PairsRule(formation_quarters, entry_threshold)
    return backtest_pairs(inputs.load_daily_closes(spark, data_dir), rule)


def backtest_bootstrap(
    spark: SparkSession,
    data_dir: str,
    rule: SignalRule = MOMENTUM,
    block_days: int = 10,
    n_resamples: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Compute a rule's Sharpe ratio, bootstrap confidence interval and tail drawdown per ticker."""
    rule_returns = compute_rule_returns(inputs.load_daily_closes(spark, data_dir), rule)
    return compute_bootstrap_intervals(
        rule_returns, BootstrapConfig(block_days, n_resamples, seed)
    )


def sharpe_ratios(
    spark: SparkSession, data_dir: str, risk_free_rate: float = 0.04
) -> DataFrame:
    """Compute each ticker's annualised Sharpe ratio per calendar year."""
    return performance.yearly_sharpe(
        inputs.load_daily_returns(spark, data_dir), risk_free_rate
    )


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's drawdown from its running peak at every bar."""
    return performance.compute_drawdowns(inputs.load_hourly_closes(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's drawdown episodes, with their peak, trough and recovery."""
    return performance.find_drawdown_episodes(inputs.load_daily_closes(spark, data_dir))


def ticker_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's compound annual growth rate (CAGR) over its full history."""
    return performance.compute_cagr(inputs.load_price_bars(spark, data_dir))


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker's time range, bar count and hourly return distribution."""
    return performance.return_profile(inputs.load_hourly_closes(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of market-wide hourly returns, per month and overall."""
    return performance.return_quantiles(inputs.load_hourly_closes(spark, data_dir))
