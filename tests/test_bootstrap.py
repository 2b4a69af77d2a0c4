"""Tests for the block bootstrap, checked against per-ticker resampling in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.plans import inputs
from barlake.plans.strategies import backtest_bootstrap
from barlake.plans.strategies_sql import MOMENTUM_EARNINGS_SQL
from barlake.research.bootstrap import (
    BootstrapConfig,
    compute_bootstrap_intervals,
    compute_rule_returns,
)
from barlake.research.signals import Hold, Momentum
from tests.support import assert_tables_equal, daily, rows, run_sql, sample_data_dir


def sharpe_and_max_drawdown(returns: np.ndarray) -> tuple[float, float]:
    std = returns.std(ddof=1)
    equity = np.cumprod(np.append(1, np.maximum(1 + returns, 0)))
    sharpe = returns.mean() / std * 252**0.5 if std >= 1e-12 else 0
    return sharpe, (equity / np.maximum.accumulate(equity)).min() - 1


def test_rule_returns_use_previous_day_signal(spark, odd_tables):
    returns = compute_rule_returns(
        inputs.load_daily_closes(spark, odd_tables), Momentum(20)
    )
    assert_tables_equal(returns, run_sql(odd_tables, MOMENTUM_EARNINGS_SQL))


def test_estimates_are_close_to_reference_bootstrap_quantiles(spark):
    data_dir = sample_data_dir("sf0.001")
    rng = np.random.default_rng(5)
    returns_pdf = (
        run_sql(data_dir, MOMENTUM_EARNINGS_SQL).to_pandas().sort_values("trade_date")
    )
    returns_by_ticker = {
        t: x.to_numpy()
        for t, x in returns_pdf.groupby("ticker")["earning"]
        if len(x) >= 60
    }
    actual = rows(backtest_bootstrap(spark, data_dir))
    assert [ticker for ticker, *_ in actual] == sorted(returns_by_ticker) != []

    for ticker, n_days, sharpe, sharpe_low, sharpe_high, drawdown_low in actual:
        returns = returns_by_ticker[ticker]
        assert (n_days, sharpe) == (
            len(returns),
            pytest.approx(sharpe_and_max_drawdown(returns)[0]),
        )
        block_starts = rng.integers(n_days, size=(4000, n_days // 10 + 1, 1))
        resamples = returns[
            (block_starts + np.arange(10)).reshape(4000, -1)[:, :n_days] % n_days
        ]
        sharpes, drawdowns = np.transpose(
            [sharpe_and_max_drawdown(resample) for resample in resamples]
        )
        cases = (
            (sharpe_low, sharpes, 0.05),
            (sharpe_high, sharpes, 0.95),
            (drawdown_low, drawdowns, 0.05),
        )
        for estimate, values, quantile in cases:
            lower, upper = np.quantile(values, [quantile - 0.03, quantile + 0.03])
            assert lower - 1e-9 <= estimate <= upper + 1e-9


def test_intervals_depend_on_seed_but_not_row_order_or_other_tickers(spark):
    random_walks = np.exp(
        np.random.default_rng(1).normal(0, 0.02, (3, 90)).cumsum(axis=1)
    )
    returns = compute_rule_returns(daily(spark, dict(zip("ABC", random_walks))), Hold())
    shuffled = (
        returns.where("ticker != 'A'").repartition(3).sortWithinPartitions(F.rand(1))
    )

    baseline = rows(compute_bootstrap_intervals(returns, BootstrapConfig(seed=-4)))
    assert (
        rows(compute_bootstrap_intervals(shuffled, BootstrapConfig(seed=-4)))
        == baseline[1:]
    )
    assert (
        rows(compute_bootstrap_intervals(returns, BootstrapConfig(seed=5))) != baseline
    )


def test_handles_flat_total_loss_and_short_series(spark, empty_tables):
    falling_closes = [100 - day for day in range(70)]
    closes = daily(
        spark, {"FLAT": [5] * 70, "RUIN": [*falling_closes, 500], "SHORT": range(1, 50)}
    )
    intervals = compute_bootstrap_intervals(
        compute_rule_returns(closes, Momentum(2)), BootstrapConfig(block_days=100)
    )
    flat, total_loss = rows(intervals)

    assert flat == ("FLAT", 67, 0, 0, 0, 0)
    assert (
        total_loss[2] == pytest.approx(total_loss[3]) == pytest.approx(total_loss[4])
        and total_loss[5] == -1
    )
    assert backtest_bootstrap(spark, empty_tables).isEmpty()
    with pytest.raises(ValueError):
        BootstrapConfig(block_days=0)
