"""Tests for signals, backtests, performance metrics and chart patterns."""

from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators.bars import close_series, daily_returns, daily_series
from barlake.plans.strategies import approx_return_quantiles
from barlake.plans.strategies_sql import RETURN_QUANTILE_BOUNDS_SQL
from barlake.research import backtest, performance
from barlake.research.cross_section import rolling_beta
from barlake.research.ema import ema_crossover
from barlake.research.patterns import detect_chart_formations
from barlake.research.signals import (
    Hold,
    Momentum,
    MovingAverageCrossover,
    SignalRule,
    with_signals,
)
from tests.support import (
    assert_tables_equal,
    daily,
    day,
    hourly_bars,
    rows,
    run_sql,
    sample_data_dir,
)


@dataclass(frozen=True)
class AlwaysShort(SignalRule):
    history = 0

    def indicators(self, window):
        return {}

    def signal(self):
        return F.lit(-1)


@pytest.mark.parametrize(
    "compute",
    [
        lambda closes: with_signals(closes, Momentum(3)),
        lambda closes: with_signals(closes, MovingAverageCrossover(2, 5)),
        lambda closes: ema_crossover(closes, 2, 5),
    ],
    ids=["momentum", "moving averages", "exponential averages"],
)
def test_signals_are_independent_of_future_closes_and_other_tickers(spark, compute):
    prices = np.random.default_rng(3).uniform(5, 15, 40)
    prefix_df = compute(daily_series(daily(spark, {"A": prices[:20]})))
    full_df = compute(daily_series(daily(spark, {"A": prices, "B": prices[::-1]})))
    assert_tables_equal(
        full_df.where("ticker = 'A' AND trade_date <= '2023-01-20'"), prefix_df
    )


def test_constant_closes_produce_no_crossover_despite_rounding_error(spark):
    closes = daily_series(daily(spark, {"A": [0.1] * 30}))
    assert set(rows(with_signals(closes, MovingAverageCrossover(3, 10)), "signal")) == {
        (0,)
    }


@pytest.mark.parametrize(
    "rule", [lambda: Momentum(0), lambda: MovingAverageCrossover(5, 5)]
)
def test_invalid_rule_parameters_raise_value_error(rule):
    with pytest.raises(ValueError):
        rule()


def test_signals_work_on_bars_read_from_the_lake(spark, lake):
    bars_df = hourly_bars(spark, {"A": [1, 2, 1]})
    lake.write_bars(bars_df.unionByName(bars_df))
    closes = close_series(lake.read_bars("2024-01-01", "2024-02-01"))
    signal_rows = rows(with_signals(closes, Momentum(1)), "timestamp", "signal")
    assert [signal for _, signal in signal_rows] == [0, 1, -1]


def test_backtest_matches_hand_computed_results(spark):
    rules = {"hold": Hold(), "momentum": Momentum(1), "short": AlwaysShort()}
    report = backtest.evaluate_strategies(
        daily(spark, {"A": [100, 50, 150, 300]}), rules
    )
    assert rows(report, "strategy", "n_days", "final_value", "max_drawdown") == [
        ("hold", 3, 3.0, -0.5),
        ("momentum", 3, 0.0, -1.0),
        ("short", 3, 0.0, -1.0),
    ]


def test_backtest_lags_signals_to_avoid_lookahead_bias(spark):
    report = backtest.evaluate_strategies(
        daily(spark, {"A": [1, 1, 2, 2, 4, 4]}), {"m": Momentum(1)}
    )
    assert rows(report, "final_value", "sharpe", "cagr") == [(1.0, None, 0.0)]


def test_costs_are_charged_on_entry_and_twice_on_reversal(spark):
    closes = daily(spark, {"A": [1, 2, 1, 1]})
    report = backtest.evaluate_net_of_costs(
        closes, {"hold": Hold(), "momentum": Momentum(1)}, [100]
    )
    assert rows(report, "strategy", "daily_turnover", "final_value") == [
        pytest.approx(("hold", 1 / 3, 1.99 * 0.5)),
        pytest.approx(("momentum", 1.0, 0.49 * 0.98)),
    ]


def test_position_uses_tradable_flag_from_previous_close(spark):
    closes = daily(spark, {"A": [1, 2, 6, 30]}).withColumn(
        "listed", F.col("close") == 2
    )
    report = backtest.evaluate_strategies(closes, {"hold": Hold()}, tradable="listed")
    assert rows(report, "n_days", "final_value") == [(1, 3.0)]


def test_undefined_sharpe_and_cagr_are_null(spark):
    constant_returns = daily_returns(
        daily(spark, {"A": 1.01 ** np.arange(9), "B": [1, 2]})
    )
    assert rows(performance.yearly_sharpe(constant_returns), "sharpe") == [
        (None,),
        (None,),
    ]
    bars_df = hourly_bars(spark, {"SAME_DAY": [1, 2], "OVERFLOW": [1] * 24 + [1e9]})
    assert rows(performance.compute_cagr(bars_df), "days", "cagr") == [
        (0, None),
        (1, None),
    ]


def test_beta_handles_zero_variance_in_ticker_or_market_returns(spark):
    varying_market_df = rolling_beta(
        daily(spark, {"FLAT": [7] * 4, "MOVES": [10, 11, 9, 12]}), n=3
    )
    assert rows(varying_market_df, "beta", "correlation") == [
        (0.0, None),
        pytest.approx((2.0, 1.0)),
    ]
    zero_variance_df = rolling_beta(daily(spark, {"A": [0.3, 0.6, 1.2, 2.4]}), n=3)
    assert rows(zero_variance_df, "beta", "correlation") == [(None, None)]


def test_drawdown_ends_when_close_equals_previous_peak(spark):
    episodes = performance.find_drawdown_episodes(
        daily(spark, {"A": [8, 8, 4, 4, 8, 6]})
    )
    assert rows(episodes) == [
        ("A", day("2023-01-02"), day("2023-01-03"), day("2023-01-05"), -0.5, 2),
        ("A", day("2023-01-05"), day("2023-01-06"), None, -0.25, 1),
    ]


def test_chart_formation_thresholds_are_inclusive(spark):
    def make_closes(*peaks: float, floor: float = 50) -> list[float]:
        return [floor] * 3 + [
            close for peak in peaks for close in (peak, floor, floor, floor)
        ]

    closes = {
        "DOUBLE": make_closes(100, 98, floor=93.1),
        "SHALLOW": make_closes(100, 98, floor=93.2),
        "UNEVEN": make_closes(100, 97.9),
        "HEAD": make_closes(100, 103, 97),
        "LOW_HEAD": make_closes(100, 102.9, 97),
    }
    assert rows(
        detect_chart_formations(daily(spark, closes)),
        "ticker",
        "formation",
        "known_on",
        "top",
    ) == [
        ("DOUBLE", "double_top", day("2023-01-11"), 100.0),
        ("HEAD", "head_and_shoulders", day("2023-01-15"), 103.0),
    ]


def test_approx_quantiles_are_within_rank_error_bounds(spark, odd_tables, empty_tables):
    for data_dir in (sample_data_dir("sf0.1"), odd_tables, empty_tables):
        bounds = run_sql(data_dir, RETURN_QUANTILE_BOUNDS_SQL).to_pylist()
        expected = sorted(tuple(row.values()) for row in bounds)
        estimates = rows(approx_return_quantiles(spark, data_dir))
        for (*key, estimate), (*expected_key, lower, upper) in zip(
            estimates, expected, strict=True
        ):
            assert key == expected_key and lower <= estimate <= upper
