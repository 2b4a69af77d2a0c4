"""Tests for the trade log and monthly portfolio, using prices with known outcomes."""

import numpy as np
import pytest

from barlake.operators.bars import ohlc_series
from barlake.research.portfolio import build_momentum_portfolio
from barlake.research.signals import Breakout, Hold
from barlake.research.trade_log import ExitRules, round_trips
from barlake.session import using_settings
from tests.support import (
    SMALL_GROUPS_CONF,
    assert_tables_equal,
    bar,
    bars,
    daily,
    day,
    hourly_bars,
    rows,
)


def test_exit_price_matches_exit_reason_and_stop_loss_takes_precedence(spark):
    bar_overrides = [
        {},
        {"low": 95.0, "high": 120.0},
        {},
        {"close": 115.0},
        {},
        {},
        {"close": 101.0},
        {"high": 110.0},
        {},
    ]
    records = [
        bar("A", f"2024-01-02T0{n}:00", **({"close": 100} | fields))
        for n, fields in enumerate(bar_overrides)
    ]
    trades = round_trips(
        ohlc_series(bars(spark, *records)), Hold(), ExitRules(max_bars=3)
    )
    assert [
        row[1:] for row in rows(trades, "entry_time", "reason", "exit_price", "n_bars")
    ] == [
        ("stop", 95.0, 1),
        ("target", 115.0, 2),
        ("time", 101.0, 3),
        ("target", pytest.approx(110.0), 1),
        ("end", 100.0, 1),
    ]


@pytest.mark.parametrize("max_bars", [3, 17])
def test_round_trips_are_unchanged_when_ticker_is_split_into_segments(spark, max_bars):
    random_walks = 100 * np.exp(
        np.random.default_rng(0).normal(0.003, 0.01, (2, 200)).cumsum(axis=1)
    )
    prices = hourly_bars(spark, dict(zip("AB", random_walks)))
    exit_rules = ExitRules(max_bars=max_bars)
    expected = round_trips(ohlc_series(prices), Breakout(2), exit_rules).toArrow()
    with using_settings(spark, SMALL_GROUPS_CONF):
        assert_tables_equal(
            round_trips(ohlc_series(prices), Breakout(2), exit_rules), expected
        )
    assert len(expected) > 15


def test_capital_carries_forward_through_month_without_candidates(spark):
    def make_closes(close_by_day: dict[int, float]) -> list[float | None]:
        return [close_by_day.get(day_index) for day_index in range(130)]

    prices = {
        "UP": make_closes({0: 1, 1: 2, 2: 3, 40: 6, 95: 7, 125: 21}),
        "DOWN": make_closes({0: 3, 1: 2, 2: 1}),
        "FROZEN": make_closes({0: 1, 1: 10, 2: 100}),
    }
    assert rows(
        build_momentum_portfolio(daily(spark, prices), lookback=2, share=0.5)
    ) == [
        (day("2023-02-01"), "UP", 1.0, 1.0, 2.0),
        (day("2023-05-01"), "UP", 1.0, pytest.approx(2.0), pytest.approx(6.0)),
    ]
