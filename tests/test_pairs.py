"""Tests for pairs trading: pair selection and a hand-computed backtest of one pair."""

import numpy as np
import pandas as pd
import pytest

from barlake.research.pairs import PairsRule, backtest_pairs
from tests.support import daily, day, rows


def test_blockwise_pair_search_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    log_prices = rng.normal(0, 0.02, (40, 95)).cumsum(axis=1)
    log_prices[rng.random(log_prices.shape) < 0.15] = np.nan
    # T01 is a constant multiple of T00, and T02 differs from T00 only by a tiny amount of noise.
    log_prices[1] = log_prices[0] + 1
    log_prices[2] = log_prices[0] + rng.normal(0, 3e-6, 95)
    panel = pd.DataFrame(np.exp(log_prices).T, columns=[f"T{n:02}" for n in range(40)])

    def find_nearest_neighbor(ticker: str) -> str | None:
        spreads = np.log(panel[:90].div(panel[ticker][:90], axis=0))
        deviations = spreads.std().round(9)[spreads.count() >= 60]
        return min(
            ((d, t) for t, d in deviations.items() if d > 1e-6), default=(0, None)
        )[1]

    neighbors = {ticker: find_nearest_neighbor(ticker) for ticker in panel}
    expected = [(a, b) for a, b in neighbors.items() if neighbors.get(b) == a and a < b]
    closes = daily(
        spark, {t: [None if np.isnan(x) else x for x in panel[t]] for t in panel}
    )
    actual = backtest_pairs(closes, PairsRule(), block_tickers=6)
    assert (
        rows(actual, "ticker_a", "ticker_b") == expected and ("T00", "T02") in expected
    )


def test_position_opens_on_divergence_closes_at_mean_and_can_reverse_same_day(spark):
    formation = [100 * 1.01 ** (-1) ** n for n in range(90)]
    trading = [101, 110, 105, None, 90, 99, 101, 101]
    closes = daily(spark, {"A": formation + trading, "B": [50] * 99})

    short_growth = (1 + 5 / 110 / 2) * (1 + 15 / 105 / 2)
    long_growth = (1 + 9 / 90 / 2) * (1 + 2 / 99 / 2)
    actual = rows(backtest_pairs(closes, PairsRule()).drop("deviation"))
    assert actual == [
        (day("2023-04-01"), "A", "B", 7, 2, pytest.approx(short_growth * long_growth))
    ]
    assert rows(backtest_pairs(closes, PairsRule(entry=20)), "n_trades", "growth") == [
        (0, 1.0)
    ]
    with pytest.raises(ValueError):
        PairsRule(formation_quarters=0)
