"""Tests that splitting long ticker series into segments does not change any result."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.operators import series
from barlake.operators.bars import close_series
from barlake.operators.quality import find_price_spikes, find_stale_runs
from barlake.research import pivots
from barlake.research.ema import compute_emas
from barlake.research.performance import compute_drawdowns
from tests.support import at, hourly_bars, rows

pytestmark = pytest.mark.usefixtures("tiny_groups")


def random_walk(n: int, volatility: float, seed: int = 0) -> list[float]:
    return (
        (100 * np.exp(np.random.default_rng(seed).normal(0, volatility, n).cumsum()))
        .round(1)
        .tolist()
    )


def column(df, ticker: str, col_name: str) -> list:
    return [
        value
        for _, value in rows(df.where(F.col("ticker") == ticker), "timestamp", col_name)
    ]


def reference_zigzag(closes: list[float]) -> list[tuple]:
    """Return each pivot's index, kind and confirmation index using a sequential scan."""
    confirmed, kind, candidate = [], "peak", 0
    for index, close in enumerate(closes):
        ratio = round(close / closes[candidate], 9)
        if kind == "peak" and ratio <= 0.95 or kind == "trough" and ratio >= 1.05:
            confirmed.append((candidate, kind, index))
            kind = {"peak": "trough", "trough": "peak"}[kind]
            candidate = index
        elif close != closes[candidate] and (close > closes[candidate]) == (
            kind == "peak"
        ):
            candidate = index
    return confirmed


def test_only_long_series_are_segmented_and_segments_respect_size_limit(spark):
    closes = close_series(
        hourly_bars(spark, {"LONG": range(1, 41), "SHORT": range(1, 8)})
    )
    assert rows(closes.whole.groupBy("ticker").count()) == [("SHORT", 7)]
    sizes = rows(closes.segments.groupBy(*series.SEGMENT_KEY).count(), "count")
    assert sizes == [(5,)] + [(7,)] * 5


def test_all_series_are_segmented_when_long_ticker_count_exceeds_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(series, "_MAX_NAMED_TICKERS", 1)
    prices = {
        "A": random_walk(10, 0.1),
        "B": random_walk(2, 0.1),
        "C": random_walk(30, 0.1),
    }
    closes = close_series(hourly_bars(spark, prices))
    assert closes.whole.isEmpty()
    drawdowns = compute_drawdowns(closes)
    for ticker, values in prices.items():
        expected = values / np.maximum.accumulate(values) - 1
        assert column(drawdowns, ticker, "drawdown") == pytest.approx(expected)


def test_rolling_windows_span_multiple_segments(spark):
    prices = random_walk(60, 0.02)
    rolling_sums = close_series(
        hourly_bars(spark, {"A": prices, "B": prices[:9]})
    ).rolling(
        lambda window: {"total": F.sum("close").over(window.rowsBetween(-16, 9))},
        before=16,
        after=9,
    )
    expected = [sum(prices[max(i - 16, 0) : i + 10]) for i in range(60)]
    assert column(rolling_sums.frame, "A", "total") == pytest.approx(expected)


def test_ema_state_propagates_from_first_segment(spark):
    prices = [1e9, *random_walk(59, 0.02)]
    spans = {"none": 1, "slow": 200}
    emas = compute_emas(close_series(hourly_bars(spark, {"A": prices})), spans)
    for name, span in spans.items():
        expected = pd.Series(prices).ewm(span=span, adjust=False).mean()
        assert column(emas, "A", name) == pytest.approx(expected.tolist(), rel=1e-12)


def test_stale_runs_span_segments(spark):
    closes = close_series(hourly_bars(spark, {"A": [1] * 9 + [2] * 25 + [1] * 10}))
    assert rows(find_stale_runs(closes), "close", "n_bars") == [(1.0, 10), (2.0, 25)]


def test_spike_detection_ignores_level_shifts_and_moves_equal_to_tolerance(spark):
    flat = [100] * 6
    prices = {
        "STEP": flat + [200] * 7,
        "EDGE": [*flat, 115, *flat],
        "SPIKE": [*flat, 116, *flat],
    }
    spikes = find_price_spikes(close_series(hourly_bars(spark, prices)))
    assert rows(spikes, "ticker", "close", "local_median") == [("SPIKE", 116.0, 100.0)]


def test_pivots_match_sequential_reference(spark):
    prices = {
        f"WALK{seed}": random_walk(90, 0.004 * seed, seed) for seed in range(1, 13)
    }
    prices["FAR"] = [100, *[97] * 60, 95, *[96] * 30, 99.75]
    # Rises of 5.1% with pullbacks under 5% keep each segment dependent on its initial state.
    prices["NARROW"] = [
        110,
        *[100, 105.1, 100.2] * 9,
        99.9,
        104.9,
        99.7,
        104.7,
        99.5,
        90,
    ]
    closes = close_series(hourly_bars(spark, prices))
    actual = rows(
        pivots.find_swing_pivots(closes), "ticker", "timestamp", "kind", "confirmed_at"
    )

    def to_timestamp(index: int):
        return at("2024-01-02") + pd.Timedelta(hours=index)

    assert actual == sorted(
        (ticker, to_timestamp(index), kind, to_timestamp(confirmation_index))
        for ticker, values in prices.items()
        for index, kind, confirmation_index in reference_zigzag(values)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    level=st.floats(90, 115),
    is_peak=st.booleans(),
    closes=st.lists(st.floats(100, 104.99), min_size=1, max_size=12),
)
def test_range_bound_segment_is_equivalent_to_its_min_and_max(level, is_peak, closes):
    initial = pivots._Candidate(-1, level, is_peak)
    points = list(enumerate(closes))
    extremes = sorted({points[np.argmin(closes)], points[np.argmax(closes)]})
    assert (
        pivots._confirm_pivots(initial, extremes, 0.05)[1]
        == pivots._confirm_pivots(initial, points, 0.05)[1]
    )
