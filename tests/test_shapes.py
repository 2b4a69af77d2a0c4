"""Tests for price shape clustering and nearest-neighbour search."""

import numpy as np
import pandas as pd
import pytest

from barlake.learning import shapes
from barlake.learning.shape_search import find_similar_shapes
from barlake.plans import inputs, patterns
from barlake.plans.patterns_sql import PRICE_SHAPES_SQL
from tests.clustering import assert_good_clustering
from tests.support import daily, day, rows, run_sql, sample_data_dir


def reference_shapes(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(data_dir, PRICE_SHAPES_SQL)
        .to_pandas()
        .sort_values(["ticker", "end_date"])
    )


def nearest_neighbour_recall(actual: pd.DataFrame, windows: pd.DataFrame) -> float:
    """Validate each match against a brute-force search and return recall@5, allowing for ties."""
    all_shapes = np.stack(windows["shape"])
    window_keys = pd.MultiIndex.from_frame(windows[["ticker", "end_date"]])
    assert set(actual["ticker"]) == set(windows["ticker"])
    hits = 0
    for ticker, latest in windows.groupby("ticker")["shape"].last().items():
        distances = pd.Series(
            np.linalg.norm(all_shapes - latest, axis=1), window_keys
        ).drop(ticker)
        neighbours = actual[actual["ticker"] == ticker].sort_values("position")
        matches = list(
            zip(neighbours["match_ticker"], neighbours["match_end"], strict=True)
        )
        assert (
            list(neighbours["position"]) == [1, 2, 3, 4, 5] and len(set(matches)) == 5
        )
        assert neighbours["distance"].is_monotonic_increasing
        assert list(neighbours["distance"]) == pytest.approx(
            list(distances[matches]), abs=1e-9
        )
        hits += (neighbours["distance"] <= distances.nsmallest(5).max() + 1e-9).sum()
    return hits / len(actual)


def test_windows_align_to_series_end_and_flat_windows_are_dropped(spark):
    windows = shapes.extract_price_shapes(
        daily(spark, {"A": [9, 1, 3, 8, 4, 0.1, 0.1]}), length=2
    )
    assert rows(windows) == [
        ("A", day("2023-01-02"), day("2023-01-03"), False, [-1.0, 1.0]),
        ("A", day("2023-01-04"), day("2023-01-05"), True, [1.0, -1.0]),
    ]


def test_shapes_are_well_clustered_and_ordered_by_cluster_size(spark, odd_tables):
    for data_dir in (sample_data_dir("sf0.001"), sample_data_dir("sf0.01"), odd_tables):
        actual = patterns.price_shape_clusters(spark, data_dir).toPandas()
        windows = reference_shapes(data_dir).merge(
            actual, how="outer", validate="one_to_one"
        )
        assert windows.notna().all(axis=None)
        assert_good_clustering(np.stack(windows["shape"]), windows["cluster"], k=8)
        assert windows.groupby("cluster").size().is_monotonic_decreasing


def test_vocabulary_contains_cluster_centres(spark):
    windows = shapes.extract_price_shapes(
        daily(spark, {"A": [1, 2, 5, 3, 4, 9]}), length=2
    )
    vocabulary = shapes.vocabulary(spark, shapes.fit_shapes(windows))
    assert rows(vocabulary) == [(0, 2, [-1.0, 1.0]), (1, 1, [1.0, -1.0])]


def test_shapes_differing_only_by_rounding_error_form_one_cluster(spark):
    linear_prices = {
        f"T{slope}": 0.7 + np.arange(40) * slope / 10 for slope in range(1, 13)
    }
    assert list(
        shapes.fit_shapes(
            shapes.extract_price_shapes(daily(spark, linear_prices))
        ).sizes
    ) == [24]


def test_search_has_high_recall(spark, odd_tables):
    for data_dir in (sample_data_dir("sf0.1"), odd_tables):
        actual = patterns.similar_price_shapes(spark, data_dir).toPandas()
        assert nearest_neighbour_recall(actual, reference_shapes(data_dir)) >= 0.97


@pytest.mark.parametrize(("reach", "least_share"), [(1.0, 1.0), (0.5, 0.97)])
def test_search_recall_with_many_small_cells(spark, reach, least_share):
    data_dir = sample_data_dir("sf0.01")
    windows = shapes.extract_price_shapes(inputs.load_daily_closes(spark, data_dir))
    actual = find_similar_shapes(windows, reach=reach, cell_shapes=6).toPandas()
    assert nearest_neighbour_recall(actual, reference_shapes(data_dir)) >= least_share


def test_search_tiles_oversized_cell_of_identical_shapes(spark):
    closes = {f"COPY{i}": [1, 2, 4] for i in range(20)} | {"OTHER": [4, 2, 1]}
    actual = find_similar_shapes(
        shapes.extract_price_shapes(daily(spark, closes), length=3), cell_shapes=2
    )
    assert actual.count() == 21 * 5
    assert rows(actual.where("distance > 1e-9").groupBy("ticker").count()) == [
        ("OTHER", 5)
    ]


def test_too_few_windows_return_partial_or_empty_results(spark, empty_tables):
    windows = shapes.extract_price_shapes(
        daily(spark, {"A": [1, 2, 2, 1], "B": [1, 2]}), length=2
    )
    actual = find_similar_shapes(windows, cell_shapes=1)
    assert rows(actual, "ticker", "position") == [("A", 1), ("B", 1), ("B", 2)]
    assert patterns.similar_price_shapes(spark, empty_tables).collect() == []
    assert patterns.price_shape_clusters(spark, empty_tables).collect() == []
