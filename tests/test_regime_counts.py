"""Tests for fitting several values of k from one initialisation, against a reference k-means."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.functions.literals import create_local_df
from barlake.learning import seeding
from barlake.learning.kmeans import fit_kmeans_per_k
from barlake.plans.models import regime_count_selection
from barlake.plans.models_sql import REGIME_FEATURES_SQL
from barlake.schemas import DOUBLE, LONG, record
from tests.clustering import best_kmeans_cost
from tests.support import run_sql, sample_data_dir


def fit(spark, points, k_values, partitions: int = 2):
    records = [(i, float(x), float(y)) for i, (x, y) in enumerate(points)]
    df = create_local_df(spark, records, record(id=LONG, x=DOUBLE, y=DOUBLE)).coalesce(
        partitions
    )
    features_col = F.array("x", "y")
    return fit_kmeans_per_k(
        df, features_col, k_values, identity=["id"], standardise=True
    )


def test_each_model_has_near_optimal_cost_and_is_scored_on_all_points(
    spark, empty_tables
):
    data_dir = sample_data_dir("sf0.001")
    features = run_sql(data_dir, REGIME_FEATURES_SQL).to_pandas()[
        ["trend", "volatility"]
    ]
    scale = features.to_numpy().std(axis=0)
    points = features.to_numpy() / scale
    models = (
        regime_count_selection(spark, data_dir)
        .toPandas()
        .sort_values("regime")
        .groupby("k")
    )

    assert list(models.groups) == [2, 3, 4, 6, 8, 16, 32]
    for k, model in models:
        centres = model[["centre_trend", "centre_volatility"]].to_numpy() / scale
        distances = np.linalg.norm(points[:, None] - centres, axis=2)
        labels, (nearest_dist, second_dist) = (
            distances.argmin(axis=1),
            np.sort(distances).T[:2],
        )
        means = [points[labels == regime].mean(axis=0) for regime in range(k)]
        assert model["centre_volatility"].is_monotonic_increasing
        assert list(model["n_points"]) == list(np.bincount(labels))
        assert np.linalg.norm(means - centres, axis=1).max() <= 0.05
        assert list(model["cost"]) == pytest.approx(
            np.bincount(labels, nearest_dist**2), abs=1e-6
        )
        assert list(model["score"]) == pytest.approx(
            [1 - (nearest_dist / second_dist).mean()] * k
        )
        assert model["cost"].sum() <= 1.1 * best_kmeans_cost(points, k, starts=10)
    assert regime_count_selection(spark, empty_tables).isEmpty()


def test_seeding_pass_count_is_independent_of_k(spark, monkeypatch):
    calls, original_fn = [], seeding.with_next_seeds
    monkeypatch.setattr(
        seeding,
        "with_next_seeds",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    grid = np.array([(x, y) for x in range(10) for y in range(5)])
    # One cluster holds most rows, so a uniform sample would miss many of the others.
    sizes = [20_000, *[3] * 49]
    points = np.repeat(grid, sizes, axis=0) + np.random.default_rng(0).normal(
        0, 1e-3, (20_147, 2)
    )

    models = fit(spark, points, [2, 50])
    assert len(calls) == seeding.ROUNDS
    assert sorted(models[50].sizes) == sorted(sizes)
    refitted = fit(spark, points, [2, 50], partitions=1)
    assert all(
        np.allclose(models[k].centres, refitted[k].centres, atol=1e-9) for k in models
    )


def test_fits_only_k_values_below_distinct_point_count(spark):
    points = [(0, 0)] * 5000 + [(1, 0), (0, 1), (5, 5)]
    assert sorted(fit(spark, points, [2, 3, 4, 9])) == [2, 3]
