"""Deterministic k-means over a DataFrame, for one model or many at once.

Price features have extreme outliers, so a single random start often ends in a poor local optimum.
MLlib's estimator does not accept initial centroids, so every extra start would need its own passes
over the data, and its sampling depends on partitioning. Here all starts of all models share the
same passes. Each is initialised from a coreset and ranked by its cost on the full dataset.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.errors import ConvergenceError
from barlake.functions.literals import array_literal
from barlake.learning.lloyd import (
    DISTANCE_TOLERANCE,
    ClusterStats,
    partitions,
    with_next_seeds,
)
from barlake.learning.seeding import init_centroids, build_coresets

_VECTOR = "array<double>"

# Minimum number of passes for every start before the lowest-cost one may end the fit.
_LEAST_PASSES = 3

# Convergence thresholds for one pass: the maximum fraction of rows reassigned, and the maximum
# shift of any centroid (root mean square over its scaled features).
_MOVED_SHARE, _CENTRE_SHIFT = 0.01, 0.01


@dataclass(frozen=True, eq=False)
class Clustering:
    """A k-means model with centroids in the original feature units.

    Distances are computed after dividing each feature by its ``scale``. ``sizes`` and ``means``
    are the count and mean of the training rows assigned to each centroid.
    """

    scale: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray | None = None
    means: np.ndarray | None = None

    def nearest(self, point: Column) -> Column:
        """Return the zero-based index of the centroid nearest to a feature vector."""
        return nearest_centroid({0: self}, F.lit(0), point)

    def numbered_by(self, sort_key: np.ndarray) -> "Clustering":
        """Return a copy with the fitted clusters reindexed by ascending ``sort_key``."""
        order = np.argsort(sort_key, kind="stable")
        return Clustering(
            self.scale, self.centres[order], self.sizes[order], self.means[order]
        )


Models = Mapping[int, Clustering]


def nearest_centroid(models: Models, model_id: Column, point: Column) -> Column:
    """Return the index of the nearest centroid in each row's model, or null if it has no model."""
    return F.array_min(_indexed_distances(models, model_id, point))["number"]


def centroids_by_distance(models: Models, model_id: Column, point: Column) -> Column:
    """Return each centroid's squared ``distance`` and ``number`` for a row, nearest first."""
    return F.sort_array(_indexed_distances(models, model_id, point))


def fit_kmeans(
    rows: DataFrame,
    point: Column,
    k: int,
    *,
    identity: Sequence[str],
    standardise: bool,
) -> Clustering | None:
    """Fit ``k`` clusters to a feature vector column, or fewer if there are fewer distinct points.

    ``identity`` lists the columns that uniquely identify a row. ``rows`` is scanned once per pass,
    so it should be checkpointed. Returns ``None`` for empty input.
    """
    models = fit_kmeans_per_model(
        rows, F.lit(0), point, k, identity=identity, standardise=standardise
    )
    return models.get(0)


def fit_kmeans_per_model(
    rows: DataFrame,
    model_id: Column,
    point: Column,
    k: int,
    *,
    identity: Sequence[str],
    standardise: bool,
    starts: int = 16,
    max_passes: int = 300,
) -> dict[int, Clustering]:
    """Run :func:`fit_kmeans` for each ``model_id`` in a small integer range, in shared passes.

    A model is finished when the lowest-cost of its ``starts`` has converged. Raises
    ``ConvergenceError`` if any model has not converged within ``max_passes``.
    """
    points, scales = _scale_points(rows, model_id, point, identity, standardise)
    if not scales:
        return {}
    coresets = build_coresets(
        points, {key: len(scale) for key, scale in scales.items()}, k
    )
    fits = _run_lloyd_iterations(points, coresets, [k], starts, max_passes)
    return {
        key: _unscale_clustering(stats, scales[key]) for (key, _), stats in fits.items()
    }


def fit_kmeans_per_k(
    rows: DataFrame,
    point: Column,
    counts: Collection[int],
    *,
    identity: Sequence[str],
    standardise: bool,
    starts: int = 8,
    max_passes: int = 300,
) -> dict[int, Clustering]:
    """Run :func:`fit_kmeans` for each k in ``counts`` that is below the number of distinct points.

    All fits share the initialisation and every later pass, so extra values of k add no scans.
    """
    points, scales = _scale_points(rows, F.lit(0), point, identity, standardise)
    if not scales or not counts:
        return {}
    coresets = build_coresets(points, {0: len(scales[0])}, max(counts))
    valid_counts = sorted({k for k in counts if k < len(coresets[0].sizes)})
    fits = _run_lloyd_iterations(points, coresets, valid_counts, starts, max_passes)
    return {k: _unscale_clustering(stats, scales[0]) for (_, k), stats in fits.items()}


def _scale_points(
    rows: DataFrame,
    model_id: Column,
    point: Column,
    identity: Sequence[str],
    standardise: bool,
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    row_hash = F.xxhash64(*identity)
    points = rows.select(
        model_id.alias("model"), row_hash.alias("lot"), point.alias("point")
    )
    scales = _compute_feature_scales(points, standardise)
    return (
        points.withColumn(
            "point", _scale_point(scales, F.col("model"), F.col("point"))
        ),
        scales,
    )


def _run_lloyd_iterations(
    points: DataFrame,
    coresets: Mapping[int, ClusterStats],
    counts: Sequence[int],
    starts: int,
    max_passes: int,
) -> dict[tuple[int, int], ClusterStats]:
    """Run Lloyd's algorithm on all rows for each model and k until its best start converges."""
    if min(counts, default=1) < 1:
        raise ValueError(f"a clustering needs at least one centre, got {min(counts)}")
    run_groups = {
        (model_id, k): [(model_id, k * starts + start) for start in range(starts)]
        for model_id in coresets
        for k in counts
    }
    runs, target_k = {}, {}
    for (model_id, k), run_keys in run_groups.items():
        runs |= {
            run: init_centroids(coresets[model_id], k, start)
            for start, run in enumerate(run_keys)
        }
        target_k |= dict.fromkeys(run_keys, min(k, len(coresets[model_id].sizes)))

    previous, converged, n_passes = {}, {}, 0
    while runs:
        if (n_passes := n_passes + 1) > max_passes:
            raise ConvergenceError(
                f"k-means has not converged after {max_passes} passes"
            )
        run_stats = partitions(points, runs, previous)
        previous = {run: stats.centres for run, stats in run_stats.items()}
        runs = {run: stats.means for run, stats in run_stats.items()}
        if to_reseed := {
            run: centroids
            for run, centroids in runs.items()
            if len(centroids) < target_k[run]
        }:
            runs |= with_next_seeds(points, to_reseed)
        for key in (
            run_groups.keys() - converged.keys() if n_passes >= _LEAST_PASSES else ()
        ):
            best_run = run_groups[key][
                _argmin_cost([run_stats[run].cost for run in run_groups[key]])
            ]
            if len(runs[best_run]) == len(previous[best_run]) and _has_converged(
                run_stats[best_run]
            ):
                converged[key] = run_stats[best_run]
                runs = {
                    run: centroids
                    for run, centroids in runs.items()
                    if run not in run_groups[key]
                }
    return converged


def _unscale_clustering(stats: ClusterStats, scale: np.ndarray) -> Clustering:
    return Clustering(scale, stats.centres * scale, stats.sizes, stats.means * scale)


def _indexed_distances(models: Models, model_id: Column, point: Column) -> Column:
    distances = _squared_distances(models, model_id, point)
    return F.transform(
        distances, lambda x, i: F.struct(x.alias("distance"), i.alias("number"))
    )


def _lookup_by_model(
    values: Mapping[int, object], model_id: Column, element_type: str
) -> Column:
    min_id = min(values, default=0)
    max_id = max(values, default=-1)
    lookup = [values.get(key) for key in range(min_id, max_id + 1)]
    return F.get(array_literal(lookup, element_type), model_id - min_id)


def _squared_distances(models: Models, model_id: Column, point: Column) -> Column:
    """Return an array of each row's squared distances to the centroids of its model.

    The centroids are passed as data rather than inlined in the expression, so every pass reuses
    the same generated code, regardless of the number of centroids and features.
    """
    scaled_centroids = {
        key: (model.centres / model.scale).tolist() for key, model in models.items()
    }
    centroids = _lookup_by_model(scaled_centroids, model_id, f"array<{_VECTOR}>")
    scaled_point = _scale_point(
        {key: model.scale for key, model in models.items()}, model_id, point
    )

    def squared_distance(a: Column, b: Column) -> Column:
        diffs = F.zip_with(a, b, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.zip_with(
        F.array_repeat(scaled_point, F.array_size(centroids)),
        centroids,
        squared_distance,
    )


def _scale_point(
    scales: Mapping[int, np.ndarray], model_id: Column, point: Column
) -> Column:
    divisors = _lookup_by_model(
        {key: scale.tolist() for key, scale in scales.items()}, model_id, _VECTOR
    )
    return F.zip_with(point, divisors, lambda x, divisor: x / divisor)


def _compute_feature_scales(
    points: DataFrame, standardise: bool
) -> dict[int, np.ndarray]:
    """Return the per-feature scale factors of each model that has rows."""
    features = points.select("model", F.posexplode("point").alias("feature", "value"))
    scales = {}
    for key, _, stddev in sorted(
        features.groupBy("model", "feature").agg(F.stddev_pop("value")).collect()
    ):
        scales[key] = np.append(
            scales.get(key, []), stddev if standardise and stddev else 1
        )
    return scales


def _argmin_cost(costs: Sequence[float]) -> int:
    """Return the index of the first minimum, so floating-point noise does not break ties."""
    return int(np.isclose(costs, min(costs), rtol=1e-9, atol=0).argmax())


def _has_converged(stats: ClusterStats) -> bool:
    shift = math.sqrt(((stats.means - stats.centres) ** 2).mean(axis=1).max())
    return shift <= DISTANCE_TOLERANCE or (
        stats.moved_share <= _MOVED_SHARE and shift <= _CENTRE_SHIFT
    )
