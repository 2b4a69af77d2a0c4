"""Centroid initialisation for k-means, in a number of passes that does not grow with k.

This follows Bahmani et al., "Scalable K-Means++" (2012). Each round samples many more than k
candidates from all rows, in proportion to their squared distance from the existing candidates. A
final pass computes the count and mean of the rows nearest to each candidate. This small weighted
coreset is then clustered on the driver, for any number of starts and values of k.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from barlake.learning.lloyd import ClusterStats, nearest, partitions, with_next_seeds

ROUNDS = 4

_DRAWS_PER_CENTRE, _LEAST_DRAWS = 8, 64
_SUMMARY_PASSES = 100


def build_coresets(
    points: DataFrame, n_features: Mapping[int, int], max_k: int
) -> dict[int, ClusterStats]:
    """Build a weighted coreset of each model's rows, which have ``n_features[model_id]`` features.

    A coreset has more than ``max_k`` points unless the model has at most that many distinct points.
    """
    n_samples = max(_DRAWS_PER_CENTRE * max_k, _LEAST_DRAWS)
    candidates = {
        (model_id, 0): np.empty((0, dim)) for model_id, dim in n_features.items()
    }
    for _ in range(ROUNDS):
        candidates = with_next_seeds(points, candidates, n_samples)
    return {
        model_id: coreset
        for (model_id, _), coreset in partitions(points, candidates, {}).items()
    }


def init_centroids(coreset: ClusterStats, k: int, start: int) -> np.ndarray:
    """Fit up to ``k`` initial centroids to the coreset, using ``start`` as the random seed."""
    cells, sizes = coreset.means, coreset.sizes
    if len(cells) <= k:
        return cells
    # Cycle the trial count across starts: fewer trials add diversity, more give better seeds.
    n_trials = 1 + start % (2 + int(math.log(k)))
    labels, _ = nearest(
        cells,
        _greedy_kmeans_plus_plus(
            cells, sizes, k, n_trials, np.random.default_rng(start)
        ),
    )
    for _ in range(_SUMMARY_PASSES):
        weights = (np.unique(labels)[:, None] == labels) * sizes
        centroids = weights @ cells / weights.sum(axis=1, keepdims=True)
        previous_labels, (labels, _) = labels, nearest(cells, centroids)
        if np.array_equal(labels, previous_labels):
            break
    return centroids


def _greedy_kmeans_plus_plus(
    cells: np.ndarray,
    sizes: np.ndarray,
    k: int,
    n_trials: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Select seeds with weighted k-means++, keeping the best of ``n_trials`` samples for each."""
    seed_indices = []
    weights = sizes.astype(float)
    costs = np.full(len(cells), np.inf)
    while len(seed_indices) < k and weights.any():
        candidates = rng.choice(len(cells), n_trials, p=weights / weights.sum())
        candidate_costs = np.minimum(
            costs, sizes * ((cells - cells[candidates, None]) ** 2).sum(axis=2)
        )
        best = candidate_costs.sum(axis=1).argmin()
        seed_indices.append(candidates[best])
        weights = costs = candidate_costs[best]
    return cells[seed_indices]
