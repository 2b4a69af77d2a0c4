"""Reference k-means with multiple restarts, used as a baseline for clustering quality."""

import numpy as np


def _squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int, starts: int = 40) -> float:
    rng, costs = np.random.default_rng(11), []
    for _ in range(starts):
        distances = ((points - rng.choice(points)) ** 2).sum(axis=1, keepdims=True)
        while distances.shape[1] < k:
            min_distances = distances.min(axis=1)
            centroid = rng.choice(points, p=min_distances / min_distances.sum())
            distances = np.column_stack(
                [distances, ((points - centroid) ** 2).sum(axis=1)]
            )
        for _ in range(30):
            distances = _squared_distances_to_centroids(
                points, distances.argmin(axis=1)
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_good_clustering(points: np.ndarray, labels, k: int) -> None:
    """Assert that nearly all points are closest to their own centroid, at near-baseline cost."""
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(k))
    distances = _squared_distances_to_centroids(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * best_kmeans_cost(
        points, k
    )
