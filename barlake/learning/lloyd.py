"""The two full-data passes of k-means, seed sampling and assignment, batched over many runs.

A *run* is one start of one model. Rows have a ``model`` ID, an integer hash ``lot`` that seeds
their random draws, and a feature vector ``point``. Each task pre-aggregates its rows per run.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.ranking import top_per_group

# Points this close differ only by floating-point noise.
DISTANCE_TOLERANCE = 1e-9

_MAX_MATRIX_ELEMENTS = 1 << 19

RunKey = tuple[int, int]
CentroidsByRun = Mapping[RunKey, np.ndarray]


@dataclass(frozen=True, eq=False)
class ClusterStats:
    """Statistics of the non-empty clusters after a pass, and the fraction of rows reassigned."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float
    moved_share: float


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between the rows of ``a`` and ``b``."""
    return np.maximum(
        (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0
    )


def with_next_seeds(
    points: DataFrame, runs: CentroidsByRun, n: int = 1
) -> dict[RunKey, np.ndarray]:
    """Add ``n`` new distinct centroids to each run, or all remaining points if there are fewer.

    Uses weighted reservoir sampling: each row gets an exponential key whose rate is its squared
    distance to the nearest centroid, and the smallest keys are selected. Rows are therefore sampled
    in proportion to that squared distance, independently of partitioning.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoirs = {}
        for run, row_hashes, vectors in _iter_run_batches(batches, runs):
            centroids = runs[run]
            weights = (
                nearest(vectors, centroids)[1]
                if len(centroids)
                else np.ones(len(vectors))
            )
            random_bits = pd.util.hash_array(
                row_hashes ^ (run[1] << 32 | len(centroids))
            )
            is_eligible = weights > DISTANCE_TOLERANCE**2
            sample_keys = (
                -np.log((random_bits[is_eligible] + 0.5) / 2.0**64)
                / weights[is_eligible]
            )
            candidates = np.column_stack([sample_keys, vectors[is_eligible]])
            reservoirs[run] = _first_distinct_points(
                np.vstack([reservoirs.get(run, candidates[:0]), candidates]), n
            )
        records = [
            (*run, row[0], row[1:])
            for run in reservoirs
            for row in reservoirs[run].tolist()
        ]
        if records:
            yield pa.record_batch(
                list(zip(*records)), ["model", "start", "time", "point"]
            )

    candidates_df = points.mapInArrow(
        sample_partition, "model long, start long, time double, point array<double>"
    )
    dedup_key = F.transform("point", lambda x: F.floor(x / DISTANCE_TOLERANCE + 0.5))
    deduplicated_df = candidates_df.groupBy("model", "start", dedup_key).agg(
        F.min("time").alias("time"), F.min_by("point", "time").alias("point")
    )
    seeds_df = top_per_group(deduplicated_df, ["model", "start"], ["time", "point"], n)
    seeds = sorted(seeds_df.select("model", "start", "position", "point").collect())
    return dict(runs) | {
        run: np.vstack([runs[run], *(seed.point for seed in run_seeds)])
        for run, run_seeds in groupby(seeds, key=lambda seed: seed[:2])
    }


def _first_distinct_points(candidates: np.ndarray, n: int) -> np.ndarray:
    """Deduplicate ``(key, *point)`` rows by point and return the ``n`` with the smallest keys."""
    candidates = candidates[np.argsort(candidates[:, 0])]
    scan_limit = n
    while True:
        dedup_keys = np.floor(candidates[:scan_limit, 1:] / DISTANCE_TOLERANCE + 0.5)
        first_indices = np.sort(np.unique(dedup_keys, axis=0, return_index=True)[1])
        if len(first_indices) >= n or scan_limit >= len(candidates):
            return candidates[first_indices[:n]]
        scan_limit *= 4


def partitions(
    points: DataFrame, runs: CentroidsByRun, previous: CentroidsByRun
) -> dict[RunKey, ClusterStats]:
    """Run one Lloyd iteration: assign rows to their nearest centroid and aggregate per run."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for run, _, vectors in _iter_run_batches(batches, runs):
            labels, sq_distances = nearest(vectors, runs[run])
            is_reassigned = labels != (
                nearest(vectors, previous[run])[0] if run in previous else -1
            )
            measures = [np.ones(len(vectors)), is_reassigned, sq_distances, *vectors.T]
            sums = [
                np.bincount(labels, measure, len(runs[run])) for measure in measures
            ]
            totals[run] = totals.get(run, 0) + np.column_stack(sums)
        records = [
            (*run, *cell)
            for run, matrix in totals.items()
            for cell in enumerate(matrix.flat)
        ]
        if records:
            yield pa.record_batch(
                list(zip(*records)), ["model", "start", "cell", "total"]
            )

    partial_sums = points.mapInArrow(
        aggregate_partition, "model long, start long, cell long, total double"
    )
    total_rows = sorted(
        partial_sums.groupBy("model", "start", "cell").sum("total").collect()
    )
    run_stats = {}
    for run, run_rows in groupby(total_rows, key=lambda row: row[:2]):
        matrix = np.reshape([total for *_, total in run_rows], (len(runs[run]), -1))
        non_empty = matrix[:, 0] > 0
        sizes, n_reassigned, costs = matrix[non_empty, :3].T
        means = matrix[non_empty, 3:] / sizes[:, None]
        centroids = runs[run][non_empty]
        moved_share = n_reassigned.sum() / sizes.sum()
        run_stats[run] = ClusterStats(
            centroids, sizes.astype(int), means, costs.sum(), moved_share
        )
    return run_stats


def _iter_run_batches(
    batches: Iterator[pa.RecordBatch], runs: CentroidsByRun
) -> Iterator[tuple]:
    """Yield ``(run, row_hashes, vectors)`` for each batch and each run that has rows in it."""
    for batch in batches:
        model_ids = batch["model"].to_numpy()
        row_hashes = batch["lot"].to_numpy()
        vectors = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        for model_id in np.unique(model_ids):
            model_batch = (
                row_hashes[model_ids == model_id],
                vectors[model_ids == model_id],
            )
            yield from ((run, *model_batch) for run in runs if run[0] == model_id)


def nearest(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it.

    Distances are computed from differences to avoid the cancellation error of the dot-product form.
    """
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // _MAX_MATRIX_ELEMENTS
    )
    labels = np.concatenate(
        [(half_sq_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )
    residuals = vectors - centroids[labels]
    return labels, np.einsum("ij,ij->i", residuals, residuals)
