"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Follows Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each unit vector is split into two
subvectors that are quantised separately, and each pair of centroids defines a cell. A query probes
cells by ascending sum of the two distances until it has enough candidates, then reranks exactly.

Cells are laid out contiguously and split into equal-sized shards, so a skewed cell spans many
shards. Each task joins one shard with one block of the queries that probe it and emits only the
top results. A shard is replicated once per block of its own queries, and skipped if it has none.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.ragged import RaggedArray, concat_ranges
from barlake.llm.staging import stage_table
from barlake.llm.texts import broadcast_per_worker
from barlake.operators.joins import join_lookup
from barlake.operators.ranking import top_per_group
from barlake.session import get_shuffle_partitions

_ENTRIES_PER_CELL = 16
_KMEANS_ITERATIONS = 12
_RECALL_SAMPLE_SIZE = 250
_MIN_QUERIES_PER_TASK = 32
_SHARD_QUERY_SCHEMA = (
    "query_id long, query array<double>, query_shard long, cells array<int>"
)
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, cell int"


@dataclass(frozen=True)
class Quantiser:
    """Centroids per subspace. Cell ``i * len(right) + j`` pairs ``left[i]`` with ``right[j]``."""

    left: np.ndarray
    right: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        subvectors = _split_subvectors(vectors)
        return _squared_distances(subvectors[0], self.left), _squared_distances(
            subvectors[1], self.right
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left_dists, right_dists = self.distances(vectors)
        return left_dists.argmin(axis=1) * len(self.right) + right_dists.argmin(axis=1)


def iter_cells_by_distance(
    left_dists: np.ndarray, right_dists: np.ndarray
) -> Iterator[int]:
    """Lazily yield all cells by ascending summed distance, keeping the grid frontier in a heap."""
    rows = np.argsort(left_dists).tolist()
    columns = np.argsort(right_dists).tolist()
    row_dists = left_dists[rows].tolist()
    column_dists = right_dists[columns].tolist()
    width = len(columns)
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * width + columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))
        if column + 1 < width:
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index created by ``build_index``.

    ``entries`` is a staged table with ``vec_id``, ``embedding`` and ``cell`` columns.
    """

    entries: DataFrame
    quantiser: Quantiser
    cell_sizes: np.ndarray
    shard_rows: int

    def search(
        self, queries: DataFrame, k: int, candidates: int, *, block_rows: int = 1024
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours among at least ``candidates`` entries.

        If the index has fewer entries, all are searched. ``queries`` has ``vec_id`` and
        ``embedding`` and is filtered and deduplicated as in ``build_index``. A query never matches
        the entry with its own id, and a dimension mismatch raises ``ValueError``. Returns
        ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity in double
        precision. Ties are broken by ascending ``vec_id``.
        """
        neighbours = self._nearest(queries, k, candidates, block_rows)
        return neighbours.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    def candidates_for(self, recall: float, k: int) -> int:
        """Estimate the number of candidates per query needed to reach ``recall`` at ``k``.

        The estimate comes from an exhaustive search for 250 sampled entries. Clustered vectors need
        few candidates, while unstructured vectors need a large fraction of the index.
        """
        spark = self.entries.sparkSession
        n_entries = int(self.cell_sizes.sum())
        if n_entries <= k + 1:
            return n_entries
        sample = _sample_by_hash(
            self.entries.drop("cell"), n_entries, _RECALL_SAMPLE_SIZE
        )
        exact = self._nearest(
            spark.createDataFrame(sample), k, n_entries, _RECALL_SAMPLE_SIZE
        ).toArrow()
        query_ids = exact["query_id"].to_numpy()
        cells = exact["cell"].to_numpy()
        required_counts = []
        distances = self.quantiser.distances(_to_scaled_matrix(sample["embedding"]))
        for query_id, left_dists, right_dists in zip(
            sample["vec_id"].to_numpy(), *distances
        ):
            cell_dists = np.add.outer(left_dists, right_dists).ravel()
            for cell in cells[query_ids == query_id]:
                required_counts.append(
                    self.cell_sizes[cell_dists < cell_dists[cell]].sum() + 1
                )
        return int(np.quantile(required_counts, recall, method="higher"))

    def _nearest(
        self, queries: DataFrame, k: int, candidates: int, block_rows: int
    ) -> DataFrame:
        probes, shards = self._in_blocks(queries, max(candidates, k + 1), block_rows)
        cogrouped = probes.groupBy("query_shard", "query_block").cogroup(
            shards.groupBy("shard", "block")
        )
        neighbours = cogrouped.applyInArrow(
            lambda left, right: _rerank(left, right, k), _NEIGHBOUR_SCHEMA
        )
        return top_per_group(neighbours, ["query_id"], [F.desc("score"), "vec_id"], k)

    def _in_blocks(
        self, queries: DataFrame, candidates: int, block_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return probes salted with ``query_block``, and probed shards replicated per ``block``."""
        probes = stage_table(self._visits(self._spread(queries), candidates), "visits")
        n_blocks = F.ceil(F.count("*") / block_rows).alias("n_blocks")
        block_counts = stage_table(
            probes.groupBy("query_shard").agg(n_blocks), "shard-loads"
        )
        block = F.pmod(F.xxhash64("query_id"), "n_blocks").alias("query_block")
        salted_probes = join_lookup(probes, block_counts, ["query_shard"]).select(
            *probes.columns, block
        )
        exploded_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias(
            "block"
        )
        replicas = block_counts.select(
            F.col("query_shard").alias("shard"), exploded_blocks
        )
        return salted_probes, self._sharded().join(replicas, "shard")

    def _spread(self, queries: DataFrame) -> DataFrame:
        """Repartition the valid queries, since routing is expensive relative to their byte size."""
        counts = _count_by_dimension(queries)
        dim = self.quantiser.left.shape[1] + self.quantiser.right.shape[1]
        if self.cell_sizes.any() and counts.keys() - {dim}:
            raise ValueError(
                f"the index has vectors of length {dim}, not {sorted(counts)}"
            )
        n_partitions = 1 + counts.get(dim, 0) // _MIN_QUERIES_PER_TASK
        max_partitions = get_shuffle_partitions(queries.sparkSession)
        return _get_valid_vectors(queries, dim).repartition(
            min(n_partitions, max_partitions)
        )

    def _sharded(self) -> DataFrame:
        """Add a ``shard`` column to the entries, hashing each id to an offset within its cell."""
        sizes = self.cell_sizes
        non_empty = np.flatnonzero(self.cell_sizes)
        layout = {
            "cell": non_empty,
            "start": (np.cumsum(sizes) - sizes)[non_empty],
            "n": sizes[non_empty],
        }
        cells = F.broadcast(self.entries.sparkSession.createDataFrame(pa.table(layout)))
        position = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("n"))
        shard = F.floor(position / self.shard_rows).alias("shard")
        return self.entries.join(cells, "cell").select(
            "vec_id", "embedding", "cell", shard
        )

    def _visits(self, queries: DataFrame, candidates: int) -> DataFrame:
        """Return one row per query and probed shard, listing the cells to probe in that shard."""
        router = broadcast_per_worker(
            queries.sparkSession, _ShardRouter, self.cell_sizes, self.shard_rows
        )
        quantiser = self.quantiser

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distances = quantiser.distances(_to_scaled_matrix(batch["embedding"]))
                for row, (left_dists, right_dists) in enumerate(zip(*distances)):
                    cell_order = iter_cells_by_distance(left_dists, right_dists)
                    shards, cells = router.value.visits(cell_order, candidates)
                    query_columns = batch.take(np.full(len(shards), row)).columns
                    names = ["query_id", "query", "query_shard", "cells"]
                    yield pa.record_batch(
                        [*query_columns, shards, cells.to_lists()], names
                    )

        return queries.mapInArrow(route_queries, _SHARD_QUERY_SCHEMA)


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float
) -> DataFrame:
    """Index ``vectors`` and search for ``queries``, tuning the candidate count to ``recall``.

    Cosine similarity is undefined across dimensions, so each dimension is searched separately.
    """
    dims = _count_by_dimension(vectors).keys() & _count_by_dimension(queries).keys()
    results = []
    for dim in sorted(dims) or [0]:
        has_dim = F.size("embedding") == dim
        index = build_index(vectors.where(has_dim))
        results.append(
            index.search(queries.where(has_dim), k, index.candidates_for(recall, k))
        )
    return reduce(DataFrame.union, results)


def build_index(
    vectors: DataFrame,
    *,
    max_centroids: int = 512,
    sample_rows: int = 20_000,
    shard_rows: int = 8192,
) -> MultiIndex:
    """Build an inverted multi-index over ``vectors``, which has ``vec_id`` and ``embedding``.

    Centroids are fitted on a hash-based sample of up to ``sample_rows`` vectors. Their number
    targets about 16 entries per cell and is capped at ``max_centroids`` per subspace, so the cell
    table that is collected and broadcast has at most ``max_centroids ** 2`` rows.

    Rows are excluded if the id is null, or if the vector is null, all zeros, or contains a null or
    non-finite value. The remaining vectors must share one dimension; use ``find_neighbours`` for
    mixed dimensions. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored. An empty index returns no results.
    """
    dims = sorted(_count_by_dimension(vectors))
    if len(dims) > 1:
        raise ValueError(f"an index holds vectors of one length, got {dims}")
    valid_df = stage_table(_get_valid_vectors(vectors, max(dims, default=0)), "vectors")
    n_rows = valid_df.count()
    sample = (
        _to_scaled_matrix(_sample_by_hash(valid_df, n_rows, sample_rows)["embedding"])
        if n_rows
        else np.eye(1)
    )
    n_centroids = min(
        math.ceil(math.sqrt((n_rows + 1) / _ENTRIES_PER_CELL)), max_centroids
    )
    quantiser = Quantiser(
        *(
            _fit_centroids(subvectors, n_centroids)
            for subvectors in _split_subvectors(sample)
        )
    )

    @F.arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(_to_scaled_matrix(embeddings)), pa.int32())

    entries = stage_table(
        valid_df.withColumn("cell", assign_cell("embedding")), "multi-index"
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(quantiser.left) * len(quantiser.right), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, quantiser, sizes, shard_rows)


class _ShardRouter:
    """Maps each cell to the shards it spans."""

    def __init__(self, cell_sizes: np.ndarray, shard_rows: int):
        ends = np.cumsum(cell_sizes)
        self._sizes = cell_sizes.tolist()
        self._first_shards = (ends - cell_sizes) // shard_rows
        self._n_shards = (ends - 1) // shard_rows - self._first_shards + 1

    def visits(
        self, cell_order: Iterator[int], candidates: int
    ) -> tuple[np.ndarray, RaggedArray]:
        """Select whole cells until they contain ``candidates`` entries, and group them by shard."""
        probed_cells = []
        for cell in cell_order:
            if size := self._sizes[cell]:
                probed_cells.append(cell)
                if (candidates := candidates - size) <= 0:
                    break
        cells = np.sort(np.array(probed_cells, np.int32))
        shards = concat_ranges(self._first_shards[cells], self._n_shards[cells])
        distinct_shards, n_cells = np.unique(shards, return_counts=True)
        return distinct_shards, RaggedArray.of_sizes(
            np.repeat(cells, self._n_shards[cells]), n_cells
        )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from its probed cells in one shard."""
    entries = entries.sort_by("vec_id")
    neighbours = []
    if len(probes) and len(entries):
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_scaled_matrix(entries["embedding"])
        queries = _to_scaled_matrix(probes["query"])
        norms = _norms(vectors)
        query_rows = zip(probes["query_id"].to_pylist(), queries, _norms(queries))
        for (query_id, query, query_norm), probed_cells in zip(
            query_rows, RaggedArray.from_lists(probes["cells"])
        ):
            rows = np.flatnonzero(
                np.isin(cells, probed_cells, kind="table") & (ids != query_id)
            )
            # Unlike matmul, einsum scores identical vectors identically regardless of row position.
            scores = np.einsum("ij,j->i", vectors[rows], query) / (
                norms[rows] * query_norm
            )
            for i in np.argsort(-scores, kind="stable")[:k]:
                neighbours.append((query_id, ids[rows[i]], scores[i], cells[rows[i]]))
    fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.Table.from_struct_array(
        pa.array(neighbours, pa.struct({**fields, "cell": pa.int32()}))
    )


def _is_valid_embedding() -> Column:
    """Check that ``vec_id`` is not null and ``embedding`` is finite, non-zero and has no nulls.

    Spark orders NaN above infinity, so the upper bound also rejects NaN.
    """
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    return (
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    return dict(
        vectors.where(_is_valid_embedding())
        .groupBy(F.size("embedding"))
        .count()
        .collect()
    )


def _get_valid_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    valid_df = vectors.where(_is_valid_embedding() & (F.size("embedding") == dim))
    min_embedding = F.min("embedding").cast("array<double>").alias("embedding")
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        min_embedding
    )


def _sample_by_hash(vectors: DataFrame, n_rows: int, n: int) -> pa.Table:
    """Collect the ``n`` lowest-hash rows, prefiltering so that each task need not send ``n``."""
    unit_hash = F.xxhash64("vec_id", F.lit(n)) / 2.0**64 + 0.5
    return (
        vectors.where(unit_hash * n_rows < 2 * n + 50)
        .orderBy(unit_hash)
        .limit(n)
        .toArrow()
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a matrix, scaling each row so that squaring cannot overflow.

    The scale factors are powers of two, so scaling is exact.
    """
    vectors = RaggedArray.from_lists(embeddings).values.reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors / _norms(vectors)[:, None], 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        _norms(points)[:, None] ** 2 - 2 * points @ centroids.T + _norms(centroids) ** 2
    )


def _fit_centroids(points: np.ndarray, n: int) -> np.ndarray:
    """Run Lloyd's k-means on deduplicated points, so duplicates cannot seed multiple centroids."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[:n].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids
