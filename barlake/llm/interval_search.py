"""Exact top-k retrieval within one shard, using best-first search over document intervals.

A document's score is the sum of its impacts in a query's posting lists. Summing the lists' range
maxima over an interval gives an upper bound on every score in it. The search pops the intervals
with the highest bounds, scores each one's pivot (the document with the largest single impact), and
pushes the subintervals on either side. It stops when no bound can beat the k-th best score.

Queries are processed as a batch, a few intervals per query at a time, so every step is vectorised.
"""

import numpy as np

from barlake.llm.ragged import RaggedArray
from barlake.llm.words import mix64

HIT_DTYPE = np.dtype([("query", np.int64), ("doc_id", np.int64), ("score", np.int64)])

_INTERVAL_DTYPE = np.dtype(
    [(name, np.int64) for name in ("query", "start", "end", "pivot", "bound")]
)

# Maximum number of intervals split per query in each step.
_INTERVALS_PER_STEP = 32

_TIE_BREAK_BITS = 20


class RangeMaxTable:
    """Sparse table for each row of ``values``, answering range argmax queries in two lookups.

    Ties are broken by a hash of the position. This keeps splits balanced across a run of
    duplicates, where always picking the first maximum would remove only one element per split.
    """

    def __init__(self, values: RaggedArray):
        """Rows must be sorted longest first, so that each table level covers a prefix of them."""
        tie_breaks = mix64(np.arange(len(values.values), dtype=np.uint64)) >> (
            64 - _TIE_BREAK_BITS
        )
        self._by_rank = np.argsort(
            values.values << _TIE_BREAK_BITS | tie_breaks.view(np.int64)
        )
        ranks = np.empty(len(self._by_rank), np.int32)
        ranks[self._by_rank] = np.arange(len(ranks))
        levels, sizes, half = [ranks], values.sizes, 1
        while n_rows := np.count_nonzero(sizes >= 2 * half):
            n_windows = values.bounds[n_rows] - 2 * half + 1
            levels.append(
                np.maximum(levels[-1][:n_windows], levels[-1][half : half + n_windows])
            )
            half *= 2
        self._table = RaggedArray.of_rows(levels, np.int32)

    def argmax(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the index of each range's maximum. Each must be non-empty and within one row."""
        levels = np.frexp(ends - starts)[1] - 1
        offsets = self._table.bounds[levels]
        ranks = self._table.values
        return self._by_rank[
            np.maximum(ranks[offsets + starts], ranks[offsets + ends - 2**levels])
        ]


class PostingLists:
    """Inverted index holding each term's sorted document indices and their non-negative impacts.

    ``doc_ids`` maps indices to ids and must also be ascending. Lists must be sorted longest first.
    """

    def __init__(
        self, doc_ids: np.ndarray, documents: RaggedArray, impacts: np.ndarray
    ):
        self._doc_ids = doc_ids
        self._documents = documents.values
        self._impacts = impacts
        self._maxima = RangeMaxTable(RaggedArray(impacts, documents.bounds))
        # Flatten all lists into one sorted key array, ending in a sentinel that matches no document.
        offsets = np.arange(len(documents) + 1) * len(doc_ids)
        self._keys = np.append(
            documents.spread(offsets[:-1]) + documents.values, offsets[-1]
        )

    def top(self, queries: RaggedArray, k: int, hits: np.ndarray) -> np.ndarray:
        """Return the top ``k`` hits per query, merging this shard's results with ``hits``.

        Each query is a row of posting list indices. Hits from other shards allow more pruning.
        """
        query_ids = np.arange(len(queries))
        full_range = np.zeros_like(query_ids), np.full_like(
            query_ids, len(self._doc_ids)
        )
        frontier = self._bounded(queries, query_ids, *full_range)
        hits = top_k_hits(hits, k)
        while len(frontier := self._promising(frontier, hits, len(queries), k)):
            frontier = frontier.take(
                np.lexsort((-frontier["bound"], frontier["query"]))
            )
            in_batch = _rank_within_groups(frontier["query"]) < _INTERVALS_PER_STEP
            batch = frontier.compress(in_batch)
            hits = top_k_hits(np.append(hits, self._scored(queries, batch)), k)
            starts = np.column_stack([batch["start"], batch["pivot"] + 1]).ravel()
            ends = np.column_stack([batch["pivot"], batch["end"]]).ravel()
            subintervals = self._bounded(
                queries, batch["query"].repeat(2), starts, ends
            )
            frontier = np.append(frontier.compress(~in_batch), subintervals)
        return hits

    def _bounded(
        self,
        queries: RaggedArray,
        query_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the intervals that contain a posting, with their upper bounds and pivots."""
        terms = queries.take(query_ids)
        offsets = terms.values * len(self._doc_ids)
        start_indices = np.searchsorted(self._keys, offsets + terms.spread(starts))
        end_keys = offsets + terms.spread(ends)
        has_posting = self._keys[start_indices] < end_keys
        max_indices = self._maxima.argmax(
            start_indices[has_posting],
            np.searchsorted(self._keys, end_keys[has_posting]),
        )
        maxima = RaggedArray.of_sizes(
            self._impacts[max_indices], terms.sums(has_posting)
        )
        nonempty = np.flatnonzero(maxima.sizes)
        packed = maxima.values * len(self._doc_ids) + self._documents[max_indices]

        intervals = np.empty(len(nonempty), _INTERVAL_DTYPE)
        intervals["query"], intervals["bound"] = (
            query_ids[nonempty],
            maxima.sums(maxima.values)[nonempty],
        )
        intervals["start"], intervals["end"] = starts[nonempty], ends[nonempty]
        intervals["pivot"] = np.maximum.reduceat(packed, maxima.bounds[nonempty]) % len(
            self._doc_ids
        )
        return intervals

    def _scored(self, queries: RaggedArray, intervals: np.ndarray) -> np.ndarray:
        terms = queries.take(intervals["query"])
        pivot_keys = terms.values * len(self._doc_ids) + terms.spread(
            intervals["pivot"]
        )
        indices = np.searchsorted(self._keys, pivot_keys)
        impacts = self._impacts.take(indices, mode="clip") * (
            self._keys[indices] == pivot_keys
        )
        hits = np.empty(len(intervals), HIT_DTYPE)
        hits["query"], hits["doc_id"] = (
            intervals["query"],
            self._doc_ids[intervals["pivot"]],
        )
        hits["score"] = terms.sums(impacts)
        return hits.compress(hits["score"] > 0)

    def _promising(
        self, intervals: np.ndarray, hits: np.ndarray, n_queries: int, k: int
    ) -> np.ndarray:
        """Prune intervals that cannot beat their query's k-th hit, breaking score ties by id."""
        kth_hits = hits.compress(_rank_within_groups(hits["query"]) == k - 1)
        query_thresholds = np.zeros(n_queries, HIT_DTYPE)
        query_thresholds[kth_hits["query"]] = kth_hits
        thresholds = query_thresholds.take(intervals["query"])
        wins_ties = self._doc_ids[intervals["start"]] < thresholds["doc_id"]
        return intervals.compress(intervals["bound"] + wins_ties > thresholds["score"])


def top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` hits per query, ordered by descending score, then ascending id."""
    hits = hits.take(np.lexsort((hits["doc_id"], -hits["score"], hits["query"])))
    return hits.compress(_rank_within_groups(hits["query"]) < k)


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among the equal values of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
