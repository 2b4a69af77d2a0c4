"""Find similar pairs within a tile, a bounded group of shingle sets processed by a single task."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from barlake.llm.ragged import RaggedArray
from barlake.llm.words import mix64

_MIN_PARITY_BITS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingle sets reach the Jaccard ``threshold``.

    A candidate must pass the prefix filter under each of ``n_orders`` global shingle orderings.
    More orderings leave fewer candidates to verify and never change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3

    def __post_init__(self):
        if min(self.shingle_words, self.n_orders) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs positive counts and a threshold above 0, up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def prefix_size(self, set_size: int) -> int:
        """Return the prefix length at which matching sets must overlap, under any global ordering."""
        num, denom = self.ratio
        return set_size * (denom - num) // denom + 1


class _DenseSets:
    """Dictionary-encoded sets that are intersected using a boolean mask."""

    def __init__(self, sets: RaggedArray):
        encoded = pa.array(sets.values).dictionary_encode()
        self._members = RaggedArray(encoded.indices.to_numpy(), sets.bounds)
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``row`` with each of ``other_rows``. No set may be empty."""
        if not len(other_rows):
            return np.zeros(0, np.int64)
        probe_set = self._members[row]
        other_sets = self._members.take(other_rows)
        self._marked[probe_set] = True
        counts = np.add.reduceat(
            self._marked[other_sets.values], other_sets.bounds[:-1], dtype=np.int64
        )
        self._marked[probe_set] = False
        return counts


def compute_secondary_prefixes(
    shingles: RaggedArray, similarity: SimilarityConfig
) -> RaggedArray:
    """Return each set's concatenated prefixes under every ordering except the primary one.

    Hashes are truncated to 32 bits, since a collision only adds a candidate to verify.
    """
    seeds = range(1, similarity.n_orders)
    rehashed = [
        RaggedArray(mix64(shingles.values + seed), shingles.bounds) for seed in seeds
    ]
    sizes = similarity.prefix_size(shingles.sizes)
    prefixes = [
        np.sort(hashes[row])[:size]
        for row, size in enumerate(sizes)
        for hashes in rehashed
    ]
    values = RaggedArray.of_rows(prefixes, np.uint64).values.astype(np.uint32)
    return RaggedArray.of_sizes(values, sizes * len(seeds))


def parities(shingles: RaggedArray) -> RaggedArray:
    """Build a bitmap per set, a few bits per shingle, holding the parity of each hash bucket's count.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., "Bitmap Filter", 2017). This separates templated documents, which
    share so much boilerplate that their prefixes overlap under any ordering.
    """

    def build_bitmap(hashes: np.ndarray) -> np.ndarray:
        width = max(2 << len(hashes).bit_length(), _MIN_PARITY_BITS)
        return np.packbits(
            np.bincount((hashes % width).astype(np.int64), minlength=width) & 1
        )

    return RaggedArray.of_rows(list(map(build_bitmap, shingles)), np.uint8)


class PrefixFilter:
    """Size and prefix filter for candidate pairs, which needs far less data than the full sets.

    ``members`` holds each set's rarest-first ``prefix`` and its ``reach``, the maximum size of a
    set it can still match. ``further`` is the output of ``compute_secondary_prefixes``.
    """

    def __init__(
        self,
        members: pa.Table,
        sizes: np.ndarray,
        further: RaggedArray,
        similarity: SimilarityConfig,
    ):
        self._sizes = sizes
        self._reach = members["reach"].to_numpy()
        n = similarity.n_orders - 1
        prefixes = RaggedArray.of_sizes(
            further.values, np.repeat(similarity.prefix_size(sizes), n)
        )
        by_order = [
            prefixes.take(np.arange(order, len(prefixes), n)) for order in range(n)
        ]
        self._prefixes = list(
            map(_DenseSets, [RaggedArray.from_lists(members["prefix"]), *by_order])
        )

    def candidates(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the ``other_rows`` that pass the size filter and every ordering's prefix filter."""
        sizes, max_sizes = self._sizes, self._reach
        other_rows = other_rows[
            (sizes[other_rows] <= max_sizes[row])
            & (max_sizes[other_rows] >= sizes[row])
        ]
        for prefixes in self._prefixes:
            other_rows = other_rows[prefixes.overlaps(row, other_rows) > 0]
        return other_rows


class SetSketches(PrefixFilter):
    """Compact set summaries holding only the ``size``, prefixes and ``parities`` bitmap."""

    def __init__(self, members: pa.Table, similarity: SimilarityConfig):
        secondary_prefixes = RaggedArray.from_binary(members["further"], np.uint32)
        super().__init__(
            members, members["size"].to_numpy(), secondary_prefixes, similarity
        )
        bitmaps = RaggedArray.from_binary(members["parities"], np.uint64)
        width = bitmaps.sizes.min()
        self._ratio = similarity.ratio
        self._bitmaps = np.array(
            [np.bitwise_xor.reduce(row.reshape(-1, width)) for row in bitmaps]
        )

    def has_candidate(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the sets in any candidate pair between ``rows`` and ``other_rows``."""
        (num, denom), mask = self._ratio, np.zeros(len(self._sizes), bool)
        for row in rows:
            candidates = self.candidates(row, other_rows)
            distances = np.bitwise_count(
                self._bitmaps[candidates] ^ self._bitmaps[row]
            ).sum(axis=1)
            size_sums = self._sizes[candidates] + self._sizes[row]
            if len(
                candidates := candidates[
                    distances * (denom + num) <= size_sums * (denom - num)
                ]
            ):
                mask[row] = mask[candidates] = True
        return mask


class Tile(PrefixFilter):
    """Full sets for exact verification, with ``shingles``, ``prefix``, ``reach`` and ``n_copies``."""

    def __init__(self, members: pa.Table, similarity: SimilarityConfig):
        sets = RaggedArray.from_binary(members["shingles"], np.uint64)
        super().__init__(
            members,
            sets.sizes,
            compute_secondary_prefixes(sets, similarity),
            similarity,
        )
        self._similarity = similarity
        self._sets = _DenseSets(sets)
        self._copies = members["n_copies"].to_numpy()

    def partners(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the ``other_rows`` whose Jaccard similarity to ``row`` reaches the threshold."""
        num, denom = self._similarity.ratio
        other_rows = self.candidates(row, other_rows)
        intersection_sizes = self._sets.overlaps(row, other_rows)
        union_sizes = self._sizes[row] + self._sizes[other_rows] - intersection_sizes
        return other_rows[denom * intersection_sizes >= num * union_sizes]

    def connect(
        self, n_rows: int, get_start_row: Callable[[int], int], count_links: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each of the first ``n_rows`` sets with all sets from ``get_start_row(row)`` on.

        Returns the smallest row index in each set's connected component, and the number of
        documents the set matches. That count is complete only with ``count_links``; otherwise,
        pairs that are already connected are skipped.
        """
        rows = np.arange(len(self._sizes))
        roots, n_links = rows.copy(), np.zeros_like(rows)
        for row in range(n_rows):
            other_rows = rows[get_start_row(row) :]
            if not count_links:
                other_rows = other_rows[roots[other_rows] != roots[row]]
            if len(other_rows) and len(matches := self.partners(row, other_rows)):
                n_links[row] += self._copies[matches].sum()
                n_links[matches] += self._copies[row]
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge, kind="table")] = (
                    roots_to_merge.min()
                )
        return roots, n_links
