"""Detect license notices anywhere in a text using fuzzy matching.

Texts are split into overlapping windows. MinHash LSH retrieves candidate templates for each window,
and each candidate is verified by counting its shingles in the window. A template covers only part
of a window, so the number of bands is chosen for the lowest similarity a true match can have.
Templates of similar length share a window width, which keeps that lower bound from getting small.

The index size depends only on the templates. Each worker builds it, and the corpus is not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barlake.llm.license_templates import (
    RESERVED,
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from barlake.llm.ragged import RaggedArray, concat_ranges, slice_by_size
from barlake.llm.texts import apply_text_udf, broadcast_per_worker, sanitize_text
from barlake.llm.words import PUNCTUATION_AND_WHITESPACE, Words, mix64, split_words

# Use bigrams because the shortest notices have only three words.
SHINGLE_WORDS = 2
ROWS_PER_BAND = 2

# Maximum match length relative to its template, to allow for inserted names and numbering.
WINDOW_LENGTH_RATIO = Fraction(5, 4)

# Notices at most this many code points apart are treated as part of the same header.
MAX_HEADER_GAP = 1_000

_MINHASH_BATCH_SHINGLES = 2048
_MATCHES_SCHEMA = "array<struct<start long, end long, license string, terms string, containment double>>"


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add ``license_matches``, their distinct ``licenses``, and the strictest ``license_terms``.

    A template matches when at least ``min_containment`` of its distinct word bigrams occur in a
    span of up to 5/4 its length. The LSH false negative rate is at most ``miss_probability``. Among
    overlapping matches, the one with the most matched minus missing bigrams is kept. Ties are
    broken by shorter span, earlier start, then template order. Each match has ``start`` and ``end``
    offsets in code points, ``license``, ``terms`` and ``containment``.

    Many license headers say "All rights reserved" and then grant rights, so that phrase determines
    ``license_terms`` only if no license matches within ``MAX_HEADER_GAP`` of it.

    Texts with no match, including null and empty texts, get empty arrays and null terms. Each row
    is scanned independently and in full, regardless of its id. Empty input produces empty output.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError("min_containment and miss_probability must be shares above 0")
    notices = _notices(templates, min_containment)
    indexes = broadcast_per_worker(
        docs.sparkSession, _build_lsh_indexes, notices, miss_probability
    )
    result_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def find_matches(texts: pa.Array) -> pa.Array:
        words = split_words(texts, PUNCTUATION_AND_WHITESPACE)
        matches_by_row = defaultdict(list)
        shingles = words.shingles(SHINGLE_WORDS)
        for index in indexes.value:
            for row, match in index.matches(words, shingles):
                matches_by_row[row].append(match)
        results = [[]] * len(texts)
        for row, matches in matches_by_row.items():
            results[row] = sorted(
                _select_non_overlapping_matches(matches, words.spans(row))
            )
        return pa.array(results, result_type)

    matches = F.col("license_matches")
    matched_categories = F.array_intersect(
        F.lit(list(LICENSE_CATEGORIES)), _drop_superseded_matches(matches).terms
    )
    return docs.withColumn(
        "license_matches",
        apply_text_udf(find_matches, _MATCHES_SCHEMA, sanitize_text()),
    ).withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(matches.license)),
            "license_terms": F.try_element_at(matched_categories, F.lit(-1)),
        }
    )


def _drop_superseded_matches(matches: Column) -> Column:
    def is_superseded(match: Column) -> Column:
        def is_nearby_license(other: Column) -> Column:
            gap = F.greatest(other.start - match.end, match.start - other.end)
            return (other.terms != RESERVED) & (gap <= MAX_HEADER_GAP)

        return (match.terms == RESERVED) & F.exists(matches, is_nearby_license)

    return F.filter(matches, lambda match: ~is_superseded(match))


def min_lsh_bands(similarity: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that meet ``miss_probability`` at this Jaccard similarity."""
    collision_prob = similarity**ROWS_PER_BAND
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )


@dataclass(frozen=True)
class _LicenseTemplate:
    """A shingled template. A match has ``needed`` distinct shingles within ``reach`` positions."""

    number: int
    template: LicenseTemplate
    words: frozenset[str]
    shingles: frozenset[int]
    needed: int
    reach: int


class _Match(NamedTuple):
    first_word: int
    end_word: int
    n_found: int
    notice: _LicenseTemplate

    def precedence(self) -> tuple:
        n_missing = len(self.notice.shingles) - self.n_found
        length = self.end_word - self.first_word
        return n_missing - self.n_found, length, self.first_word, self.notice.number


def _notices(
    templates: Sequence[LicenseTemplate], min_containment: float
) -> list[_LicenseTemplate]:
    texts = pa.array([template.text for template in templates], pa.string())
    words = split_words(texts, PUNCTUATION_AND_WHITESPACE)
    notices = []
    for i, shingles in enumerate(words.shingles(SHINGLE_WORDS)):
        template, codes = templates[i], words.codes[i]
        if len(codes) < SHINGLE_WORDS or template.terms not in LICENSE_CATEGORIES:
            raise ValueError(
                f"{template} needs {SHINGLE_WORDS} words and one of the terms {LICENSE_CATEGORIES}"
            )
        distinct_words = frozenset(words.vocabulary.take(codes).to_pylist())
        distinct_shingles = frozenset(shingles.tolist())
        min_shingles = math.ceil(
            Fraction(str(min_containment)) * len(distinct_shingles)
        )
        max_span = math.ceil(WINDOW_LENGTH_RATIO * len(shingles))
        notices.append(
            _LicenseTemplate(
                i, template, distinct_words, distinct_shingles, min_shingles, max_span
            )
        )
    return notices


class _LshIndex:
    """A MinHash LSH index over notices of similar length.

    Windows start every ``stride`` shingles and are wide enough to contain any match that starts
    before the next window.
    """

    def __init__(self, notices: list[_LicenseTemplate], miss_probability: float):
        max_span = max(notice.reach for notice in notices)
        self.stride = math.ceil(max_span / 2)
        self.width = max_span + self.stride - 1
        min_similarity = min(
            n.needed / (self.width + len(n.shingles) - n.needed) for n in notices
        )
        n_hashes = ROWS_PER_BAND * min_lsh_bands(min_similarity, miss_probability)
        self._multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1
        self._words = pa.array(set().union(*(notice.words for notice in notices)))
        self._fewest_needed = min(notice.needed for notice in notices)
        self._notices: dict[int, list[_LicenseTemplate]] = defaultdict(list)
        for notice in notices:
            for key in self._band_keys(np.array([list(notice.shingles)], np.uint64))[
                0
            ].tolist():
                self._notices[key].append(notice)
        self._keys = np.array(sorted(self._notices), np.uint64)

    def matches(
        self, words: Words, shingles: RaggedArray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield ``(row, match)`` for every match in a batch of texts."""
        rows, starts = self._windows(words)
        for chunk in slice_by_size(
            np.full(len(rows), self.width), _MINHASH_BATCH_SHINGLES
        ):
            chunk_rows = rows[chunk]
            chunk_starts = starts[chunk]
            positions = (shingles.bounds[chunk_rows] + chunk_starts)[
                :, None
            ] + np.arange(self.width)
            last_positions = shingles.bounds[chunk_rows + 1, None] - 1
            keys = self._band_keys(
                shingles.values[np.minimum(positions, last_positions)]
            )
            collides = (
                self._keys.take(np.searchsorted(self._keys, keys), mode="clip") == keys
            )
            for window in np.flatnonzero(collides.any(axis=1)):
                row, start = int(chunk_rows[window]), int(chunk_starts[window])
                window_shingles = shingles[row][start : start + self.width].tolist()
                matched_keys = keys[window, collides[window]].tolist()
                candidates = {
                    n.number: n for key in matched_keys for n in self._notices[key]
                }
                for notice in candidates.values():
                    yield from (
                        (row, match)
                        for match in self._verified(notice, window_shingles, start)
                    )

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's row and start, pruning windows with too few in-vocabulary bigrams."""
        codes = words.codes
        in_vocabulary = words.indices_in(self._words).values >= 0
        bigram_cumsum = np.concatenate(
            ([0], np.cumsum(in_vocabulary[:-1] & in_vocabulary[1:]))
        )
        n_windows = -(-np.maximum(codes.sizes - 1, 0) // self.stride)
        rows = np.repeat(np.arange(len(codes)), n_windows)
        starts = concat_ranges(np.zeros_like(n_windows), n_windows) * self.stride
        flat_starts = codes.bounds[rows] + starts
        flat_ends = np.minimum(flat_starts + self.width, codes.bounds[rows + 1] - 1)
        may_match = (
            bigram_cumsum[flat_ends] - bigram_cumsum[flat_starts] >= self._fewest_needed
        )
        return rows[may_match], starts[may_match]

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        signatures = (windows[:, :, None] * self._multipliers).min(axis=1)
        return sum(
            mix64(signatures[:, row::ROWS_PER_BAND]) for row in range(ROWS_PER_BAND)
        )

    def _verified(
        self, notice: _LicenseTemplate, window: list[int], start: int
    ) -> Iterator[_Match]:
        """Yield matches starting in the window's first stride, each trimmed to its minimal span."""
        positions = [
            pos for pos, shingle in enumerate(window) if shingle in notice.shingles
        ]
        for index, first in enumerate(positions):
            if first >= self.stride or len(positions) - index < notice.needed:
                break
            span_positions = (
                pos for pos in reversed(positions[index:]) if pos < first + notice.reach
            )
            first_occurrences = {window[pos]: pos for pos in span_positions}
            if len(first_occurrences) >= notice.needed:
                end = max(first_occurrences.values()) + SHINGLE_WORDS
                yield _Match(start + first, start + end, len(first_occurrences), notice)


def _build_lsh_indexes(
    notices: list[_LicenseTemplate], miss_probability: float
) -> list[_LshIndex]:
    length_buckets = defaultdict(list)
    for notice in notices:
        length_buckets[notice.reach.bit_length()].append(notice)
    return [_LshIndex(bucket, miss_probability) for bucket in length_buckets.values()]


def _select_non_overlapping_matches(
    matches: list[_Match], word_spans: np.ndarray
) -> Iterator[tuple]:
    """Greedily select non-overlapping matches by precedence and yield their output fields."""
    covered = np.zeros(len(word_spans), bool)
    for first, end, n_found, notice in sorted(matches, key=_Match.precedence):
        if not covered[first:end].any():
            covered[first:end] = True
            span = int(word_spans[first, 0]), int(word_spans[end - 1, 1])
            template = notice.template
            yield *span, template.license, template.terms, n_found / len(
                notice.shingles
            )
