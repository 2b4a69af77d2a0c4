"""Detect and remove benchmark contamination in training documents.

The words of the benchmark items are indexed in a generalised suffix automaton. One pass over a
document gives the longest match with any item ending at each word. A large benchmark is sharded
across several automata, which tasks build in parallel, and each batch of documents is matched
against all of them. The corpus is therefore read once, and is neither shuffled nor materialized.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barlake.llm.ragged import concat_ranges
from barlake.llm.staging import scratch, stage_table
from barlake.llm.suffix_automaton import UNKNOWN, FlatAutomaton, SuffixAutomaton
from barlake.llm.texts import (
    apply_text_udf,
    broadcast_per_worker,
    replace_spans,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from barlake.llm.words import PUNCTUATION_AND_WHITESPACE, split_words
from barlake.operators.joins import join_lookup

# The marker counts as a word, so the words around a redaction cannot form a new match.
REDACTION_MARKER = " … "

_OVERLAP_SCHEMA = (
    "struct<n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word long, end_word long, start long, end long>>, cut_text string>"
)


@dataclass(frozen=True)
class OverlapLimits:
    """Match thresholds: an overlap must reach ``min_words`` words or ``min_coverage`` of the item.

    The two size limits, in bytes of item text, bound memory and do not affect the result. Each
    automaton indexes about ``automaton_bytes`` and needs 130 times that in the task that builds it.
    Each scan loads the automata for ``scan_bytes``, which need 8 times that per Python worker.
    Larger benchmarks require additional scans, which materialize only their hits.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    automaton_bytes: int = 3_000_000
    scan_bytes: int = 60_000_000

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and min_coverage above 0 and at most 1"
            )

    def window(self, item_words: int) -> int:
        return min(
            self.min_words, math.ceil(Fraction(str(self.min_coverage)) * item_words)
        )


def with_benchmark_overlap(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Add columns describing each text's overlap with ``items`` (``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
    new columns are ``n_words``; ``n_hit``, the number of words inside any match; ``item_ids``, as
    sorted strings; and ``spans``, the runs of matched words, as word and code point offsets.

    A null or empty text has no words, and an item without words matches nothing. Items are
    deduplicated. An item with a null id is matched but not listed. Every document row is scanned
    independently and in full, regardless of its id. Either table may be empty.
    """
    scanned, overlap_col = _scan_for_overlap(docs, items, limits)
    return with_struct_fields(scanned, F.col(overlap_col).dropFields("cut_text")).drop(
        overlap_col
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    *,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Replace the spans found by ``with_benchmark_overlap`` with ``REDACTION_MARKER``.

    Documents with more than ``max_hit_share`` of their words matched are dropped. Documents without
    a match, including null and empty ones, are unchanged, as are all other columns.
    """
    scanned, overlap_col = _scan_for_overlap(docs, items, limits)
    overlap = F.col(overlap_col)
    filtered = scanned.where(overlap.n_hit <= overlap.n_words * max_hit_share)
    return filtered.withColumn("text", F.coalesce(overlap.cut_text, "text")).drop(
        overlap_col
    )


def _scan_for_overlap(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added ``_OVERLAP_SCHEMA`` column, and the name of that column."""
    items = items.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    shard_ids = range(math.ceil(item_bytes / limits.automaton_bytes))
    shards_per_scan = max(limits.scan_bytes // limits.automaton_bytes, 1)
    *earlier_scans, last_scan = (
        shard_ids[start : start + shards_per_scan]
        for start in shard_ids[::shards_per_scan]
    )
    overlap_col = temp_column_name()
    digest_col = temp_column_name()
    with scratch(docs.sparkSession, "automata") as stage:
        automata = stage(_build_automata(items, len(shard_ids), limits))
        hits = [
            stage_table(
                _find_contaminated_texts(docs, _broadcast_indexes(automata, scan)),
                "benchmark-hits",
            )
            for scan in earlier_scans
        ]
        indexes = _broadcast_indexes(automata, last_scan)
    if not hits:
        return docs.withColumn(overlap_col, _overlap_column(indexes)), overlap_col

    hits_by_digest = reduce(DataFrame.union, hits).groupBy(
        F.col("digest").alias(digest_col)
    )
    earlier_overlaps = hits_by_digest.agg(F.collect_list("overlap").alias(overlap_col))
    joined = join_lookup(
        docs.withColumn(digest_col, _text_digest()), earlier_overlaps, [digest_col]
    )
    return (
        joined.withColumn(
            overlap_col, _overlap_column(indexes, F.col(overlap_col))
        ).drop(digest_col),
        overlap_col,
    )


def _build_automata(
    items: DataFrame, n_automata: int, limits: OverlapLimits
) -> DataFrame:
    """Hash-partition the items and build a pickled ``index`` per non-empty shard ``number``."""

    def build_index(shard: pa.Table) -> pa.Table:
        index = cloudpickle.dumps(_ItemIndex(shard, limits))
        return pa.table({"number": shard["number"][:1], "index": [index]})

    sharded_items = items.withColumn(
        "number", F.pmod(F.xxhash64("item_id", "text"), n_automata)
    )
    shards = sharded_items.repartition(n_automata, "number").groupBy("number")
    return shards.applyInArrow(build_index, "number long, index binary")


def _broadcast_indexes(
    automata: DataFrame, shard_ids: Sequence[int]
) -> list[Broadcast]:
    """Broadcast the indexes of the given shards, collecting one at a time to the driver."""
    return [
        broadcast_per_worker(automata.sparkSession, pickle.loads, index.as_py())
        for shard_id in shard_ids
        for index in automata.where(F.col("number") == shard_id).toArrow()["index"]
    ]


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _find_contaminated_texts(
    docs: DataFrame, indexes: Sequence[Broadcast]
) -> DataFrame:
    """Return the ``digest`` and ``overlap`` of each distinct contaminated text, without the text."""
    scanned = docs.select(
        _text_digest().alias("digest"), _overlap_column(indexes).alias("overlap")
    )
    hits = scanned.where("overlap.n_hit > 0")
    overlap_without_text = F.col("overlap").dropFields("cut_text")
    return hits.withColumn("overlap", overlap_without_text).dropDuplicates(["digest"])


class _ItemIndex:
    """A suffix automaton over items, with a map from states to windows (minimum-length matches)."""

    def __init__(self, items: pa.Table, limits: OverlapLimits):
        words = split_words(items["text"], PUNCTUATION_AND_WHITESPACE)
        automaton = SuffixAutomaton(codes.tolist() for codes in words.codes)
        window_sizes = [
            limits.window(n_words) for n_words in words.codes.sizes.tolist()
        ]
        windows = [
            np.unique(
                np.fromiter(automaton.window_states(codes.tolist(), size), np.int64)
            )
            for codes, size in zip(words.codes, window_sizes)
        ]
        item_indices = np.repeat(
            np.arange(len(windows), dtype=np.int32), list(map(len, windows))
        )
        keys = np.concatenate(windows) << 32 | np.array(window_sizes)[item_indices]
        order = np.argsort(keys)
        self._windows = keys[order]
        self._owners = item_indices[order]
        self._sizes = sorted(set(window_sizes) - {0})
        self._item_ids = items["item_id"].combine_chunks()
        self._automaton = FlatAutomaton(automaton, len(words.vocabulary))
        self.vocabulary = words.vocabulary

    def leaks(self, stream: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each window size with the end positions and window indices of its matches."""
        states, lengths = self._automaton.longest_matches(
            stream, max(self._sizes, default=1)
        )
        for size in self._sizes:
            ends = np.flatnonzero(lengths >= size)
            keys = (
                self._automaton.shortened(states[ends], size).astype(np.int64) << 32
                | size
            )
            windows = self._windows.searchsorted(keys)
            is_window = self._windows.take(windows, mode="clip") == keys
            yield size, ends[is_window], windows[is_window]

    def items_of(
        self, rows: np.ndarray, windows: np.ndarray
    ) -> Iterator[tuple[int, str | None]]:
        """Return ``(row, item_id)`` for every item that contains one of the row's windows."""
        rows, starts = np.divmod(np.unique(rows << 32 | windows), 1 << 32)
        n_items = (
            self._windows.searchsorted(self._windows[starts], side="right") - starts
        )
        row_item_keys = (
            np.repeat(rows, n_items) << 32
            | self._owners[concat_ranges(starts, n_items)]
        )
        rows, item_indices = np.divmod(np.unique(row_item_keys), 1 << 32)
        return zip(rows.tolist(), self._item_ids.take(item_indices).to_pylist())


class _BatchMatches:
    """Accumulates matches for a batch of texts, concatenated with a separator after each."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._words = split_words(texts, PUNCTUATION_AND_WHITESPACE)
        self._starts = self._words.codes.bounds + np.arange(len(texts) + 1)
        self._depth_changes = np.zeros(self._starts[-1] + 1, np.int32)
        self._item_ids = defaultdict(set)

    def search(self, index: _ItemIndex) -> None:
        tokens = self._words.indices_in(index.vocabulary)
        stream = np.insert(tokens.values, tokens.bounds[1:], UNKNOWN)
        for size, ends, windows in index.leaks(stream):
            self._cover(ends + 1 - size, ends + 1)
            for row, item_id in index.items_of(self._row_of(ends), windows):
                self._item_ids[row].add(item_id)

    def add(self, row: int, overlap: dict) -> None:
        """Merge in an overlap found by an earlier scan."""
        self._item_ids[row].update(overlap["item_ids"])
        for span in overlap["spans"]:
            self._cover(
                *(
                    self._starts[row] + span[field]
                    for field in ("first_word", "end_word")
                )
            )

    def overlaps(self) -> list[tuple]:
        """Return an ``_OVERLAP_SCHEMA`` tuple per text, merging overlapping or adjacent matches."""
        n_words = self._words.codes.sizes.tolist()
        edges = np.flatnonzero(np.diff(self._depth_changes.cumsum() > 0, prepend=False))
        spans_by_row = defaultdict(list)
        for row, word_span in zip(
            self._row_of(edges[::2]).tolist(), edges.reshape(-1, 2)
        ):
            spans_by_row[row].append((word_span - self._starts[row]).tolist())

        results = [(n, 0, [], [], None) for n in n_words]
        for row, word_spans in spans_by_row.items():
            offsets = self._words.spans(row)
            char_spans = [
                (int(offsets[start, 0]), int(offsets[end - 1, 1]))
                for start, end in word_spans
            ]
            results[row] = (
                n_words[row],
                sum(end - start for start, end in word_spans),
                sorted(self._item_ids[row] - {None}),
                [
                    (*word_span, *char_span)
                    for word_span, char_span in zip(word_spans, char_spans)
                ],
                replace_spans(self._texts[row].as_py(), char_spans, REDACTION_MARKER),
            )
        return results

    def _cover(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self._depth_changes[starts] += 1
        self._depth_changes[ends] -= 1

    def _row_of(self, positions: np.ndarray) -> np.ndarray:
        return self._starts.searchsorted(positions, side="right") - 1


def _overlap_column(indexes: Sequence[Broadcast], *earlier_overlaps: Column) -> Column:
    """Return a column of the matches in ``indexes``, merged with any arrays of earlier overlaps."""
    result_type = to_arrow_type(DataType.fromDDL(_OVERLAP_SCHEMA))

    def scan_batch(texts: pa.Array, *earlier_columns: pa.Array) -> pa.Array:
        matches = _BatchMatches(texts)
        for index in indexes:
            matches.search(index.value)
        for column in earlier_columns:
            for row, overlaps in enumerate(column.to_pylist()):
                for overlap in overlaps or ():
                    matches.add(row, overlap)
        return pa.array(matches.overlaps(), result_type)

    return apply_text_udf(
        scan_batch, _OVERLAP_SCHEMA, sanitize_text(), *earlier_overlaps
    )
