"""Align the tokens of two tokenizers, A and B, by the text they cover.

Cross-tokenizer distillation needs two things: per text, the token groups whose predictions can be
compared, and across the corpus, the best matching B id for each A id. A *group* ends at every token
boundary shared by both tokenizers. A *link* is an A token and a B token in the same group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm.ragged import RaggedArray, concat_ranges
from barlake.llm.staging import stage_table
from barlake.llm.texts import (
    buffer_batches,
    rebatch_by_bytes,
    apply_text_udf,
    broadcast_per_worker,
    temp_column_name,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from barlake.llm.tokenizer_pair import TokenizerPair, Tokens, load_tokenizer_pair

# ``pairs`` and ``pair_links`` are little-endian 64-bit arrays. Each pair is packed as
# ``(a_id << ID_BITS) + b_id``.
ID_BITS = 20
PACKED_DTYPE = np.dtype("<i8")
_ID_MASK = (1 << ID_BITS) - 1
_PAIR_MASK = (1 << 2 * ID_BITS) - 1

_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
    " pairs binary, pair_links binary"
)

# Small enough that a chunk's arrays fit in the CPU cache and its row indices fit in 23 bits.
_CHUNK_BYTES = 1 << 19
_COUNT_BUFFER_BYTES = 32 << 20


def align_tokens(
    docs: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> DataFrame:
    """Encode each full text, prefixed with a space, with A and B, and group tokens by byte offset.

    Each output row has ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and
    ``groups``, the token ids formatted as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the packed
    distinct pairs of linked ids, and ``pair_links`` holds the link count of each pair.

    A text has no tokens if it is null or empty, or if either tokenizer alters its bytes. Returns
    one row per input row, including rows with null or duplicate ids. Other columns are dropped.
    """
    tokenizers = load_tokenizer_pair(byte_level_path, sentencepiece_path)
    aligner = broadcast_per_worker(docs.sparkSession, _Aligner, *tokenizers)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return buffer_batches(
            map(aligner.value, rebatch_by_bytes(batches, "text", _CHUNK_BYTES)),
            32 << 20,
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(align_batches, _ALIGNMENT_SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Count the rows that link each ``a_id`` and ``b_id`` pair, as ``n_docs``.

    ``is_best`` flags the pair with the highest count for each A id, including ties.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "pairs", _COUNT_BUFFER_BYTES):
            chunk_counts = pc.value_counts(
                RaggedArray.from_binary(chunk["pairs"], PACKED_DTYPE).values
            )
            yield pa.record_batch(chunk_counts.flatten(), ["pair", "n"])

    partial_counts = aligned.select("pairs").mapInArrow(
        count_pairs, "pair long, n long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_docs"))
    a_id = F.shiftright("pair", ID_BITS)
    b_id = F.col("pair").bitwiseAND(_ID_MASK)
    # Each window partition is bounded by the size of B's vocabulary.
    is_best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy(a_id))
    return counts.select(
        a_id.alias("a_id"), b_id.alias("b_id"), "n_docs", is_best.alias("is_best")
    )


def with_link_counts(
    aligned: DataFrame, *, frequent_pairs: int = 2_000_000
) -> DataFrame:
    """Add corpus-wide frequency statistics for each row's links. Materializes ``aligned`` once.

    ``n_best`` counts the links whose pair is the best for its A id, and ``count_sum`` sums the
    ``n_docs`` of every link's pair. Both are 0 for rows without links. Duplicate rows each count.

    Up to ``frequent_pairs`` pairs are broadcast to keep hot keys out of the shuffle. The remaining
    pairs are joined, so the limit does not affect the result.
    """
    row_id_col = temp_column_name()
    staged = stage_table(
        aligned.withColumn(row_id_col, F.monotonically_increasing_id()), "alignments"
    )
    counts = stage_table(pair_counts(staged), "pair-counts").select(
        (F.shiftleft("a_id", ID_BITS) + F.col("b_id")).alias("pair"),
        "n_docs",
        "is_best",
    )
    is_frequent, has_rare = _frequent_pair_filter(counts, frequent_pairs)
    columns = (
        column.to_numpy() for column in counts.where(is_frequent).toArrow().columns
    )
    frequent_lookup = broadcast_per_worker(
        staged.sparkSession, _PairCountTable, *columns
    )

    def sum_frequent_links(pairs: pa.Array, pair_links: pa.Array) -> pa.Array:
        return frequent_lookup.value.totals(pairs, pair_links)

    totals = apply_text_udf(
        sum_frequent_links,
        "n_best long, count_sum long",
        F.col("pairs"),
        F.col("pair_links"),
    )
    with_totals = with_struct_fields(staged, totals)
    if not has_rare:
        return with_totals.drop(row_id_col)

    links = F.col("links")
    rare_totals_col = temp_column_name()
    rare_links = _explode_rare_links(staged, row_id_col, frequent_lookup).join(
        counts.where(~is_frequent), "pair"
    )
    n_best = F.sum(links * F.col("is_best").cast("int"))
    count_sum = F.sum(links * F.col("n_docs"))
    rare_totals = rare_links.groupBy(row_id_col).agg(
        F.array(n_best, count_sum).alias(rare_totals_col)
    )
    combined_totals = {
        name: F.col(name) + F.zeroifnull(F.col(rare_totals_col)[i])
        for i, name in enumerate(["n_best", "count_sum"])
    }
    return (
        with_totals.join(rare_totals, row_id_col, "left")
        .withColumns(combined_totals)
        .drop(row_id_col, rare_totals_col)
    )


@dataclass(frozen=True)
class TokenGroups:
    """Group ``i`` holds the ids ``a[i]`` and ``b[i]``. ``firsts`` has each text's group offset."""

    a: RaggedArray
    b: RaggedArray
    firsts: np.ndarray


def coalesce_intervals(a: Tokens, b: Tokens) -> TokenGroups:
    """Sort tokens by start offset and begin a new group at each one that overlaps none before it."""
    starts = np.append(a.starts, b.starts)
    ends = np.append(a.ends, b.ends)
    is_b = np.arange(len(starts)) >= len(a.ends)
    order = np.lexsort((is_b, starts))
    prev_max_end = np.append(0, np.maximum.accumulate(ends[order]))[:-1]
    group_starts = np.flatnonzero(starts[order] >= prev_max_end)
    # Both A and B have a token at the start of every group, and A's sorts first.
    a_bounds = np.append(order[group_starts], len(a.ends))
    b_bounds = np.append(group_starts, len(order)) - a_bounds
    text_offsets = np.searchsorted(a_bounds, a.ids.bounds)
    return TokenGroups(
        RaggedArray(a.ids.values, a_bounds),
        RaggedArray(b.ids.values, b_bounds),
        text_offsets,
    )


def count_linked_pairs(groups: TokenGroups) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct pairs of linked ids and the link count of each pair.

    In a long run of one letter, the tokenizers may never share a boundary. Each group is therefore
    expanded to the cross product of its distinct ids, weighted by count, rather than of all tokens.
    """
    (a, a_counts), (b, b_counts) = _count_distinct_per_row(
        groups.a
    ), _count_distinct_per_row(groups.b)
    fanout = a.spread(b.sizes)
    b_indices = concat_ranges(a.spread(b.bounds[:-1]), fanout)
    text_prefixes = np.arange(len(groups.firsts)) << 2 * ID_BITS
    a_keys = a.merged(groups.firsts).spread(text_prefixes[:-1]) | a.values << ID_BITS
    links = a_keys.repeat(fanout) | b.values[b_indices]
    multiplicities = a_counts.repeat(fanout) * b_counts[b_indices]

    pairs, n_links = np.unique(links, return_counts=True)
    repeated = np.flatnonzero(multiplicities > 1)
    np.add.at(
        n_links, np.searchsorted(pairs, links[repeated]), multiplicities[repeated] - 1
    )
    return (
        RaggedArray(pairs & _PAIR_MASK, np.searchsorted(pairs, text_prefixes)),
        n_links,
    )


def _count_distinct_per_row(ids: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    keys = ids.spread(np.arange(len(ids)) << ID_BITS) | ids.values
    # The keys are nearly sorted already, so a stable sort is faster.
    keys.sort(kind="stable")
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    distinct = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    return (
        RaggedArray.of_sizes(distinct & _ID_MASK, np.bincount(distinct >> ID_BITS)),
        counts,
    )


class _Aligner:
    """Computes token alignments for batches of ``doc_id`` and ``text``."""

    def __init__(self, tokenizer: Tokenizer, model: bytes):
        self._pair = TokenizerPair(tokenizer, model)
        n_ids = max(self._pair.n_ids)
        if n_ids > 1 << ID_BITS:
            raise ValueError(f"ids must fit {ID_BITS} bits, but there are {n_ids}")
        self._numerals = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(n_ids)
                for delimiter in (",", "|", ";", "")
            ],
            pa.large_string(),
        )

    def __call__(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        a, b = self._pair.encode(docs["text"])
        groups = coalesce_intervals(a, b)
        pairs, n_links = count_linked_pairs(groups)
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_a": a.ids.sizes,
                "n_b": b.ids.sizes,
                "n_groups": np.diff(groups.firsts),
                "n_links": pairs.sums(n_links),
                "groups": self._written(groups),
                "pairs": RaggedArray(
                    pairs.values.astype(PACKED_DTYPE), pairs.bounds
                ).to_binary(),
                "pair_links": RaggedArray(
                    n_links.astype(PACKED_DTYPE), pairs.bounds
                ).to_binary(),
            }
        )

    def _written(self, groups: TokenGroups) -> pa.StringArray:
        """Serialize the groups by looking up each id together with its trailing delimiter."""
        a, b = groups.a, groups.b
        bounds = a.bounds + b.bounds
        interleaved_sizes = np.column_stack([a.sizes, b.sizes]).ravel()
        is_a = np.tile([True, False], len(a)).repeat(interleaved_sizes)
        lookup_indices = np.empty(len(is_a), np.int32)
        lookup_indices[is_a], lookup_indices[~is_a] = a.values, b.values
        lookup_indices *= 4
        lookup_indices[bounds[:-1] + a.sizes - 1] += 1
        lookup_indices[bounds[1:] - 1] += 2
        text_ends = np.unique(bounds[groups.firsts])[1:]
        lookup_indices[text_ends - 1] += 1
        serialized = RaggedArray.from_binary(self._numerals.take(lookup_indices))
        return serialized.merged(bounds[groups.firsts]).to_binary().view(pa.string())


class _PairCountTable:
    """Lookup table of pair counts. Missing pairs map to index -1, a sentinel entry of zeros."""

    def __init__(self, pairs: np.ndarray, n_docs: np.ndarray, is_best: np.ndarray):
        self._index = pd.Index(pairs)
        self._n_docs = np.append(n_docs, 0)
        self._is_best = np.append(is_best, False)

    def places(self, pairs: pa.Array) -> np.ndarray:
        return self._index.get_indexer(
            RaggedArray.from_binary(pairs, PACKED_DTYPE).values
        )

    def totals(self, pairs: pa.Array, pair_links: pa.Array) -> pa.StructArray:
        indices = self.places(pairs)
        links = RaggedArray.from_binary(pair_links, PACKED_DTYPE)
        return struct_array(
            n_best=links.sums(links.values * self._is_best[indices]),
            count_sum=links.sums(links.values * self._n_docs[indices]),
        )


def _frequent_pair_filter(counts: DataFrame, limit: int) -> tuple[Column, bool]:
    """Return a filter for at most ``limit`` most frequent pairs, and whether it excludes any."""
    bit_length = F.length(F.bin("n_docs"))
    for n_bits, n_pairs in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        limit -= n_pairs
        if limit < 0:
            return bit_length > n_bits, True
    return F.lit(True), False


def _explode_rare_links(
    df: DataFrame, row_id_col: str, frequent_lookup: Broadcast
) -> DataFrame:
    """Explode each row into its pairs missing from ``frequent_lookup``, with their ``links``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "pairs", _COUNT_BUFFER_BYTES):
            is_rare = frequent_lookup.value.places(chunk["pairs"]) < 0
            pairs = RaggedArray.from_binary(chunk["pairs"], PACKED_DTYPE).where(is_rare)
            links = RaggedArray.from_binary(chunk["pair_links"], PACKED_DTYPE).values[
                is_rare
            ]
            row_ids = pairs.spread(chunk[row_id_col].to_numpy())
            yield pa.record_batch(
                {row_id_col: row_ids, "pair": pairs.values, "links": links}
            )

    packed = df.select(row_id_col, "pairs", "pair_links")
    return packed.mapInArrow(
        explode_batches, f"{row_id_col} long, pair long, links long"
    )
