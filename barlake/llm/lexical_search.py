"""Exact top-k lexical search over a corpus.

The inverted index is partitioned by document. Each task converts its input texts into shards of a
few megabytes, each stored as one row with its own posting lists. Texts and postings are therefore
never shuffled, and very common terms cause no skew beyond that of the documents themselves. A
search broadcasts a block of queries to all shards and shuffles only each task's top hits.

BM25 scores use integer arithmetic, so scores and ties are reproducible across machines.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.interval_search import HIT_DTYPE, PostingLists
from barlake.llm.ragged import RaggedArray, slice_by_size
from barlake.llm.staging import stage_table
from barlake.llm.texts import buffer_batches, rebatch_by_bytes, sanitize_text
from barlake.llm.words import PUNCTUATION_AND_WHITESPACE, split_words
from barlake.operators.ranking import top_per_group
from barlake.storage import (
    escape_glob_path,
    new_shared_path,
    read_or_empty,
    write_table,
)

# Binary columns hold little-endian arrays: 64-bit ids and 32-bit integers otherwise. ``terms`` is
# the concatenated term bytes. ``documents`` and ``frequencies`` have one entry per posting.
_SHARD_SCHEMA = (
    "n_docs long, n_terms long, doc_ids binary, terms binary, doc_lengths binary,"
    " term_bytes binary, list_sizes binary, documents binary, frequencies binary"
)
_NUMBER, _ID = np.dtype("<i4"), np.dtype("<i8")
_HITS_SCHEMA = "query long, doc_id long, score long"

# Each shard is a multi-megabyte row, and by default Parquet buffers 100 rows before checking sizes.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}

# Impact scores use up to 36 bits and must leave room for the shard-local document index.
_MAX_SHARD_BYTES = 1 << 26

# Approximate number of terms per query batch, which bounds the size of intermediate arrays.
_TERMS_PER_SWEEP = 8_192


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters and integer scoring functions.

    Each term adds ``w * (10**9 * tf // (1000 * tf + k1_tenths * m))`` to a document's score.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has the
    IDF weight ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n`` terms has
    the length norm ``m = 100 - b_percent + b_percent * n * N // L``.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must be a percentage, got {self}"
            )

    def weights(self, doc_frequencies: np.ndarray, n_docs: int) -> np.ndarray:
        idf_ratios = (
            (2 * n_docs + 2) / (2 * df + 1) for df in doc_frequencies.tolist()
        )
        return np.array([math.floor(1000 * math.log(x)) for x in idf_ratios], np.int64)

    def length_norms(
        self, doc_lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        # Use Python integers because the product can overflow 64 bits on a large corpus.
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def saturated(self, term_frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            10**9
            * term_frequencies
            // (1000 * term_frequencies + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class _QueryBlock:
    """Tokenized queries: ids in ``numbers``, and distinct indices into ``terms`` in ``codes``."""

    numbers: np.ndarray
    terms: pa.BinaryArray
    codes: RaggedArray


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index written to ``path`` by :func:`build_search_index`."""

    spark: SparkSession
    path: str

    def search(
        self,
        items: DataFrame,
        k: int = 10,
        ranking: Bm25 = Bm25(),
        *,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return the top ``k`` documents per ``item_id`` and ``text``, with ``rank`` and ``score``.

        Each distinct query term counts once, regardless of query length. Only positive scores are
        returned, with ties broken by ascending ``doc_id``. Null or empty texts and empty inputs
        produce no rows. Duplicate rows are deduplicated, rows with the same id but different texts
        are ranked separately, and null is a valid id. Other columns are ignored.

        Queries stream through the driver in blocks of about ``block_bytes``. Each block rescans the
        index.
        """
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        distinct_items = items.select(
            "item_id", sanitize_text().alias("text")
        ).distinct()
        queries = stage_table(
            distinct_items.withColumn("query", F.monotonically_increasing_id()),
            "queries",
        )
        n_docs, n_terms = self._shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()

        hits_path = new_shared_path(self.spark, "search-hits")
        order_by = [F.desc("score"), "doc_id"]
        schema = top_per_group(
            self.spark.createDataFrame([], _HITS_SCHEMA), ["query"], order_by, k
        ).schema
        for block in _iter_query_blocks(queries, block_bytes) if n_docs else ():
            broadcast_block = self.spark.sparkContext.broadcast(block)
            weights = ranking.weights(self._document_counts(broadcast_block), n_docs)
            searcher = _QueryBlockSearcher(
                broadcast_block, weights, ranking, n_docs, n_terms, k
            )
            hits = self._shards.mapInArrow(searcher.over, _HITS_SCHEMA)
            write_table(
                top_per_group(hits, ["query"], order_by, k), hits_path, mode="append"
            )
            broadcast_block.destroy()
        ranked = read_or_empty(self.spark, hits_path, schema).join(
            queries.drop("text"), "query"
        )
        return ranked.select(
            "item_id", F.col("position").alias("rank"), "doc_id", "score"
        )

    @property
    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(
            escape_glob_path(self.path)
        )

    def _document_counts(self, block: Broadcast) -> np.ndarray:
        """Return the corpus-wide document frequency of each term in a query block."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(block.value.terms), np.int64)
            for shard in _rows(batches):
                list_ids, codes = _find_posting_lists(shard, block.value.terms)
                counts[codes] += _read_shard_array(shard, "list_sizes")[list_ids]
            yield pa.record_batch(
                {"code": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        vocabularies = self._shards.select("terms", "term_bytes", "list_sizes")
        partial_counts = vocabularies.mapInArrow(count_partition, "code long, n long")
        totals = partial_counts.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(block.value.terms), np.int64)
        counts[totals["code"].to_numpy()] = totals["n"].to_numpy()
        return counts


def build_search_index(
    docs: DataFrame, path: str, *, shard_bytes: int = 8 << 20
) -> SearchIndex:
    """Write an inverted index to a new directory, with about ``shard_bytes`` of text per shard.

    Terms are maximal runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z
    lowercased. Every term is indexed, and long texts are never split or truncated. Rows with no
    terms or a null ``doc_id`` are excluded. Every other row is a document, including duplicates.
    Other columns are not stored, and an empty input produces an index that returns no results.
    """
    if not 1 <= shard_bytes <= _MAX_SHARD_BYTES:
        raise ValueError(
            f"shard_bytes must be from 1 to {_MAX_SHARD_BYTES}, got {shard_bytes}"
        )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return buffer_batches(
            map(_build_shard, rebatch_by_bytes(batches, "text", shard_bytes))
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna()
    writer = texts.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
        **_LARGE_ROW_PARQUET_OPTIONS
    )
    writer.parquet(path, compression="zstd")
    return SearchIndex(docs.sparkSession, path)


@dataclass(frozen=True)
class _QueryBlockSearcher:
    """Searches the shards of one partition for a block of queries."""

    block: Broadcast
    weights: np.ndarray
    ranking: Bm25
    n_docs: int
    n_terms: int
    k: int

    def over(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = self.block.value
        query_indices = np.arange(len(block.codes))
        query_batches = [
            query_indices[rows]
            for rows in slice_by_size(block.codes.sizes + 1, _TERMS_PER_SWEEP)
        ]
        top_hits = [np.empty(0, HIT_DTYPE) for _ in query_batches]
        for shard in _rows(batches):
            postings, list_id_by_code = self._postings(shard)
            for i, query_batch in enumerate(query_batches):
                codes = block.codes.take(query_batch)
                list_ids = list_id_by_code[codes.values]
                queries = RaggedArray(list_ids, codes.bounds).where(list_ids >= 0)
                top_hits[i] = postings.top(queries, self.k, top_hits[i])
        for query_batch, hits in zip(query_batches, top_hits, strict=True):
            hits["query"] = block.numbers[query_batch][hits["query"]]
            yield pa.record_batch({name: hits[name] for name in HIT_DTYPE.names})

    def _postings(self, shard: pa.StructScalar) -> tuple[PostingLists, np.ndarray]:
        """Return the shard's posting lists for the query terms, and each term's list index or -1."""
        list_ids, codes = _find_posting_lists(shard, self.block.value.terms)
        sizes = _read_shard_array(shard, "list_sizes")
        longest_first = np.argsort(-sizes[list_ids])
        list_ids = list_ids[longest_first]
        codes = codes[longest_first]
        documents = RaggedArray.of_sizes(
            _read_shard_array(shard, "documents"), sizes
        ).take(list_ids)
        frequencies = (
            RaggedArray.of_sizes(_read_shard_array(shard, "frequencies"), sizes)
            .take(list_ids)
            .values
        )

        norms = self.ranking.length_norms(
            _read_shard_array(shard, "doc_lengths"), self.n_docs, self.n_terms
        )
        saturated_tf = self.ranking.saturated(
            frequencies.astype(np.int64), norms[documents.values]
        )
        impacts = documents.spread(self.weights[codes]) * saturated_tf
        list_id_by_code = np.full(len(self.weights), -1)
        list_id_by_code[codes] = np.arange(len(codes))
        return (
            PostingLists(_read_shard_array(shard, "doc_ids", _ID), documents, impacts),
            list_id_by_code,
        )


def _build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    docs = docs.sort_by("doc_id")
    words = split_words(docs["text"], PUNCTUATION_AND_WHITESPACE)
    doc_lengths = words.codes.sizes
    vocabulary = RaggedArray.from_binary(words.vocabulary)
    occurrences = words.codes.values.astype(np.int64) << 32
    occurrences |= words.codes.spread(np.arange(len(docs)))
    postings, frequencies = np.unique(occurrences, return_counts=True)
    int_columns = {
        "doc_lengths": doc_lengths,
        "term_bytes": vocabulary.sizes,
        "list_sizes": np.bincount(postings >> 32),
        "documents": postings & 0xFFFFFFFF,
        "frequencies": frequencies,
    }
    packed = {
        name: [values.astype(_NUMBER).tobytes()] for name, values in int_columns.items()
    }
    return pa.record_batch(
        {
            "n_docs": [np.count_nonzero(doc_lengths)],
            "n_terms": [len(occurrences)],
            "doc_ids": [docs["doc_id"].to_numpy().astype(_ID).tobytes()],
            "terms": [vocabulary.values.tobytes()],
            **packed,
        }
    )


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[_QueryBlock]:
    """Yield tokenized query blocks, fetching them to the driver one at a time."""
    n_bytes = queries.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    partitioned = queries.select("query", "text").repartition(
        math.ceil(n_bytes / block_bytes)
    )
    rows = (
        pa.record_batch({"query": [n], "text": [text]})
        for n, text in partitioned.toLocalIterator()
    )
    for batch in rebatch_by_bytes(rows, "text", block_bytes):
        words = split_words(batch["text"], PUNCTUATION_AND_WHITESPACE)
        codes = RaggedArray.of_rows([np.unique(row) for row in words.codes], np.int64)
        yield _QueryBlock(
            batch["query"].to_numpy(), words.vocabulary.cast(pa.binary()), codes
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _read_shard_array(
    shard: pa.StructScalar, column: str, dtype: np.dtype = _NUMBER
) -> np.ndarray:
    return np.frombuffer(shard[column].as_buffer(), dtype)


def _find_posting_lists(
    shard: pa.StructScalar, terms: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shard's posting lists for ``terms``, and their indices in ``terms``."""
    vocabulary = RaggedArray.of_sizes(
        _read_shard_array(shard, "terms", np.uint8),
        _read_shard_array(shard, "term_bytes"),
    )
    codes = pc.index_in(vocabulary.to_binary(), terms).fill_null(-1).to_numpy()
    list_ids = np.flatnonzero(codes >= 0)
    return list_ids, codes[list_ids]
