"""Tests for BM25 search, checked against SQL and brute-force scoring of every document."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm.interval_search import HIT_DTYPE, PostingLists, RangeMaxTable
from barlake.llm.lexical_search import Bm25, SearchIndex, build_search_index
from barlake.llm.queries import ranked_search
from barlake.llm.queries_sql import RANKED_SEARCH_SQL
from barlake.llm.ragged import RaggedArray
from barlake.llm.texts import rebatch_by_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    benchmark,
    make_corpus,
    documents,
    random_text,
    run_sql,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, rows, sample_data_dir


def brute_force_bm25(docs, items, k=10, k1=8, b=90) -> list[tuple]:
    doc_term_freqs = [
        (i, Counter(alphanumeric_words(text))) for i, text in docs if i is not None
    ]
    doc_term_freqs = [(i, term_freqs) for i, term_freqs in doc_term_freqs if term_freqs]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def score(terms: set[str], term_freqs: Counter) -> int:
        length_norm = 100 - b + b * term_freqs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in terms & term_freqs.keys()
        )

    hits = []
    for item_id, text in set(items):
        terms = set(alphanumeric_words(text))
        top_k = sorted(
            (-score(terms, term_freqs), doc_id) for doc_id, term_freqs in doc_term_freqs
        )[:k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        ]
    return sorted(hits, key=lambda row: [(x is not None, x) for x in row])


def test_job_matches_reference_sql(spark):
    tables = {
        name: read_sample_table(name, "sf0.01") for name in ("documents", "benchmark")
    }
    result_df = ranked_search(spark, sample_data_dir("sf0.01"))
    assert_tables_equal(result_df, run_sql(RANKED_SEARCH_SQL, **tables))


def test_handles_edge_case_rows_with_small_shards_and_blocks(spark, tmp_path):
    texts = [random_text(n, 5 + n % 60, "abc") for n in range(300)] + [
        "ab ab cab"
    ] * 150
    texts += [*EDGE_CASE_TEXTS, f"{random_text(1, 300_000)} needle"]
    docs = [*enumerate(texts, start=-5), (None, "ab needle"), (7, "x"), (7, "x")]
    random.Random(0).shuffle(docs)
    query_texts = [random_text(n, 1 + n, "abc") for n in range(12)] + [
        "CAB ab",
        "Needle!",
        "unheard",
    ]
    items = [
        *enumerate([*query_texts, *EDGE_CASE_TEXTS, random_text(1, 12_000)]),
        (None, "x"),
        (0, "x"),
        (0, "x"),
    ]

    docs_df = with_conflicting_columns(documents(spark, docs), "score", "terms")
    build_search_index(docs_df, str(tmp_path / "[1]"), shard_bytes=5_000)
    queries_df = with_conflicting_columns(
        benchmark(spark, items), "query", "doc_id", "rank"
    )
    result_df = SearchIndex(spark, str(tmp_path / "[1]")).search(
        queries_df, block_bytes=30_000
    )
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(result_df) == brute_force_bm25(docs, items)


def test_custom_bm25_parameters_and_zero_idf_term(spark, tmp_path):
    docs = [(n, f"the {random_text(n, n % 9, 'ab')}") for n in range(1500)]
    items = [(0, "the"), (1, "the ab ba aab")]
    index = build_search_index(documents(spark, docs), str(tmp_path / "index"))
    actual = rows(
        index.search(benchmark(spark, items), 700, Bm25(k1_tenths=12, b_percent=75))
    )
    assert actual == brute_force_bm25(docs, items, 700, 12, 75)
    assert {item_id for item_id, *_ in actual} == {1}


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(0, "a")]), ([None], [(0, "a")]), (["a"], [])]
)
def test_empty_index_or_queries_return_no_rows(spark, tmp_path, texts, items):
    index = build_search_index(make_corpus(spark, texts), str(tmp_path / "index"))
    assert rows(index.search(benchmark(spark, items))) == []


def test_invalid_arguments_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="percentage"):
        Bm25(b_percent=101)
    with pytest.raises(ValueError, match="shard_bytes"):
        build_search_index(make_corpus(spark, []), str(tmp_path), shard_bytes=0)
    with pytest.raises(ValueError, match="positive"):
        SearchIndex(spark, str(tmp_path)).search(benchmark(spark, []), k=0)


def test_length_norms_do_not_overflow_int64():
    norms = Bm25().length_norms(np.array([2**30], np.int32), 10**11, 5 * 10**13)
    assert norms.tolist() == [10 + 90 * 2**30 // 500]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 5), min_size=1, max_size=20), min_size=1, max_size=4
    )
)
def test_range_max_table_finds_argmax_of_every_range(lists):
    ragged = RaggedArray.of_rows(
        [np.array(row) for row in sorted(lists, key=len, reverse=True)], int
    )
    spans = zip(ragged.bounds, ragged.bounds[1:])
    ranges = [
        (i, j) for lo, hi in spans for i in range(lo, hi) for j in range(i + 1, hi + 1)
    ]
    for (start, end), max_index in zip(
        ranges, RangeMaxTable(ragged).argmax(*np.array(ranges).T)
    ):
        assert (
            start <= max_index < end
            and ragged.values[max_index] == ragged.values[start:end].max()
        )


@pytest.mark.parametrize("n_impacts", [1, 10**6])
def test_score_bounds_prune_most_documents_even_with_ties(monkeypatch, n_impacts):
    n_docs = 100_000
    scored_counts = []
    original_scored = PostingLists._scored
    impacts = np.random.default_rng(0).integers(n_impacts, size=n_docs) + 1
    monkeypatch.setattr(
        PostingLists,
        "_scored",
        lambda *args: scored_counts.append(len(args[2])) or original_scored(*args),
    )
    postings = PostingLists(
        np.arange(n_docs), RaggedArray.of_sizes(np.arange(n_docs), [n_docs]), impacts
    )
    hits = postings.top(
        RaggedArray.of_sizes(np.array([0]), [1]), 10, np.empty(0, HIT_DTYPE)
    )

    assert hits["doc_id"].tolist() == np.argsort(-impacts, kind="stable")[:10].tolist()
    assert sum(scored_counts) < n_docs / 100


@given(
    st.lists(st.lists(st.text("a", max_size=9), max_size=6), max_size=6),
    st.integers(1, 20),
)
def test_rebatch_by_bytes_preserves_rows_and_splits_at_limit(batches, limit):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    output_batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(input_batches, "text", limit)
    ]
    assert sum(output_batches, []) == sum(batches, [])
    assert all(
        sum(len(text) + 1 for text in batch[:-1]) < limit for batch in output_batches
    )
    assert all(
        sum(len(text) + 1 for text in batch) >= limit for batch in output_batches[:-1]
    )
