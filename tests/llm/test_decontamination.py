"""Tests for benchmark overlap detection, checked against SQL and a brute-force n-gram search."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm.decontamination import (
    OverlapLimits,
    decontaminate,
    with_benchmark_overlap,
)
from barlake.llm.queries import benchmark_overlap
from barlake.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from barlake.llm.suffix_automaton import FlatAutomaton, SuffixAutomaton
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
from tests.support import assert_tables_equal, get_final_plan, rows, sample_data_dir

SEQUENCES = st.text("abc", max_size=12)


def brute_force_contamination(
    text: str | None, items: list[str | None], limits: OverlapLimits
) -> tuple:
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(alphanumeric_words, items)):
        size = min(limits.min_words, math.ceil(limits.min_coverage * len(item_words)))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words) if item_words else 0):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@given(
    st.lists(SEQUENCES, max_size=4), st.text("abcd", max_size=60), st.integers(1, 12)
)
@settings(deadline=None)
def test_automaton_finds_longest_match_at_each_position(sequences, stream, limit):
    def encode(text: str) -> list[int]:
        return ["abc".find(letter) for letter in text]

    automaton = FlatAutomaton(SuffixAutomaton(map(encode, sequences)), n_tokens=3)
    _, lengths = automaton.longest_matches(np.array(encode(stream), np.int32), limit)
    expected = {
        end: min(end - start, limit)
        for end in range(1, len(stream) + 1)
        for start in reversed(range(end))
        if any(stream[start:end] in sequence for sequence in sequences)
    }
    assert {
        end: length for end, length in enumerate(lengths, start=1) if length
    } == expected


@pytest.mark.parametrize(
    "limits",
    [
        OverlapLimits(5),
        OverlapLimits(6, 0.75),
        OverlapLimits(5, automaton_bytes=300),
        OverlapLimits(5, automaton_bytes=200, scan_bytes=400),
    ],
)
def test_overlap_matches_brute_force(spark, limits):
    rng = random.Random(0)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(["a", "B,", "b", "é", "1"], k=rng.randint(min_words, max_words))
        )

    items = [make_text(3, 14) for _ in range(25)] + EDGE_CASE_TEXTS
    texts = [make_text(0, 30) for _ in range(300)] + EDGE_CASE_TEXTS
    result_df = with_benchmark_overlap(
        make_corpus(spark, texts), benchmark(spark, enumerate(items)), limits
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (doc_id, *brute_force_contamination(text, items, limits))
        for doc_id, text in enumerate(texts)
    ]


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    item = random_text(1, 30)
    prefix = "é👩 " + random_text(2, 400_000)
    suffix = random_text(3, 20)
    words = item.split()
    nine_word_overlap = f"{suffix} {' '.join(words[:9])}"
    interrupted_overlap = (
        f"{suffix} {' '.join(words[:5])} short item {' '.join(words[5:10])}"
    )
    texts = [
        f"{prefix}({item.upper()}){suffix}",
        f"{item} {suffix}",
        nine_word_overlap,
        interrupted_overlap,
    ]
    benchmark_df = benchmark(spark, [(0, item), (1, "Short item!")])
    cleaned_df = decontaminate(make_corpus(spark, [*texts, None, ""]), benchmark_df)

    assert rows(cleaned_df, "doc_id", "text") == [
        (0, f"{prefix}( … ){suffix}"),
        (2, nine_word_overlap),
        (3, interrupted_overlap.replace("short item", " … ")),
        (4, None),
        (5, ""),
    ]
    assert with_benchmark_overlap(cleaned_df, benchmark_df).where("n_hit > 0").isEmpty()
    plan = get_final_plan(cleaned_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_corpus_is_scanned_once_with_multiple_automata(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [random_text(seed, 40) for seed in range(20)]
    docs_df = make_corpus(spark, [" ".join(items), random_text(99, 50)])
    limits = OverlapLimits(automaton_bytes=1000)
    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    result_df = with_benchmark_overlap(
        instrumented_df, benchmark(spark, enumerate(items)), limits
    )
    assert rows(result_df.selectExpr("n_hit", "size(item_ids)")) == [(0, 0), (800, 20)]
    assert rows_read.value == 2


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, [(None, "a b c"), (1, "c"), (1, "c")])
    docs_df = with_conflicting_columns(docs_df, "n_hit", "spans", "item_id", "cut_text")
    benchmark_df = benchmark(
        spark, [(10, "a"), (10, "a"), (9, "a b"), (None, "c"), (2, None), (3, "?")]
    )
    assert rows(
        with_benchmark_overlap(docs_df, benchmark_df),
        "doc_id",
        "n_hit",
        "item_ids",
        "cut_text",
    ) == [
        (None, 3, ["10", "9"], "mine"),
        (1, 1, [], "mine"),
        (1, 1, [], "mine"),
    ]
    assert rows(decontaminate(docs_df, benchmark(spark, []))) == rows(docs_df)
    assert decontaminate(make_corpus(spark, []), benchmark_df).isEmpty()


def test_job_matches_reference_sql(spark):
    tables = {name: read_sample_table(name) for name in ("documents", "benchmark")}
    expected = run_sql(BENCHMARK_OVERLAP_SQL, **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(benchmark_overlap(spark, sample_data_dir("sf0.001")), expected)
