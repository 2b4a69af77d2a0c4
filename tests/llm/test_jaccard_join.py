"""Tests for the Jaccard join, checked against SQL and a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import jaccard_join
from barlake.llm.jaccard_join import drop_near_duplicates, similarity_classes
from barlake.llm.jaccard_tiles import SimilarityConfig, Tile
from barlake.llm.queries import jaccard_components
from barlake.llm.queries_sql import JACCARD_COMPONENTS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    blank_separated_words,
    make_corpus,
    documents,
    random_text,
    run_sql,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, rows, sample_data_dir


def brute_force_jaccard_join(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    """Compare all pairs and return ``(doc_id, n_shingles, component_id, n_links)`` for each text."""
    size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in map(blank_separated_words, texts)
    ]
    labels, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= threshold * len(a | b):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), labels, n_links))


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate small-vocabulary texts by editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    vocabulary = random_text(seed, 40).split()
    texts = [
        rng.choices(vocabulary, k=size)
        for size in (1, 2, 3, 6, 12, 25, 40, 60, 90, 150)
    ]
    while len(texts) < 350:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 3)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    ("similarity", "count_links", "cell_shingles"),
    [
        (SimilarityConfig(3, 0.9), False, 800),
        (SimilarityConfig(5, 0.8), True, 1500),
        (SimilarityConfig(1, 0.3, n_orders=4), True, 20_000),
    ],
)
def test_similarity_classes_match_brute_force(
    spark, monkeypatch, similarity, count_links, cell_shingles
):
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_LANE", 5)
    texts = make_near_duplicate_texts(cell_shingles)
    result_df = similarity_classes(
        make_corpus(spark, texts),
        similarity,
        count_links=count_links,
        cell_shingles=cell_shingles,
    )
    assert rows(result_df) == [
        row[: 3 + count_links] for row in brute_force_jaccard_join(texts, similarity)
    ]


def test_additional_orderings_prune_candidates_before_verification():
    random_sets = np.random.default_rng(0).integers(2, 2**62, (50, 100))
    random_sets[:, 0], random_sets[1, :96] = 1, [1, *random_sets[0, 1:96]]
    constant_columns = {"prefix": [[1]] * 50, "reach": [111] * 50, "n_copies": [1] * 50}
    members = pa.table(
        {"shingles": [row.tobytes() for row in random_sets], **constant_columns}
    )
    one_order_tile, three_order_tile = (
        Tile(members, SimilarityConfig(3, 0.9, n_orders)) for n_orders in (1, 3)
    )
    others = np.arange(1, 50)

    assert len(
        one_order_tile.candidates(0, others)
    ) == 49 and three_order_tile.candidates(0, others).tolist() == [1]
    assert (
        one_order_tile.partners(0, others).tolist()
        == three_order_tile.partners(0, others).tolist()
        == [1]
    )


@pytest.fixture
def seen(monkeypatch) -> dict[str, int]:
    """Record counts of cells, cross-cell comparisons, and sets shuffled as prefixes and then in full."""
    counts = {}
    original_candidates = jaccard_join._candidates

    def spy_candidates(members_df, cell_groups_df, similarity):
        candidates_df = original_candidates(members_df, cell_groups_df, similarity)
        counts.update(
            cells=members_df.select("cell").distinct().count(),
            buckets=jaccard_join._find_cross_group_buckets(
                members_df, similarity
            ).count(),
            meetings=cell_groups_df.count(),
            seated=cell_groups_df.selectExpr("explode(cells) AS cell")
            .join(members_df, "cell")
            .count(),
            sent_whole=candidates_df.count(),
        )
        return candidates_df

    monkeypatch.setattr(jaccard_join, "_candidates", spy_candidates)
    return counts


def test_templated_documents_shuffle_full_sets_only_for_candidates(spark, seen):
    rng = random.Random(0)
    template_parts = [random_text(seed, 12) for seed in range(4)]
    texts = [
        " ".join(f"{part} {rng.randrange(40)}" for part in template_parts)
        for _ in range(400)
    ]
    result_df = similarity_classes(make_corpus(spark, texts), cell_shingles=2000)

    assert rows(result_df) == [
        row[:3] for row in brute_force_jaccard_join(texts, SimilarityConfig())
    ]
    assert 0 < seen["sent_whole"] < seen["seated"] / 2


def test_large_near_duplicate_cluster_is_split_without_cross_cell_comparisons(
    spark, seen
):
    original = random_text(1, 100)
    docs_df = make_corpus(spark, [f"{original} {i}" for i in range(2000)])
    result_df = similarity_classes(docs_df, cell_shingles=20_000)

    assert rows(result_df.groupBy("component_id").count()) == [(0, 2000)]
    assert seen == {
        "cells": 20,
        "buckets": 0,
        "meetings": 0,
        "seated": 0,
        "sent_whole": 0,
    }


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 300_000)
    text_a = random_text(2, 50)
    text_b = random_text(3, 50)
    null_id_text = random_text(4, 50)
    records = [
        (9, long_text),
        (8, f"{long_text} end"),
        (7, f"{random_text(1, 100_000)} {random_text(5, 200_000)}"),
    ]
    records += [
        (None, text_a),
        (5, text_a.upper()),
        (5, text_b),
        (6, text_b),
        (6, text_b),
    ]
    records += [
        (None, null_id_text),
        (None, null_id_text),
        (1, None),
        (1, None),
        (2, " "),
        (3, " "),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, records), "key", "size", "first", "component_id", "digest"
    )

    assert rows(similarity_classes(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, None), (None, 5), (1, 1), (1, 1), (2, 2), (3, 3)],
        *[(5, 5), (5, 5), (6, 5), (6, 5), (7, 7), (8, 8), (9, 8)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "key") == [
        (n, "mine") for n in (None, 1, 2, 3, 5, 5, 7, 8)
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert similarity_classes(make_corpus(spark, []), count_links=True).isEmpty()


def test_job_matches_reference_sql(spark):
    expected = run_sql(JACCARD_COMPONENTS_SQL, documents=read_sample_table("documents"))
    assert len(expected["component_id"].unique()) < len(expected)
    assert_tables_equal(jaccard_components(spark, sample_data_dir("sf0.001")), expected)
