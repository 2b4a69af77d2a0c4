"""Test Bloom filter membership and its use as a prefilter for cue document frequencies."""

import pyarrow as pa
import pytest

from barlake.llm.bloom import BloomFilter
from barlake.llm.cues import compute_document_frequencies
from tests.llm.support import make_corpus, random_text
from tests.support import rows

MEMBERS = [
    "",
    "é",
    "日本語",
    "a" * 100_000,
    "twice",
    "twice",
    *(f"word{n}" for n in range(4_000)),
]
NON_MEMBERS = pa.array([f"other{n}" for n in range(20_000)])


def test_no_false_negatives_and_low_false_positive_rate(spark):
    bloom_filter = BloomFilter.of(make_corpus(spark, [*MEMBERS, None]), "text")
    assert bloom_filter.may_hold(pa.array(MEMBERS)).all()
    assert bloom_filter.may_hold(NON_MEMBERS).mean() < 0.02
    assert bloom_filter.may_hold(NON_MEMBERS[:0]).tolist() == []


@pytest.mark.parametrize("max_bytes", [8, 1_000])
def test_saturated_filter_respects_max_bytes_without_false_negatives(spark, max_bytes):
    bloom_filter = BloomFilter.of(make_corpus(spark, MEMBERS), "text", max_bytes)
    assert bloom_filter.words.nbytes == max_bytes
    assert bloom_filter.may_hold(pa.array(MEMBERS)).all()


def test_filter_from_empty_table_matches_nothing(spark):
    assert (
        not BloomFilter.of(make_corpus(spark, []), "text").may_hold(NON_MEMBERS).any()
    )


def test_prefilter_preserves_target_cue_counts_and_drops_most_others(spark):
    docs = make_corpus(spark, [random_text(n, 80) for n in range(60)])
    all_counts = compute_document_frequencies(docs, "n")
    target_counts = all_counts.where("cue < 'i'")
    broadcast_filter = spark.sparkContext.broadcast(
        BloomFilter.of(target_counts, "cue")
    )
    filtered_rows, all_rows, target_rows = (
        set(rows(counts))
        for counts in (
            compute_document_frequencies(docs, "n", broadcast_filter),
            all_counts,
            target_counts,
        )
    )
    assert set() < target_rows <= filtered_rows <= all_rows
    assert len(filtered_rows - target_rows) < len(all_rows - target_rows) / 20
