"""Tests for the helpers shared by the corpus operators."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from barlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from barlake.llm.ragged import RaggedArray, slice_by_size
from barlake.llm.staging import scratch
from barlake.llm.texts import (
    buffer_batches,
    apply_text_udf,
    replace_spans,
    sanitize_text,
)
from barlake.llm.token_ids import WordCache, WordEncoder
from barlake.llm.tokenizing import (
    CachingEncoder,
    pretokenize,
    load_tokenizer,
    resolve_tokenizer_path,
)
from barlake.llm.words import WHITESPACE, PUNCTUATION_AND_WHITESPACE, split_words
from tests.llm.support import EDGE_CASE_TEXTS, alphanumeric_words, blank_separated_words
from tests.support import rows

FRAGMENTS = [*"aZs1é中👩'.,!<|- \n\t\r  ́\u0085Σ", "  ", "<|endoftext|>", "'ll"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
)


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    for separators, reference_split in (
        (WHITESPACE, blank_separated_words),
        (PUNCTUATION_AND_WHITESPACE, alphanumeric_words),
    ):
        words = split_words(pa.array(["cut off", *texts])[1:], separators)
        for row, text in enumerate(texts):
            assert words.vocabulary.take(
                words.codes[row]
            ).to_pylist() == reference_split(text)
            assert [
                reference_split(text[start:end])[0] for start, end in words.spans(row)
            ] == reference_split(text)


def test_shingles_are_order_sensitive_and_do_not_cross_text_boundaries():
    texts = ["a b c d", "b c d", "a b", "", "b a", "A  B"]
    first, second, short, empty, swapped, variant = split_words(
        pa.array(texts), WHITESPACE
    ).shingles(3)
    assert list(map(len, (first, second, short, empty))) == [2, 1, 1, 0]
    assert first[1] == second[0] and short[0] == variant[0]
    assert len({*first, *short, *swapped}) == 4


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("barlake.llm.tokenizing._CACHED_WORDS", 40)
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer)

    @settings(max_examples=500, deadline=None)
    @given(TEXTS | st.just(EDGE_CASE_TEXTS[1:]))
    def assert_matches_tokenizer(texts):
        expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
        batch = pa.array(texts, pa.string())
        text_offsets = np.cumsum([0, *map(len, texts)])
        assert [ids.tolist() for ids in encoder.ids(batch)] == [e.ids for e in expected]
        for spans, text_offset, encoding in zip(
            encoder.spans(batch), text_offsets, expected
        ):
            assert list(map(tuple, spans - text_offset)) == encoding.offsets
        assert len(encoder._known) <= 40

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_word_encoder_with_small_cache_matches_tokenizer(name):
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    encoder = WordEncoder(tokenizer)
    cache = WordCache(encoder, encoder.n_ids, n_slots=16)
    letters = [chr(code) for code in range(0x2100) if chr(code).isalpha()]
    per_letter_texts = [f" {c}. a{c}b,\n{c}{c}!" for c in letters]
    boundary_length_texts = [
        " " + char * n + suffix for char in "aß" for n in range(30) for suffix in "q\0"
    ]

    @settings(max_examples=500, deadline=None)
    @given(TEXTS | st.just(EDGE_CASE_TEXTS[1:]))
    @example(per_letter_texts)
    @example(boundary_length_texts)
    def assert_matches_tokenizer(texts):
        words, text_offsets = pretokenize(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        for _ in range(2):
            assert [
                ids.tolist() for ids in cache.ids(words).merged(text_offsets)
            ] == expected

    assert_matches_tokenizer()


def test_load_tokenizer_disables_truncation_and_rejects_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    path = str(tmp_path / "t.json")
    tokenizer.enable_truncation(2)
    tokenizer.save(path)
    assert len(load_tokenizer(path).encode("one two three")) == 3

    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(path)


def test_ragged_array_round_trips_through_arrow():
    ragged = RaggedArray.of_rows(
        [np.array(row, np.int32) for row in ([1, 2], [], [3])], np.int32
    )
    assert RaggedArray.from_binary(
        ragged.to_binary()[1:], np.int32
    ).to_lists().to_pylist() == [[], [3]]
    assert ragged.take(np.array([2, 1, 0])).to_lists().to_pylist() == [[3], [], [1, 2]]
    assert slice_by_size(np.array([1, 9, 1, 1]), 4) == [slice(0, 2), slice(2, 4)]


def test_replace_spans_merges_overlapping_spans():
    assert replace_spans("abcdefg", [(3, 4), (0, 2), (1, 3), (6, 7)], "#") == "##ef#"


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    identity_col = apply_text_udf(
        lambda texts: pa.array(texts.to_pylist()), "string", sanitize_text()
    )
    assert rows(invalid_df.select(identity_col)) == [("a�b",)]


def test_scratch_tables_are_removed_on_failure(spark):
    with pytest.raises(OSError), scratch(spark, "test") as stage:
        staged_file = Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)
        assert staged_file.exists()
        raise OSError("the job failed")
    assert not staged_file.parents[1].exists()


def test_buffer_batches_yields_all_batches_with_bounded_read_ahead():
    batches = [pa.record_batch({"n": np.full(10, i)}) for i in range(7)]
    source = iter(batches)
    assert next(buffer_batches(source, limit=200)) == batches[0]
    assert list(source) == batches[3:]
    assert list(buffer_batches(batches, limit=200)) == batches
    assert list(buffer_batches([])) == []
