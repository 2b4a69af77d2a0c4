"""Tests for Huffman code optimality and token file round trips."""

import zlib
from itertools import combinations_with_replacement
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from barlake.llm.huffman import HuffmanCode, code_lengths
from barlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, huffman_token_files
from barlake.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from barlake.llm.token_ids import IdEncoder
from barlake.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import rows, sample_data_dir

WORD_TOKENIZER_PATH = resolve_tokenizer_path(WORD_TOKENIZER)


def encode_with_eos(texts: list[str | None], eos_id: int = 2) -> list[list[int]]:
    encodings = load_tokenizer(WORD_TOKENIZER_PATH).encode_batch(
        [text or "" for text in texts]
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=8), st.integers(3, 6))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).astype(int)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    feasible = [
        candidate
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    ]

    assert lengths[0] == 0 and tuple(sorted(lengths[1:])) in feasible
    assert lengths[1:] @ counts == min(
        np.dot(candidate, sorted(counts)[::-1]) for candidate in feasible
    )


def test_code_words_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([2, 0, 1, 3, 3])).encode(
        np.array([2, 0, 3, 4]), 2
    )
    assert bits == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]
    with pytest.raises(ValueError, match="9 ids"):
        code_lengths(np.ones(9), 3)


@settings(deadline=None)
@given(st.lists(st.integers(0, 39), min_size=1, max_size=200), st.integers(1, 20))
def test_blocks_decode_independently(ids, block_tokens):
    lengths = code_lengths(2 ** np.arange(40), max_bits=16)
    code = HuffmanCode(lengths)
    bits, checkpoints = code.encode(np.array(ids), block_tokens)

    assert lengths.max() == 16
    for block_index, checkpoint in enumerate(checkpoints):
        block = ids[block_index * block_tokens :][:block_tokens]
        remaining_bytes = bits[checkpoint // 8 :]
        bit_offset = np.array([checkpoint % 8])
        assert (
            code.decode(remaining_bytes, bit_offset, block_tokens)[
                : len(block)
            ].tolist()
            == block
        )


def test_files_preserve_token_order_and_support_range_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barlake.llm.token_files._SEGMENT_TOKENS", 300)
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, seed) for seed in range(80))]
    path = str(tmp_path)
    shuffled_df = make_corpus(spark, texts).repartition(5)
    write_token_files(
        shuffled_df,
        path,
        WORD_TOKENIZER_PATH,
        end_id=70_000,
        max_code_bits=11,
        block_tokens=16,
    )
    expected = encode_with_eos(texts, 70_000)
    stream = sum(expected, [])
    starts = np.cumsum([0, *map(len, expected)]).tolist()

    actual = rows(read_token_files(spark, path), "doc_id", "start", "ids")
    assert actual == list(zip(range(len(texts)), starts, expected))
    for start, stop in (
        (0, 1),
        (17, 17),
        (250, 3001),
        (len(stream) - 3, len(stream) + 9),
    ):
        chunks = rows(read_token_range(spark, path, start, stop))
        assert sum((ids for _, ids in chunks), []) == stream[start:stop]
    segments = pq.read_table(
        sorted(map(str, (tmp_path / "segments").glob("*.parquet")))
    )
    assert sum(segments["doc_ids"].to_pylist(), []) == list(range(len(texts)))
    assert 8 * sum(map(len, segments["bits"].to_pylist())) < 10.5 * len(stream)
    with pytest.raises(AnalysisException):
        write_token_files(shuffled_df, path, WORD_TOKENIZER_PATH, end_id=2)


def test_handles_edge_case_inputs(spark, tmp_path):
    docs = documents(
        spark, [*[(3, "a b")] * 3, (None, "a"), (-1, "one two " * 600_000)]
    )
    write_token_files(
        with_conflicting_columns(docs, "ids", "row", "part", "start"),
        str(tmp_path),
        WORD_TOKENIZER_PATH,
        2,
    )
    assert rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens"
    ) == [
        (0, None, 2),
        (2, -1, 1_200_001),
        *[(start, 3, 3) for start in (1_200_003, 1_200_006, 1_200_009)],
    ]


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_job_round_trip_matches_tokenizer(spark):
    docs = read_sample_table("documents").sort_by("doc_id")
    ids = encode_with_eos(docs["text"].to_pylist())
    checksums = [zlib.crc32(np.array(row, "<u4")) for row in ids]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert rows(huffman_token_files(spark, sample_data_dir("sf0.001"))) == list(
        zip(docs["doc_id"].to_pylist(), starts, map(len, ids), checksums)
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_id_encoder_matches_tokenizer_on_words_with_trailing_symbols(name):
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    suffixes = [
        "",
        "s",
        "'s",
        " ",
        "\n\n",
        "\u0338",
        "1",
        "|",
        "<|endoftext|>",
        "|endoftext|>x",
    ]
    texts = [
        f"So{word}{symbol}{suffix}"
        for word in (" the", "\nÉté", " ΟΔΟΣ")
        for symbol in f" {punctuation}"
        for suffix in suffixes
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert IdEncoder(tokenizer).ids(pa.array(texts)).to_lists().to_pylist() == expected
