"""Test BPE encoding and decoding against the tokenizer library."""

import mmap
import re
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barlake.functions.literals import create_local_df
from barlake.llm.bpe import encode_texts, with_decoded_text
from barlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from barlake.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from barlake.schemas import INT, LONG, record
from barlake.session import get_shuffle_partitions, using_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows, sample_data_dir

BYTE_TOKENIZER_PATH = resolve_tokenizer_path(BYTE_TOKENIZER)
TOKENS_SCHEMA = record(doc_id=LONG, ids=ArrayType(INT))


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_ids_match_library_for_broadcast_and_shuffled_words(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr("barlake.llm.bpe._BLOCK_WORDS", 400)
    monkeypatch.setattr("barlake.llm.bpe._OUTPUT_WORDS", 100)
    unicode_sample = " ".join(f"{chr(code)}." for code in range(0, 0xD800, 7))
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_sample,
        *(random_text(seed, 60, "abc") for seed in range(40)),
    ]
    encoded = encode_texts(
        make_corpus(spark, texts), BYTE_TOKENIZER_PATH, broadcast_words=broadcast_words
    )
    expected = load_tokenizer(BYTE_TOKENIZER_PATH).encode_batch(
        [text or "" for text in texts]
    )

    assert rows(
        with_decoded_text(encoded, BYTE_TOKENIZER_PATH), "doc_id", "ids", "decoded"
    ) == [
        (doc_id, encoding.ids, text or "")
        for doc_id, (encoding, text) in enumerate(zip(expected, texts))
    ]


def test_decoding_arbitrary_ids_matches_library(spark):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(0, upper_bound, 40).tolist()
        for upper_bound in (256, 300, 50_257)
        for _ in range(60)
    ]
    id_lists += [[50_256], [64, 60_000, 65], [], None, [64, None]]
    tokens = with_conflicting_columns(
        create_local_df(spark, enumerate(id_lists), TOKENS_SCHEMA),
        "id",
        "row",
        "decoded",
    )
    decode = load_tokenizer(BYTE_TOKENIZER_PATH).decode

    assert rows(
        with_decoded_text(tokens, BYTE_TOKENIZER_PATH), "doc_id", "decoded", "id"
    ) == [
        (doc_id, decode([i for i in ids or [] if i is not None], False), "mine")
        for doc_id, ids in enumerate(id_lists)
    ]
    with pytest.raises(ValueError, match="byte-level"):
        with_decoded_text(tokens, resolve_tokenizer_path(WORD_TOKENIZER))


def test_handles_edge_case_rows(spark):
    long_text = " one two" * 400_000
    docs = documents(
        spark, [(None, "a"), (1, "a b"), (1, "a b"), (1, "c"), (2, long_text)]
    )
    docs = with_conflicting_columns(docs, "words", "ids", "block")
    encoded = encode_texts(docs, BYTE_TOKENIZER_PATH, keep=("doc_id", "block", "ids"))
    decoded = with_decoded_text(encoded, BYTE_TOKENIZER_PATH)
    assert rows(decoded.select("doc_id", "block", "n_tokens", F.length("decoded"))) == [
        (None, "mine", 1, 1),
        (1, "mine", 1, 1),
        *[(1, "mine", 2, 3)] * 2,
        (2, "mine", 800_000, len(long_text)),
    ]
    assert with_decoded_text(
        encode_texts(make_corpus(spark, []), BYTE_TOKENIZER_PATH), BYTE_TOKENIZER_PATH
    ).isEmpty()
    assert spark.catalog.listTables() == []


def test_decoding_buffers_only_a_few_megabytes(spark, monkeypatch):
    tokens = create_local_df(spark, [(0, [7])], TOKENS_SCHEMA)
    captured_udfs = []
    map_in_arrow = type(tokens).mapInArrow
    monkeypatch.setattr(
        type(tokens),
        "mapInArrow",
        lambda *args: captured_udfs.append(args[1]) or map_in_arrow(*args),
    )
    with_decoded_text(tokens, BYTE_TOKENIZER_PATH)

    # One row and its single synthetic vocabulary piece. The row decodes to 1 MB.
    columns = {
        "column_0": [0, None],
        "column_1": [[7] * 1024, []],
        "is_row": [True, False],
    }
    batch = pa.record_batch({**columns, "id": [None, 7], "piece": [None, b"x" * 1024]})
    input_batches = iter([batch] * 100)
    output_batches = captured_udfs[0](input_batches)
    assert next(filter(len, output_batches))["decoded"].to_pylist() == ["x" * 2**20]
    assert len(list(input_batches)) >= 90


@pytest.mark.parametrize("in_memory", [1_000, 1 << 20])
def test_large_output_spills_to_disk_until_input_is_consumed(
    spark, monkeypatch, in_memory
):
    monkeypatch.setattr("barlake.llm.texts._SPOOL_MEMORY_BYTES", in_memory)
    tokens = create_local_df(spark, [(0, [7])], TOKENS_SCHEMA)
    captured_udfs = []
    map_in_arrow = type(tokens).mapInArrow
    monkeypatch.setattr(
        type(tokens),
        "mapInArrow",
        lambda *args: captured_udfs.append(args[1]) or map_in_arrow(*args),
    )
    with_decoded_text(tokens, BYTE_TOKENIZER_PATH)

    def generate_batches():
        # Each batch has one row and its single synthetic vocabulary piece, and decodes to 1 MB.
        for doc_id in range(40):
            allocated_bytes.append(pa.total_allocated_bytes())
            columns = {
                "column_0": [doc_id, None],
                "column_1": [[7] * 1024, []],
                "id": [None, 7],
            }
            yield pa.record_batch(
                {**columns, "is_row": [True, False], "piece": [None, b"x" * 1024]}
            )

    allocated_bytes = []
    doc_ids = []
    consumed_counts = []
    for output_batch in filter(len, captured_udfs[0](generate_batches())):
        assert output_batch["decoded"].to_pylist() == ["x" * 2**20]
        doc_ids += output_batch["column_0"].to_pylist()
        consumed_counts.append(len(allocated_bytes))
    assert doc_ids == list(range(40)) and set(consumed_counts[1:]) == {40}
    assert max(allocated_bytes) - allocated_bytes[0] < 8 << 20


def test_reused_worker_releases_memory_freed_by_previous_task(spark, monkeypatch):
    tokens = create_local_df(spark, [(0, [7])], TOKENS_SCHEMA)
    captured_udfs = []
    map_in_arrow = type(tokens).mapInArrow
    monkeypatch.setattr(
        type(tokens),
        "mapInArrow",
        lambda *args: captured_udfs.append(args[1]) or map_in_arrow(*args),
    )
    with_decoded_text(tokens, BYTE_TOKENIZER_PATH)

    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    # Fragment the heap with live arrays among 128 MB of freed ones, so it cannot shrink by itself.
    live_arrays = [np.ones(4096) for _ in range(4096)][::64]
    pa.default_memory_pool().release_unused()
    rss_before = get_rss_bytes()
    assert not list(captured_udfs[0](iter([])))
    assert rss_before - get_rss_bytes() > 64 << 20 and all(
        array.all() for array in live_arrays
    )


def test_keep_ids_false_omits_ids_from_worker_output(spark):
    ids = load_tokenizer(BYTE_TOKENIZER_PATH).encode("one two").ids
    tokens = create_local_df(spark, [(0, ids), (1, None)], TOKENS_SCHEMA)
    decoded = with_decoded_text(tokens, BYTE_TOKENIZER_PATH, keep_ids=False)
    assert rows(decoded) == [(0, "one two"), (1, "")]
    assert re.search(
        r"MapInArrow .*, \[column_0#\w+, decoded#\w+\]", get_final_plan(decoded)
    )


def test_only_rare_words_are_shuffled(spark):
    docs = make_corpus(spark, [random_text(seed, 200, "abcd") for seed in range(20)])
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            with_decoded_text(
                encode_texts(docs, BYTE_TOKENIZER_PATH, broadcast_words=100),
                BYTE_TOKENIZER_PATH,
            )
        )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(shuffle_keys) == ["block", "word"]


def test_staging_file_count_is_bounded_with_many_input_files(spark, tmp_path):
    texts = [random_text(seed, 100) for seed in range(44)]
    path = str(tmp_path / "docs")
    make_corpus(spark, texts).repartition(11).write.parquet(path)
    encoded = encode_texts(
        spark.read.parquet(path), BYTE_TOKENIZER_PATH, broadcast_words=100
    )

    assert len(encoded.inputFiles()) <= 11 + get_shuffle_partitions(spark)
    expected = load_tokenizer(BYTE_TOKENIZER_PATH).encode_batch(texts)
    assert rows(encoded, "doc_id", "ids") == list(enumerate(e.ids for e in expected))


def test_round_trip_job_hashes_match_library_ids_and_source_texts(spark):
    docs = read_sample_table("documents").sort_by("doc_id").to_pylist()
    encodings = load_tokenizer(BYTE_TOKENIZER_PATH).encode_batch(
        [doc["text"] for doc in docs]
    )
    assert rows(bpe_round_trip(spark, sample_data_dir("sf0.001"))) == [
        (
            doc["doc_id"],
            len(encoding),
            sha256(np.array(encoding.ids, "<u4")).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )
        for doc, encoding in zip(docs, encodings)
    ]
