"""Tests for the corpus pipeline using injected bad records. The credential in this file is fake."""

import pytest

from barlake.llm.queries import BYTE_TOKENIZER
from barlake.llm.staging import stage_table
from barlake.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from corpus_pipeline import STAGES, run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows

PASSWORD = "madeUp4theTest9"


def northern_text(seed: int, n_words: int = 120) -> str:
    return random_text(seed, n_words, "iuklm")


def southern_text(seed: int, n_words: int = 120) -> str:
    return random_text(seed, n_words, "oürst")


BENCHMARK_TEXT = northern_text(-1000, 25)
CLEAN_DOCS = [(n, northern_text(n), "no") for n in range(20)]
CLEAN_DOCS += [(n, southern_text(n), "so") for n in range(20, 40)]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark(spark, [(0, BENCHMARK_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_drops_or_redacts_bad_documents_and_preserves_clean_ones(spark, data_dir):
    bad_docs = [
        (100, "12345 !!!"),
        (101, random_text(1, 100, "中文字符的一是")),
        (102, northern_text(3)),
        (103, f"{southern_text(25)} oü rs"),
        (104, f"{northern_text(104)} {BENCHMARK_TEXT}"),
        (105, BENCHMARK_TEXT),
        (106, f"{southern_text(106)} password={PASSWORD}"),
    ]
    documents(spark, CLEAN_DOCS + bad_docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    expected = [(doc_id, text) for doc_id, text, _ in CLEAN_DOCS]
    expected += [
        (104, f"{northern_text(104)}  … "),
        (106, f"{southern_text(106)} password=[REDACTED]"),
    ]

    encode = load_tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER)).encode
    assert rows(run(spark, data_dir), "doc_id", "ids", "round_trips") == [
        (doc_id, encode(text).ids, True) for doc_id, text in expected
    ]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows(spark, data_dir, name, stage):
    long_text = f"{northern_text(50, 200_000)} {BENCHMARK_TEXT} token={PASSWORD}"
    records = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (None, southern_text(51)),
        (50, long_text),
        *enumerate(EDGE_CASE_TEXTS, start=60),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, records), "score", "key", "n_hit", "secrets", "ids"
    )
    result_df = stage_table(stage(spark, docs_df, data_dir), name)

    output_ids = [doc_id for (doc_id,) in rows(result_df, "doc_id")]
    assert {None, 50, *range(40)} <= set(output_ids)
    assert output_ids.count(0) == (1 if name == "near_duplicates" else 2)
    if stage is STAGES[-1][1]:
        assert rows(result_df, "round_trips") == [(True,)] * len(records)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.where(
            "NOT n_chars <=> length(text) OR score <> 'mine'"
        ).isEmpty()


def test_empty_corpus_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).isEmpty()
