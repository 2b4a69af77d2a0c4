"""Tests for token counts, compared with a brute-force scan of the tokenizer's offsets."""

from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from barlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, sentence_token_counts
from barlake.llm.token_counts import with_field_tokens, with_section_tokens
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

COUNT_COLUMNS = ("n_tokens", "n_crossing", "n_outside", "section_tokens")
BYTE_TOKENIZER_PATH = resolve_tokenizer_path(BYTE_TOKENIZER)


def brute_force_token_counts(
    tokenizer, text: str, sections: list[tuple[int, int]], rule: str
) -> tuple:
    offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    counts, n_crossing = [0] * len(sections), 0
    for start, end in offsets:
        overlaps = [
            min(end, section_end) - max(start, section_start)
            for section_start, section_end in sections
        ]
        if overlapping := [i for i, overlap in enumerate(overlaps) if overlap > 0]:
            largest = overlaps.index(max(overlaps))
            section_index = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "largest": largest,
            }[rule]
            counts[section_index] += 1
            n_crossing += overlaps[section_index] < end - start
    return len(offsets), n_crossing, len(offsets) - sum(counts), counts


@pytest.mark.parametrize(
    ("name", "rule"),
    [(BYTE_TOKENIZER, "largest"), (BYTE_TOKENIZER, "first"), (WORD_TOKENIZER, "last")],
)
def test_assigns_boundary_crossing_tokens_by_rule(spark, name, rule):
    texts = [*EDGE_CASE_TEXTS, "the international situation", random_text(1, 200)]
    path = resolve_tokenizer_path(name)
    counts_df = with_section_tokens(make_corpus(spark, texts), path, "[aeiou]", rule)
    actual = rows(counts_df, "doc_id", "section_ends", *COUNT_COLUMNS)
    tokenizer = load_tokenizer(path)
    for text, (_, ends, *counts) in zip(texts, actual, strict=True):
        assert ends[-1:] == ([len(text)] if text else [])
        sections = list(zip([0, *ends], ends))
        assert tuple(counts) == brute_force_token_counts(
            tokenizer, text or "", sections, rule
        )
    assert actual[-1][3] > 10


@pytest.mark.parametrize("separator", ["", " ", "\n\n"])
def test_fields_are_tokenized_as_concatenated_text(spark, separator):
    fields = [
        ("inter", "national", "ly"),
        (None, "é👩", ""),
        (None, None, None),
        ("in", None, "to"),
    ]
    docs = documents(spark, [(doc_id, *values) for doc_id, values in enumerate(fields)])
    counts_df = with_field_tokens(
        docs, BYTE_TOKENIZER_PATH, ["text", "lang", "source"], separator
    )
    tokenizer = load_tokenizer(BYTE_TOKENIZER_PATH)
    for values, (_, *counts) in zip(
        fields, rows(counts_df, "doc_id", *COUNT_COLUMNS), strict=True
    ):
        parts = [value or "" for value in values]
        ends = [len(separator.join(parts[: n + 1])) for n in range(3)]
        sections = [(end - len(part), end) for part, end in zip(parts, ends)]
        assert tuple(counts) == brute_force_token_counts(
            tokenizer, separator.join(parts), sections, "largest"
        )


def test_handles_edge_case_inputs(spark):
    docs = documents(
        spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, "one two\n\n" * 300_000)]
    )
    counts_df = with_section_tokens(
        with_conflicting_columns(docs, "n_tokens", "start"), BYTE_TOKENIZER_PATH
    )
    actual_df = counts_df.select(
        "doc_id", "n_tokens", F.size("section_tokens"), "start"
    )
    assert rows(actual_df) == [
        (None, 2, 1, "mine"),
        (1, 2, 1, "mine"),
        (1, 2, 1, "mine"),
        (2, 1_199_999, 300_000, "mine"),
    ]
    assert with_section_tokens(make_corpus(spark, []), BYTE_TOKENIZER_PATH).isEmpty()
    assert rows(
        with_section_tokens(make_corpus(spark, [None]), BYTE_TOKENIZER_PATH),
        *COUNT_COLUMNS,
    ) == [(0, 0, 0, [])]
    with pytest.raises(ValueError, match="rule"):
        with_section_tokens(docs, BYTE_TOKENIZER_PATH, rule="random")


def test_job_token_counts_match_tokenizer(spark):
    texts = read_sample_table("documents").sort_by("doc_id")["text"].to_pylist()
    expected = load_tokenizer(BYTE_TOKENIZER_PATH).encode_batch(
        texts, add_special_tokens=False
    )
    counts_df = sentence_token_counts(spark, sample_data_dir("sf0.001"))
    actual = rows(counts_df, "doc_id", "n_tokens", "section_tokens")
    assert [(n, sum(section_counts)) for _, n, section_counts in actual] == [
        (len(e), len(e)) for e in expected
    ]


def test_job_splits_sentences_on_punctuation_and_line_breaks(spark, tmp_path):
    sentences = ["é👩 One.  ", "Two, 3.5 or?! ", "a line\n\n  ", "Done.\n", "no.end"]
    text = "".join(sentences)
    make_corpus(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    (actual,) = sentence_token_counts(spark, str(tmp_path)).collect()

    ends = list(accumulate(map(len, sentences)))
    sections = list(pairwise([0, *ends]))
    tokenizer = load_tokenizer(BYTE_TOKENIZER_PATH)
    n_tokens, n_crossing, _, counts = brute_force_token_counts(
        tokenizer, text, sections, "largest"
    )
    assert (actual.section_ends, actual.section_tokens) == (ends, counts)
    assert (actual.n_tokens, actual.n_crossing) == (n_tokens, n_crossing)
