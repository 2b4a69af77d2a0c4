"""Test token alignment against a reference that encodes whole texts and enumerates every link."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlake.llm.alignment import align_tokens, pair_counts, with_link_counts
from barlake.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    tokenizer_alignment,
)
from barlake.llm.tokenizer_pair import TokenizerPair, load_tokenizer_pair
from barlake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import rows, sample_data_dir

TOKENIZER_PATHS = resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(
    PIECE_TOKENIZER
)
COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
NON_PRINTABLE_BYTES = [code for code in range(256) if code not in PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(code): code for code in PRINTABLE_BYTES} | {
    chr(256 + n): x for n, x in enumerate(NON_PRINTABLE_BYTES)
}

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "a",
    "The",
    "é",
    "ß",
    "1",
    ".",
    ",",
    "'s",
    "中",
    "\xa0",
    "😀",
]
SPECIAL_FRAGMENTS = [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "▁",
    "\x00",
    "�",
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


@cache
def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoding.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (list(accumulate(map(len, side))) for side in (a_bytes, b_bytes))
    shared_boundaries = set(a_ends) & set(b_ends)

    def split_at_boundaries(ids: list[int], ends: list[int]) -> list[list[int]]:
        groups = [[]]
        for token, end in zip(ids, ends):
            groups[-1].append(token)
            if end in shared_boundaries:
                groups.append([])
        return groups[:-1]

    return list(
        zip(
            split_at_boundaries(encoding.ids, a_ends),
            split_at_boundaries(b_ids, b_ends),
            strict=True,
        )
    )


def get_alignment_links(text: str | None) -> list[tuple[int, int]]:
    return [link for a, b in groups_of(text) for link in product(a, b)]


def reference_alignment(docs) -> list[tuple]:
    counts = Counter(p for _, text in docs for p in set(get_alignment_links(text)))
    max_counts = Counter()
    for (a, _), n in counts.items():
        max_counts[a] = max(max_counts[a], n)
    expected = []
    for doc_id, text in docs:
        groups, links = groups_of(text), get_alignment_links(text)
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        totals = len(groups), len(links), n_best, sum(map(counts.get, links))
        expected.append((doc_id, *token_counts, *totals, serialized_groups))
    return sorted(expected, key=lambda row: [(x is not None, x) for x in row])


def test_alignment_job_matches_reference(spark):
    table = read_sample_table("documents")
    docs = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (*numeric_fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *numeric_fields, groups in reference_alignment(docs)
    ]
    assert rows(tokenizer_alignment(spark, sample_data_dir("sf0.001"))) == expected


@pytest.mark.parametrize("frequent_pairs", [0, 50, 2_000_000])
def test_edge_case_rows_match_reference_for_any_broadcast_size(spark, frequent_pairs):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_FRAGMENTS,
        "a ▁ b",
        "x" + "a" * 999,
        random_text(1, 120_000),
        *["again"] * 20,
    ]
    docs = [*enumerate(texts), (None, "no id"), (3, "again"), (3, "again")]
    aligned = align_tokens(
        with_conflicting_columns(documents(spark, docs), "pairs", "groups"),
        *TOKENIZER_PATHS,
    )
    conflicting_df = with_conflicting_columns(aligned, "n_best", "pair", "links")
    link_counts = with_link_counts(conflicting_df, frequent_pairs=frequent_pairs)
    assert rows(link_counts, *COLUMNS) == reference_alignment(docs)
    assert set(rows(link_counts, "pair", "links")) == {("mine", "mine")}


def test_pair_counts_use_document_frequency_and_mark_all_ties_as_best(spark):
    texts = [random_text(n, 30) for n in range(40)]
    counts = Counter(pair for text in texts for pair in set(get_alignment_links(text)))
    max_counts = {
        a: n for (a, _), n in sorted(counts.items(), key=lambda entry: entry[1])
    }
    actual = rows(
        pair_counts(align_tokens(make_corpus(spark, texts), *TOKENIZER_PATHS))
    )
    assert actual == sorted(
        (a, b, n, n == max_counts[a]) for (a, b), n in counts.items()
    )


def test_large_token_group_is_not_exploded_into_pairs(spark):
    repetitive_texts = ["x" + "a" * 400_001, "na" * 200_000, "re" * 200_000]
    n_links, text = max(
        (sum(len(a) * len(b) for a, b in groups_of(candidate)), candidate)
        for candidate in repetitive_texts
    )
    assert n_links > 2**32
    link_counts = with_link_counts(
        align_tokens(make_corpus(spark, [text]), *TOKENIZER_PATHS)
    )
    assert rows(link_counts, "n_links", "n_best", "count_sum") == [(n_links,) * 3]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_counts_are_zero_without_tokens(spark, texts):
    link_counts = with_link_counts(
        align_tokens(make_corpus(spark, texts), *TOKENIZER_PATHS)
    )
    assert rows(link_counts, *COLUMNS) == [
        (n, 0, 0, 0, 0, 0, 0, "") for n in range(len(texts))
    ]


def test_per_word_encoding_matches_whole_text_encoding():
    pair = TokenizerPair(*load_tokenizer_pair(*TOKENIZER_PATHS), n_slots=64)
    fragments = (
        st.sampled_from(TEXT_FRAGMENTS)
        | st.sampled_from(TEXT_FRAGMENTS + SPECIAL_FRAGMENTS)
        | st.characters(codec="utf8")
    )

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    def check_matches_reference(texts):
        for side, tokens in enumerate(pair.encode(pa.array(texts))):
            expected = [
                [i for group in groups_of(text) for i in group[side]] for text in texts
            ]
            assert [ids.tolist() for ids in tokens.ids] == expected

    check_matches_reference()


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="cannot be aligned"):
        load_tokenizer_pair(resolve_tokenizer_path(WORD_TOKENIZER), TOKENIZER_PATHS[1])
