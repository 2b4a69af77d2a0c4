"""Tests for language identification: accuracy on held-out texts and rejection rules."""

import pytest
import zstandard

from barlake.llm.language import (
    fit_dictionaries,
    filter_identified_language,
    with_language,
)
from barlake.llm.queries import language_predictions, read_corpus_table
from tests.llm.support import (
    make_corpus,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, sample_data_dir

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeklm", "bb": "aerst", "cc": "äökst"}
PREDICTION_COLUMNS = ("doc_id", "lang_pred", "rejected")


def random_text_in_language(language: str, seed: int, n_words: int = 80) -> str:
    return random_text(seed, n_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def dictionaries(spark):
    labelled = [
        (seed, random_text_in_language(lang, seed), lang)
        for lang in ALPHABETS
        for seed in range(40)
    ]
    invalid = [(0, None, "dd"), (1, "12 34", "dd"), (2, "no label", None)]
    duplicates = [(None, random_text_in_language("bb", 0), "bb")] * 60
    docs_df = with_conflicting_columns(
        documents(spark, labelled + invalid + duplicates), "draw", "count", "position"
    )
    return fit_dictionaries(docs_df, dictionary_bytes=15_000)


def test_dictionaries_are_size_limited_and_deduplicated(dictionaries):
    assert list(dictionaries) == ["bb", "aa", "cc"]
    assert {len(content) for content in dictionaries.values()} == {15_000}
    assert dictionaries["bb"].count(random_text_in_language("bb", 0).encode()) <= 1


def test_prediction_and_margin_match_direct_compression(spark, dictionaries):
    def compressed_size(text: str, content: bytes) -> int:
        params = zstandard.ZstdCompressionParameters.from_level(
            5,
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            search_log=3,
            hash_log=17,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
        raw = text.encode()
        chunks = [raw[start : start + 4096] for start in range(0, len(raw), 4096)]
        return sum(len(compress(b" " + chunk + b" " + bytes(64))) for chunk in chunks)

    texts = [
        random_text_in_language(lang, 500, n_words)
        for lang in ALPHABETS
        for n_words in (2, 30, 3000)
    ]
    texts.append(
        f"{random_text_in_language('aa', 501)} {random_text_in_language('cc', 502)}"
    )
    result_df = with_language(
        make_corpus(spark, [f"{text.upper()}42!" for text in texts]), dictionaries
    )
    for text, (_, lang_pred, margin) in zip(
        texts, rows(result_df, "doc_id", "lang_pred", "score")
    ):
        sizes = {
            lang: compressed_size(text, content)
            for lang, content in dictionaries.items()
        }
        smallest, second_smallest, _ = sorted(sizes.values())
        assert (lang_pred, margin) == (
            min(sizes, key=sizes.get),
            pytest.approx(1 - smallest / second_smallest),
        )


def test_exceeding_max_languages_raises(spark):
    labelled_df = documents(
        spark, [(0, random_text_in_language(lang, 0), lang) for lang in ALPHABETS]
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_dictionaries(labelled_df, max_languages=2)


def test_shared_header_does_not_dominate_dictionaries(spark):
    header = random_text(1, 200, "vwxyz")
    labelled = [
        (n, f"{header} {random_text_in_language(lang, n, 900)}", lang)
        for lang in ALPHABETS
        for n in range(9)
    ]
    fitted_dicts = fit_dictionaries(documents(spark, labelled))
    result_df = with_language(
        make_corpus(spark, [random_text_in_language(lang, 100) for lang in ALPHABETS]),
        fitted_dicts,
    )
    assert rows(result_df, *PREDICTION_COLUMNS) == [
        (n, lang, False) for n, lang in enumerate(ALPHABETS)
    ]


def test_training_sample_is_deduplicated(spark):
    texts = [random_text_in_language("aa", seed) for seed in range(20)]
    labelled = [(n, text, "aa") for n, text in enumerate(texts + texts[:1] * 500)]
    content = fit_dictionaries(documents(spark, labelled), sample_docs=15)["aa"]
    assert sum(text.encode() in content for text in texts) == 15


def test_handles_empty_dictionary_from_excerpt_without_letters(spark):
    labelled = [
        (0, f"{'1' * 90_000}x", "dd"),
        (1, random_text_in_language("aa", 1, 400), "aa"),
    ]
    fitted_dicts = fit_dictionaries(documents(spark, labelled))
    assert fitted_dicts["dd"] == b""
    assert rows(
        with_language(make_corpus(spark, [labelled[1][1]]), fitted_dicts), "lang_pred"
    ) == [("aa",)]


def test_prediction_uses_full_text_and_ignores_case(spark, dictionaries):
    mostly_bb_text = f"{random_text_in_language('aa', 100, 100_000)} {random_text_in_language('bb', 101, 400_000)}"
    docs_df = make_corpus(
        spark,
        [
            random_text_in_language("aa", 100),
            random_text_in_language("cc", 100).upper() + "!!! 123",
            mostly_bb_text,
        ],
    )
    actual = rows(with_language(docs_df, dictionaries), *PREDICTION_COLUMNS)
    assert actual == [(0, "aa", False), (1, "cc", False), (2, "bb", False)]


def test_low_margin_documents_are_rejected_but_keep_prediction(spark, dictionaries):
    mixed_text = f"{random_text_in_language('aa', 100, 5000)} {random_text_in_language('bb', 101, 5000)}"
    docs_df = make_corpus(spark, [random_text(1, 200, "中文字符的一是"), mixed_text])
    unknown_row, mixed_row = (
        with_language(docs_df, dictionaries).orderBy("doc_id").collect()
    )
    assert (unknown_row.lang_pred, unknown_row.score, unknown_row.rejected) == (
        "bb",
        0.0,
        True,
    )
    assert mixed_row.lang_pred in ("aa", "bb") and mixed_row.rejected


def test_handles_edge_case_rows(spark, dictionaries):
    text = random_text_in_language("aa", 100)
    records = [(None, text, "bb"), (1, text), (1, text), (2, None), (3, ""), (4, "1 ?")]
    docs_df = with_conflicting_columns(
        documents(spark, records), "score", "rejected", "lang_pred"
    )
    predictions_df = with_language(docs_df, dictionaries)

    assert rows(predictions_df.where("score = 0"), *PREDICTION_COLUMNS) == [
        (n, "und", True) for n in (2, 3, 4)
    ]
    filtered_df = filter_identified_language(docs_df, dictionaries)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "lang", "score") == [
        (n, "aa", "mine") for n in (None, 1, 1)
    ]
    assert with_language(make_corpus(spark, []), dictionaries).isEmpty()


def test_fewer_than_two_languages_rejects_only_texts_without_letters(
    spark, dictionaries
):
    docs_df = make_corpus(spark, ["word", "1"])
    empty_dicts = fit_dictionaries(make_corpus(spark, []))
    assert rows(with_language(docs_df, empty_dicts), *PREDICTION_COLUMNS) == [
        (0, "und", False),
        (1, "und", True),
    ]
    single_language_df = with_language(docs_df, {"aa": dictionaries["aa"]})
    assert rows(single_language_df, *PREDICTION_COLUMNS, "score") == [
        (0, "aa", False, 1.0),
        (1, "und", True, 0.0),
    ]


def test_job_is_accurate_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    held_out_df = language_predictions(spark, data_dir).where("held_out")
    results = rows(
        held_out_df.join(read_corpus_table(spark, data_dir), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert len(results) > 150 and sum(
        lang == lang_pred for lang, lang_pred in results
    ) >= 0.98 * len(results)
