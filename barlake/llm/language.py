"""Compression-based language identification.

A text compresses best with a dictionary built from its own language. Each language gets a zstandard
raw-content dictionary, and the one with the smallest output is predicted. The prediction is
rejected if its margin over the runner-up is too small.
"""

from collections.abc import Mapping
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.literals import array_literal
from barlake.llm.texts import (
    apply_text_udf,
    broadcast_per_worker,
    temp_column_name,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from barlake.llm.words import WHITESPACE
from barlake.operators.ranking import top_per_group

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_LETTER_PATTERN = r"\p{L}"
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_IGNORED_BYTES = (digits + punctuation).encode()

# Compress in chunks, or a long text would match against itself instead of the dictionary.
_CHUNK_BYTES = 4096

# Zstandard stores short inputs raw unless the saving is large enough, so add compressible padding.
_TAIL_PADDING = bytes(64)
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 3,
    "hash_log": 17,
}


def fit_dictionaries(
    docs: DataFrame,
    *,
    dictionary_bytes: int = 110_000,
    sample_docs: int = 500,
    excerpt_chars: int = 1024,
    max_languages: int = 300,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` value, most frequent language first.

    Each dictionary uses up to ``sample_docs`` distinct texts, sampled by hash so that duplicates
    are not oversampled. Each text contributes ``excerpt_chars`` characters from a hash-based
    offset, so that a common header cannot dominate the dictionary.

    Rows without a language or without letters are ignored, so the result may be empty. Every worker
    holds all dictionaries, so more than ``max_languages`` languages raise a ``ValueError``.
    """
    labelled = docs.select("lang", sanitize_text().alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    counts = labelled.groupBy("lang").agg(
        F.count("*").alias("n"), F.approx_count_distinct(sample_key)
    )
    languages = counts.orderBy(F.desc("n"), "lang").take(max_languages + 1)
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    # Pre-filter so that only rows with a chance of being sampled are shuffled by language.
    excerpts = {language: {} for language, *_ in languages}
    fractions = array_literal(
        [(3 * sample_docs + 50) / n for *_, n in languages], "double"
    )
    fraction = F.map_from_arrays(array_literal(excerpts, "string"), fractions)[
        F.col("lang")
    ]
    excerpt = _sample_excerpt(F.col("text"), excerpt_chars).alias("excerpt")
    candidates = (
        labelled.where(sample_key < fraction)
        .select("lang", sample_key.alias("draw"), excerpt)
        .distinct()
    )
    sampled = (
        top_per_group(candidates, ["lang"], ["draw"], sample_docs)
        .toArrow()
        .sort_by("draw")
    )
    for language, excerpt in zip(
        sampled["lang"].to_pylist(), _normalise_texts(sampled["excerpt"])
    ):
        excerpts[language][excerpt] = None
    return {
        language: b" ".join(texts)[:dictionary_bytes]
        for language, texts in excerpts.items()
    }


def with_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, computed from the full ``text`` alone.

    ``score`` is the margin: the relative reduction in compressed size over the runner-up. A text is
    ``rejected`` if its score is below ``min_margin``, but ``lang_pred`` still holds the best
    language. Ties go to the earlier entry in ``dictionaries``.

    Texts that are null or have no letters get ``und`` with score 0 and are rejected. With fewer
    than two dictionaries no other text is rejected: one gives score 1, and none gives ``und`` with
    score 0. Rows are scored independently, including duplicates, and empty input produces empty
    output.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, dictionaries, min_margin)
    )


def filter_identified_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop the rows that ``with_language`` rejects, and set ``lang`` to its prediction."""
    pred_col = temp_column_name()
    scored = docs.withColumn(
        pred_col, _predict_language(docs.sparkSession, dictionaries, min_margin)
    )
    return (
        scored.where(~F.col(pred_col).rejected)
        .withColumn("lang", F.col(pred_col).lang_pred)
        .drop(pred_col)
    )


def _sample_excerpt(text: Column, n_chars: int) -> Column:
    """Extract ``n_chars`` characters at a hash-based offset, or the whole text if it is shorter."""
    n_offsets = F.greatest(F.length(text) - n_chars, F.lit(0)) + 1
    return F.substring(text, F.pmod(F.hash(text), n_offsets) + 1, n_chars)


def _predict_language(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    languages = pa.array([*dictionaries, UNDETERMINED], pa.string())
    compressors = broadcast_per_worker(
        spark, _build_compressors, list(dictionaries.values())
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.full(len(texts), len(languages) - 1)
        margins = np.zeros(len(texts))
        if not compressors.value:
            rejected = ~has_letter
        else:
            for row, text in zip(
                np.flatnonzero(has_letter), _normalise_texts(texts.filter(has_letter))
            ):
                lang_indices[row], margins[row] = _select_best_compressor(
                    text, compressors.value
                )
            rejected = ~has_letter | (margins < min_margin)
        return struct_array(
            lang_pred=languages.take(lang_indices), score=margins, rejected=rejected
        )

    return apply_text_udf(
        predict_batch,
        "lang_pred string, score double, rejected boolean",
        sanitize_text(),
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase UTF-8 without ASCII digits and punctuation, which carry little signal."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES) for text in lowered]


def _build_compressors(dictionaries: list[bytes]) -> list[zstandard.ZstdCompressor]:
    params = zstandard.ZstdCompressionParameters.from_level(5, **_ZSTD_PARAMS)
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(zstandard.ZstdCompressor(dict_data=dictionary))
    return compressors


def _select_best_compressor(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> tuple[int, float]:
    """Return the index of the compressor with the smallest output, and its margin."""
    starts = range(0, len(text), _CHUNK_BYTES)
    chunks = [
        b" %b %b" % (text[start : start + _CHUNK_BYTES], _TAIL_PADDING)
        for start in starts
    ]
    sizes = [
        sum(map(len, map(compressor.compress, chunks))) for compressor in compressors
    ]
    best, runner_up, *_ = [*sorted(sizes), np.inf]
    return sizes.index(best), 1 - best / runner_up
