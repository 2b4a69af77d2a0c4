"""Corpus pipeline: language identification, deduplication, decontamination, redaction, encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. Every stage accepts an empty table, and texts of any
length are processed without truncation. Extra columns may have any name: they are passed through
unchanged, except by the last stage, which ignores them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.bpe import encode_texts, with_decoded_text
from barlake.llm.decontamination import decontaminate
from barlake.llm.jaccard_join import drop_near_duplicates
from barlake.llm.language import fit_dictionaries, filter_identified_language
from barlake.llm.queries import BYTE_TOKENIZER, read_corpus_table
from barlake.llm.secrets import redact_secrets
from barlake.llm.staging import stage_table
from barlake.llm.texts import temp_column_name, sanitize_text
from barlake.llm.tokenizing import resolve_tokenizer_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang``, dropping texts that are null, have no letters or match no language clearly.

    The dictionaries are fitted on the labeled rows. Duplicate rows are kept or dropped together.
    """
    return filter_identified_language(docs, fit_dictionaries(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of texts that share 80% of their five-word shingles.

    Duplicate rows are reduced to one. Texts without words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them.

    All other rows are unchanged, including those with null or empty text.
    """
    benchmark_items = read_corpus_table(spark, sf_dir, "benchmark")
    return _rewrite_and_update_n_chars(
        docs, lambda df: decontaminate(df, benchmark_items)
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that look live, except example values shared by many sources.

    No rows are dropped. A null source or id never counts towards classifying a value as an example.
    """
    return _rewrite_and_update_n_chars(docs, redact_secrets)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and whether they decode back to the original text.

    Null text is encoded as an empty string, and duplicate rows are preserved. The ids are
    materialized before decoding, so that each task needs one Python worker instead of two.
    """
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    texts = docs.select(
        "doc_id", "text", F.sha2(sanitize_text(), 256).alias("text_sha256")
    )
    encoded = encode_texts(texts, tokenizer_path, keep=("doc_id", "text_sha256")).drop(
        "id_bytes"
    )
    round_trips = (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trips")
    decoded = with_decoded_text(stage_table(encoded, "token-ids"), tokenizer_path)
    return decoded.select("doc_id", "n_tokens", "ids", round_trips)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secrets", remove_secrets),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared staging directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


def _rewrite_and_update_n_chars(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``rewrite`` and recompute ``n_chars`` for rows whose text changed."""
    original_hash_col = temp_column_name()
    rewritten = rewrite(docs.withColumn(original_hash_col, F.xxhash64("text")))
    if "n_chars" in docs.columns:
        is_changed = F.xxhash64("text") != F.col(original_hash_col)
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        rewritten = rewritten.withColumn("n_chars", n_chars)
    return rewritten.drop(original_hash_col)
