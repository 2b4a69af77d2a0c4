"""Predefined jobs that apply each corpus operator to a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.alignment import align_tokens, with_link_counts
from barlake.llm.bpe import encode_texts, with_decoded_text
from barlake.llm.decontamination import with_benchmark_overlap
from barlake.llm.jaccard_join import similarity_classes
from barlake.llm.jaccard_tiles import SimilarityConfig
from barlake.llm.language import fit_dictionaries, with_language
from barlake.llm.lexical_search import build_search_index
from barlake.llm.licenses import with_licenses
from barlake.llm.neighbours import find_neighbours
from barlake.llm.secrets import BASE_PATTERNS, EXAMPLE, LIVE, with_secrets
from barlake.llm.token_counts import SENTENCE_END, with_section_tokens
from barlake.llm.token_files import read_token_files, write_token_files
from barlake.llm.tokenizing import resolve_tokenizer_path
from barlake.llm.toxicity import fit_toxicity, with_toxicity
from barlake.llm.warc import read_warc, write_warc
from barlake.storage import new_shared_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Return a predicate for the 20% of document IDs held out from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their strictest terms, and the spans of the notices."""
    matches = F.col("license_matches")
    spans = F.transform(matches, lambda m: F.concat_ws(":", m.license, m.start, m.end))
    return with_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_matches"),
        F.array_join("licenses", ",").alias("licenses"),
        "license_terms",
        F.array_max(matches.containment).alias("containment"),
        F.array_join(spans, ",").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest vectors by cosine for every 50th ID, at a measured recall of 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_neighbours(
        vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, recall=0.98
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per sentence."""
    docs = read_corpus_table(spark, data_dir)
    return with_section_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SENTENCE_END
    ).select(
        "doc_id",
        "n_tokens",
        F.size("section_ends").cast("long").alias("n_sections"),
        "n_crossing",
        "section_ends",
        "section_tokens",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and verdict, treating ``source`` as its owner."""

    def count_secrets(field: str, value: str) -> Column:
        matching = F.filter("secrets", lambda secret: secret[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    docs = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    kinds = [pattern.name for pattern in BASE_PATTERNS]
    base_secrets = F.filter("secrets", lambda secret: secret.kind.isin(kinds))
    return with_secrets(docs).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in kinds),
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, or by an entire shorter item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return with_benchmark_overlap(read_corpus_table(spark, data_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 3-word shingle Jaccard similarity >= 0.9."""
    config = SimilarityConfig(shingle_words=3, threshold=0.9)
    return similarity_classes(read_corpus_table(spark, data_dir), config)


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token IDs, read it back, and checksum each document."""
    path = new_shared_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(docs, path, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)
    checksum = F.crc32("id_bytes").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning hashes of the token IDs and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = encode_texts(read_corpus_table(spark, data_dir), tokenizer_path)
    hashed = encoded.withColumn("ids_sha256", F.sha2("id_bytes", 256)).drop("id_bytes")
    return with_decoded_text(hashed, tokenizer_path, keep_ids=False).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out rows.

    Non-toxic labels are not used as negative examples. They only serve to estimate the class prior.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    train_docs = docs.where(~_is_held_out())
    model = fit_toxicity(train_docs, labels.where(is_toxic), prior, rated_ids=labels)
    held_out = _is_held_out().alias("held_out")
    return with_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted without the held-out rows."""
    docs = read_corpus_table(spark, data_dir)
    predictions = with_language(docs, fit_dictionaries(docs.where(~_is_held_out())))
    held_out = _is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top ten BM25 matches for each benchmark item."""
    docs = read_corpus_table(spark, data_dir)
    index = build_search_index(docs, new_shared_path(spark, "search-index"))
    return index.search(read_corpus_table(spark, data_dir, "benchmark"), k=10)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report alignment link frequencies."""
    docs = read_corpus_table(spark, data_dir)
    aligned = align_tokens(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        resolve_tokenizer_path(PIECE_TOKENIZER),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisits, and read back record metadata."""
    path = new_shared_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    records = read_warc(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
