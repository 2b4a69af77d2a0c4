"""Deduplicate training texts so that a heavily duplicated text cannot dominate training.

A single pass computes a few MinHash LSH bands over each text's five-word shingles, and texts that
share a band are grouped into connected components. Exact duplicates are always grouped. For a pair
sharing 95%, 80% or 50% of their shingles, the probability is 0.998, 0.67 or 0.02, and large clusters
are connected far more reliably than pairs. This is sufficient for weighting examples, and only the
bands are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.ragged import RaggedArray
from barlake.llm.staging import Stage
from barlake.llm.texts import apply_text_udf
from barlake.llm.words import WHITESPACE, mix64, split_words
from barlake.operators.components import with_component_id
from barlake.operators.joins import join_lookup

_BANDS, _ROWS_PER_BAND = 6, 8


def assign_duplicate_groups(docs: DataFrame, stage: Stage) -> DataFrame:
    """Return each row's ``key`` and duplicate ``group``. Texts with no words form a single group."""
    bands = apply_text_udf(_band_keys, "array<long>", F.col("text")).alias("bands")
    signatures_df = docs.select(_row_key().alias("key"), bands).withColumn(
        "node", F.xxhash64("bands")
    )
    signatures_df = stage(signatures_df)
    postings_df = signatures_df.select("node", F.explode("bands").alias("band"))
    buckets_df = postings_df.groupBy("band").agg(
        F.min("node").alias("peer"), F.max("node").alias("last")
    )
    edges_df = join_lookup(
        postings_df, buckets_df.where("peer < last"), ["band"], "inner"
    )
    components_df = with_component_id(
        signatures_df.select("key", "node"), edges_df, "node"
    )
    return components_df.select("key", F.col("leader").alias("group"))


def summarise_duplicate_groups(
    members_df: DataFrame, toxic_ids: DataFrame, rated_ids: DataFrame | None
) -> DataFrame:
    """Return one row per group with its representative's ``key``, ``is_confirmed`` and ``n_rated``.

    A confirmed row is preferred as the representative, because its near duplicates may lack exactly
    the words that make it toxic.
    """

    def with_flag(df: DataFrame, ids_df: DataFrame | None, flag_col: str) -> DataFrame:
        if ids_df is None:
            return df.withColumn(flag_col, F.lit(True))
        flags_df = ids_df.select("doc_id", F.lit(True).alias(flag_col)).distinct()
        return df.join(flags_df, "doc_id", "left").fillna({flag_col: False})

    flagged_df = with_flag(
        members_df.select("key", "key.doc_id", "group"), toxic_ids, "is_confirmed"
    )
    grouped = with_flag(flagged_df, rated_ids, "is_rated").groupBy("group")
    return grouped.agg(
        F.min(F.struct(~F.col("is_confirmed"), "key"))["key"].alias("key"),
        F.max("is_confirmed").alias("is_confirmed"),
        F.count_if("is_rated").alias("n_rated"),
    ).drop("group")


def estimate_group_prior(groups_df: DataFrame, row_prior: float) -> float:
    """Estimate the fraction of toxic groups from the fraction of rated rows that are toxic.

    Toxic rows not accounted for by confirmed groups are distributed evenly over the other groups.
    """
    is_confirmed = F.col("is_confirmed")
    n_rated = F.col("n_rated")
    totals_df = groups_df.where(n_rated > 0).agg(
        F.count("*"),
        F.count_if(is_confirmed),
        F.sum(n_rated * (row_prior - is_confirmed.cast("int"))),
        F.avg(F.when(~is_confirmed, 1 / n_rated)),
    )
    n_groups, n_confirmed, remaining_toxic_rows, groups_per_row = (
        total or 0 for total in totals_df.first()
    )
    n_toxic = n_confirmed + max(remaining_toxic_rows, 0) * groups_per_row
    return min(n_toxic / n_groups, 1.0) if n_groups else row_prior


def select_representatives(
    docs: DataFrame, members_df: DataFrame, groups_df: DataFrame, stage: Stage
) -> DataFrame:
    """Return each group's representative row, without materialising a second copy of the corpus."""
    duplicate_keys_df = stage(
        members_df.select("key").exceptAll(groups_df.select("key")).distinct()
    )
    repeated_representatives_df = stage(
        groups_df.join(duplicate_keys_df, "key", "semi")
    )
    unique_df = filter_by_keys(docs, duplicate_keys_df, "anti")
    if repeated_representatives_df.isEmpty():
        return unique_df
    return unique_df.union(
        stage(filter_by_keys(docs, repeated_representatives_df, "semi").distinct())
    )


def filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` against the ``key`` column of ``keys_df``."""
    return docs.join(keys_df.select("key"), _row_key() == F.col("key"), how)


def _row_key() -> Column:
    """Build a join key that identifies a row even if its ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def _band_keys(texts: pa.Array) -> pa.Array:
    shingles = split_words(texts, WHITESPACE).shingles(5)
    has_words = shingles.sizes > 0
    multipliers = mix64(np.arange(1, _BANDS * _ROWS_PER_BAND + 1, dtype=np.uint64)) | 1
    keys = np.zeros((len(texts), _BANDS), np.uint64)
    permuted = np.empty_like(shingles.values)
    for hash_index, multiplier in enumerate(multipliers):
        np.multiply(shingles.values, multiplier, out=permuted)
        min_hashes = np.minimum.reduceat(permuted, shingles.bounds[:-1][has_words])
        keys[has_words, hash_index % _BANDS] += mix64(min_hashes)
    return RaggedArray.of_sizes(
        keys.view(np.int64).ravel(), [_BANDS] * len(texts)
    ).to_lists()
