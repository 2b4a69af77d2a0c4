"""Select the number of regimes by fitting one model per k in shared passes and scoring each."""

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.literals import array_literal, create_local_df
from barlake.learning.kmeans import (
    Clustering,
    Models,
    centroids_by_distance,
    fit_kmeans_per_k,
)
from barlake.learning.regimes import (
    FEATURES,
    MODEL_SCHEMA,
    TICKER_DAY_KEY,
    feature_vector,
)
from barlake.schemas import INT, record
from barlake.storage import read_exact_paths, write_table

_MODELS_SCHEMA = record(record(k=INT), MODEL_SCHEMA)
_CENTROID_COLUMNS = [f"centre_{name}" for name in FEATURES]
_SCALE_COLUMNS = [f"{name}_scale" for name in FEATURES]


def fit_regimes_per_k(features: DataFrame, k_values: Collection[int]) -> Models:
    """Fit a model for each k below the number of distinct points, ordering regimes by volatility."""
    options = {"identity": TICKER_DAY_KEY, "standardise": True}
    models = fit_kmeans_per_k(features, feature_vector(), k_values, **options)
    volatility_index = FEATURES.index("volatility")
    return {
        k: model.numbered_by(model.centres[:, volatility_index])
        for k, model in models.items()
    }


def save_models(spark: SparkSession, models: Models, path: str) -> None:
    """Write the centroids and feature scales, with one row per ``k`` and regime."""
    write_table(_models_to_df(spark, models), path)


def load_models(spark: SparkSession, path: str) -> Models:
    """Load models written by :func:`save_models`, each usable with ``regimes.label_regimes``."""
    pdf = (
        read_exact_paths(spark, [path], _MODELS_SCHEMA).toPandas().sort_values("regime")
    )
    return {
        int(k): Clustering(
            np.array(group[_SCALE_COLUMNS].iloc[0]), group[_CENTROID_COLUMNS].to_numpy()
        )
        for k, group in pdf.groupby("k")
    }


def score_models(features: DataFrame, models: Models) -> DataFrame:
    """Compute the centroid, ``n_points`` and ``cost`` per ``k`` and regime in a single pass.

    The cost, a sum of squared distances, always falls as ``k`` grows. ``score``, a simplified
    silhouette, does not: it is 1 minus the mean ratio of the distances to the nearest and second
    nearest centroids, and peaks at the ``k`` with the best separation. It is null for one regime.
    """
    ranked = centroids_by_distance(models, F.col("k"), feature_vector())
    nearest, second_nearest = (F.get("ranked", index) for index in (0, 1))
    regime_stats = (
        features.withColumn("k", F.explode(array_literal(sorted(models), "int")))
        .withColumn("ranked", ranked)
        .groupBy("k", nearest["number"].alias("regime"))
        .agg(
            F.count("*").alias("n_points"),
            F.sum(nearest["distance"]).alias("cost"),
            F.sum(
                F.sqrt(F.try_divide(nearest["distance"], second_nearest["distance"]))
            ).alias("ratios"),
        )
    )
    model_window = Window.partitionBy("k")
    score = 1 - F.sum("ratios").over(model_window) / F.sum("n_points").over(
        model_window
    )
    joined_df = regime_stats.join(
        _models_to_df(features.sparkSession, models), ["k", "regime"]
    )
    return joined_df.select(
        "k", "regime", *_CENTROID_COLUMNS, "n_points", "cost", score.alias("score")
    )


def _models_to_df(spark: SparkSession, models: Models) -> DataFrame:
    rows = [
        (k, regime, *centroid, *model.scale)
        for k, model in models.items()
        for regime, centroid in enumerate(model.centres)
    ]
    return create_local_df(spark, rows, _MODELS_SCHEMA)
