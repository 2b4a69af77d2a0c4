"""Cluster ticker-days into regimes by their recent trend and volatility."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.literals import array_literal, create_local_df
from barlake.learning.kmeans import Clustering, Models, fit_kmeans_per_model
from barlake.operators.bars import daily_window
from barlake.operators.series import repartition_by_ticker
from barlake.schemas import DOUBLE, INT, record
from barlake.storage import checkpoint_to_storage, write_table

FEATURES = ("trend", "volatility")
_VOLATILITY_INDEX = FEATURES.index("volatility")
TICKER_DAY_KEY = ("ticker", "trade_date")

# Added to the RMS daily return so that a constant price is not an outlier on the log scale.
_MIN_MOVE = 0.005

MODEL_SCHEMA = record(
    regime=INT,
    centre_trend=DOUBLE,
    centre_volatility=DOUBLE,
    trend_scale=DOUBLE,
    volatility_scale=DOUBLE,
)


def feature_vector() -> Column:
    return F.array(*FEATURES)


def with_features(closes: DataFrame, n: int = 20) -> DataFrame:
    """Add the rolling ``n``-day log ``trend`` and ``volatility``, null until the window is full."""
    close = F.col("close")
    trend = F.log(close / F.lag(close, n).over(daily_window()))
    log_return = F.log(close / F.lag(close).over(daily_window()))
    volatility = F.stddev_samp("log_return").over(daily_window().rowsBetween(1 - n, 0))
    return (
        repartition_by_ticker(closes)
        .withColumns({"trend": trend, "log_return": log_return})
        .withColumn("volatility", F.when(F.col("trend").isNotNull(), volatility))
        .drop("log_return")
    )


def with_robust_features(
    closes: DataFrame, n: int = 20, max_move: float = 4.0
) -> DataFrame:
    """Like :func:`with_features`, but robust so that a few bad prints cannot form their own regime.

    The last ``n`` log returns are clipped to ``max_move`` times their median absolute value.
    ``volatility`` is the log of their root mean square (RMS), and ``trend`` is their mean divided
    by that RMS.
    """
    close, returns = F.col("close"), F.col("moves")
    limit = max_move * F.get(
        F.sort_array(F.transform(returns, lambda x: F.abs(x))), n // 2
    )
    clipped = F.transform(
        returns, lambda x: F.greatest(-F.col("limit"), F.least(x, F.col("limit")))
    )
    total, sum_squares = (
        F.aggregate(clipped, F.lit(0.0), lambda acc, x: acc + x**p) for p in (1, 2)
    )
    rms = F.sqrt(sum_squares / n) + _MIN_MOVE
    return (
        repartition_by_ticker(closes)
        .withColumn("moves", F.log(close / F.lag(close).over(daily_window())))
        .withColumn(
            "moves", F.collect_list(returns).over(daily_window().rowsBetween(1 - n, 0))
        )
        .withColumns({"moves": F.when(F.size(returns) == n, returns), "limit": limit})
        .withColumns({"trend": total / n / rms, "volatility": F.log(rms)})
        .drop("moves", "limit")
    )


def build_regime_features(
    closes: DataFrame, n: int = 20, *, robust: bool = False
) -> DataFrame:
    """Return the ticker-days with non-null features, checkpointed for iterative fitting."""
    features = with_robust_features(closes, n) if robust else with_features(closes, n)
    return checkpoint_to_storage(features.select(*TICKER_DAY_KEY, *FEATURES).dropna())


def cluster_regimes(features: DataFrame, k: int = 3) -> DataFrame:
    """Cluster all rows and add their ``regime``, numbered from 0 by ascending mean volatility."""
    model = fit_regimes(features, k)
    sorted_model = model and model.numbered_by(model.means[:, _VOLATILITY_INDEX])
    return label_regimes(features, sorted_model).select(*features.columns, "regime")


def fit_regimes(features: DataFrame, k: int = 3) -> Clustering | None:
    """Fit up to ``k`` regimes on standardised features, ordered by ascending centroid volatility."""
    return fit_regimes_per_model(features, F.lit(0), k).get(0)


def fit_regimes_per_model(features: DataFrame, model_id: Column, k: int) -> Models:
    """Run :func:`fit_regimes` for each ``model_id`` in a small integer range."""
    point = feature_vector()
    models = fit_kmeans_per_model(
        features, model_id, point, k, identity=TICKER_DAY_KEY, standardise=True
    )
    return {
        key: model.numbered_by(model.centres[:, _VOLATILITY_INDEX])
        for key, model in models.items()
    }


def label_regimes(features: DataFrame, model: Clustering | None) -> DataFrame:
    """Add each row's nearest ``regime`` and its centroid. Returns no rows if ``model`` is None."""
    if model is None:
        placeholder_model = Clustering(
            np.ones(len(FEATURES)), np.zeros((1, len(FEATURES)))
        )
        return label_regimes(features.limit(0), placeholder_model)
    centroid_columns = {
        f"centre_{name}": F.get(array_literal(values, "double"), "regime")
        for name, values in zip(FEATURES, model.centres.T.tolist(), strict=True)
    }
    return features.withColumn("regime", model.nearest(feature_vector())).withColumns(
        centroid_columns
    )


def save_regimes(spark: SparkSession, model: Clustering, path: str) -> None:
    """Write the centroids and feature scales as a table with one row per regime."""
    rows = [
        (regime, *centroid, *model.scale)
        for regime, centroid in enumerate(model.centres)
    ]
    write_table(create_local_df(spark, rows, MODEL_SCHEMA), path)


def load_regimes(spark: SparkSession, path: str) -> Clustering:
    rows = sorted(spark.read.schema(MODEL_SCHEMA).parquet(path).collect())
    centroids = [[row[f"centre_{name}"] for name in FEATURES] for row in rows]
    scale = [rows[0][f"{name}_scale"] for name in FEATURES]
    return Clustering(np.array(scale), np.array(centroids))


def compute_regime_transitions(regimes: DataFrame) -> DataFrame:
    """Compute regime transition counts and probabilities between a ticker's consecutive closes.

    Each row also has two durations of its ``from_regime``, measured in closes. ``mean_spell`` is
    the observed mean, including spells truncated by the end of the history. ``expected_spell`` is
    implied by the self-transition probability, and is null for a regime that was never exited.
    """
    transitions = regimes.select(
        F.col("regime").alias("from_regime"),
        F.lead("regime").over(daily_window()).alias("to_regime"),
    )
    from_window = Window.partitionBy("from_regime")
    n = F.col("count")
    n_closes = F.sum(n).over(from_window)
    n_outgoing = F.sum(F.when(F.col("to_regime").isNotNull(), n)).over(from_window)
    n_unchanged = F.sum(
        F.when(F.col("to_regime") == F.col("from_regime"), n).otherwise(0)
    ).over(from_window)
    return (
        transitions.groupBy("from_regime", "to_regime")
        .count()
        .select(
            "from_regime",
            "to_regime",
            n.alias("n_transitions"),
            (n / n_outgoing).alias("probability"),
            (n_closes - n_unchanged).alias("n_spells"),
            (n_closes / (n_closes - n_unchanged)).alias("mean_spell"),
            F.try_divide(n_outgoing, n_outgoing - n_unchanged).alias("expected_spell"),
        )
        .where(F.col("to_regime").isNotNull())
    )
