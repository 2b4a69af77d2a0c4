"""Jobs that train regime and forecasting models on daily closes."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.learning import direction, regime_counts, regimes, switching
from barlake.learning.market_states import infer_market_states
from barlake.plans import inputs
from barlake.research.signals import Hold, Momentum, MovingAverageCrossover
from barlake.storage import checkpoint_to_storage, new_shared_path, write_and_read_back

logger = logging.getLogger(__name__)

# Models are trained on data available before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2024, 1, 1)

CANDIDATE_RULES = {
    "hold": Hold(),
    "momentum_5": Momentum(5),
    "momentum_20": Momentum(20),
    "crossover_5_20": MovingAverageCrossover(5, 20),
}


def regime_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster ticker-days into ``k`` regimes by trend and volatility, least volatile first."""
    return regimes.cluster_regimes(
        regimes.build_regime_features(inputs.load_daily_closes(spark, data_dir)), k
    )


def regime_scoring(
    spark: SparkSession, data_dir: str, k: int = 3, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit a regime model on data before ``cutoff``, save and reload it, and label every day.

    The result is empty if the training set has fewer than ``k`` distinct points.
    """
    features = regimes.build_regime_features(
        inputs.load_daily_closes(spark, data_dir)
    ).select(
        "ticker",
        "trade_date",
        (F.col("trade_date") < cutoff).alias("in_training"),
        *regimes.FEATURES,
    )
    model = regimes.fit_regimes(features.where("in_training"), k)
    if model is None or len(model.centres) < k:
        return regimes.label_regimes(features, None)
    path = new_shared_path(spark, "regime-model")
    regimes.save_regimes(spark, model, path)
    return regimes.label_regimes(features, regimes.load_regimes(spark, path))


def regime_count_selection(
    spark: SparkSession,
    data_dir: str,
    k_values: Collection[int] = (2, 3, 4, 6, 8, 16, 32),
) -> DataFrame:
    """Fit and save a regime model for each k, then score each saved model's cluster separation."""
    features = regimes.build_regime_features(inputs.load_daily_closes(spark, data_dir))
    path = new_shared_path(spark, "regime-models")
    regime_counts.save_models(
        spark, regime_counts.fit_regimes_per_k(features, k_values), path
    )
    logger.info("regime models stored at %s", path)
    return regime_counts.score_models(features, regime_counts.load_models(spark, path))


def regime_transitions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Compute the transition probabilities between regimes and the duration of each regime."""
    features = regimes.build_regime_features(
        inputs.load_daily_closes(spark, data_dir), robust=True
    )
    return regimes.compute_regime_transitions(regimes.cluster_regimes(features, k))


def regime_switching_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading the historically best rule for each regime and report quarterly results."""
    closes = inputs.load_daily_closes(spark, data_dir)
    return switching.switching_report(
        switching.backtest_regime_switching(closes, CANDIDATE_RULES)
    )


def market_regime_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily probability that the market is in a calm or stressed state."""
    return infer_market_states(inputs.load_daily_returns(spark, data_dir))


def direction_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each ticker's next close is higher, from ``cutoff`` onwards.

    Each prediction includes the actual outcome. The test log loss is saved and logged alongside
    that of a baseline that predicts the training base rate.
    """
    predictions, report = _forecast_direction(spark, data_dir, cutoff)
    path = new_shared_path(spark, "direction-report")
    logger.info(
        "direction model: %s, stored at %s",
        write_and_read_back(report, path).first(),
        path,
    )
    return predictions


def direction_log_loss(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare the direction model's test log loss with that of the training base rate."""
    _, report = _forecast_direction(spark, data_dir, cutoff)
    return report


def _forecast_direction(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint_to_storage(
        direction.build_direction_examples(inputs.load_daily_closes(spark, data_dir))
    )
    model = direction.fit_direction(examples, cutoff)
    predictions = direction.predict_direction(
        examples.where(F.col("trade_date") >= cutoff), model
    )
    return predictions, direction.log_loss_report(predictions, model)
