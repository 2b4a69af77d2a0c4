"""Logistic regression for predicting whether a ticker's next daily close is higher."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.bars import daily_window

LOOKBACKS = (1, 5, 20)

# Clip probabilities so that log loss stays finite for a fully confident but wrong prediction.
_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class DirectionModel:
    """Coefficients for the log odds of an up move, and the positive rate in the training set."""

    intercept: float = 0.0
    weights: Sequence[float] = ()
    base_rate: float = 0.5

    def probability(self) -> Column:
        terms = [weight * F.col("features")[i] for i, weight in enumerate(self.weights)]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def build_direction_examples(
    closes: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Build a log-return feature per lookback and a next-day direction label from daily closes."""
    close, window = F.col("close"), daily_window()
    features = F.array(
        *[F.log(close / F.lag(close, n).over(window)) for n in lookbacks]
    )
    has_history = F.row_number().over(window) > max(lookbacks)
    return closes.select(
        "ticker",
        "trade_date",
        F.when(has_history, features).alias("features"),
        F.lead("trade_date").over(window).alias("known_on"),
        (F.lead(close).over(window) > close).alias("went_up"),
    ).dropna()


def fit_direction(examples: DataFrame, cutoff_date: date) -> DirectionModel:
    """Fit by maximum likelihood on the examples whose label was known before ``cutoff_date``."""
    training = examples.where(F.col("known_on") < cutoff_date).select(
        array_to_vector("features").alias("features"),
        F.col("went_up").cast("double").alias("label"),
    )
    base_rate = training.agg(F.avg("label")).first()[0]
    if base_rate is None:
        return DirectionModel()
    # The GLM's Newton (IRLS) solver converges in a few passes, whereas L-BFGS takes dozens.
    glm = GeneralizedLinearRegression(family="binomial", regParam=0.0).fit(training)
    return DirectionModel(glm.intercept, glm.coefficients.toArray().tolist(), base_rate)


def predict_direction(examples: DataFrame, model: DirectionModel) -> DataFrame:
    return examples.select(
        "ticker", "trade_date", "went_up", model.probability().alias("p_up")
    )


def log_loss_report(predictions: DataFrame, model: DirectionModel) -> DataFrame:
    """Compare the model's log loss with a baseline that always predicts the training base rate."""

    def log_loss(p_up: Column) -> Column:
        p_outcome = F.when(F.col("went_up"), p_up).otherwise(1 - p_up)
        return F.avg(-F.log(F.greatest(p_outcome, F.lit(_MIN_PROBABILITY))))

    return predictions.agg(
        F.count("*").alias("n_examples"),
        F.lit(model.base_rate).alias("base_rate"),
        log_loss(F.col("p_up")).alias("log_loss"),
        log_loss(F.lit(model.base_rate)).alias("base_rate_log_loss"),
    )
