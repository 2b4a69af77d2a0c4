"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation provides confirmed toxic texts (positives) but rarely confirmed clean ones. Unlabelled
text is a mixture of both with a known class prior, so the loss on clean text can be estimated as the
loss on unlabelled text minus the contribution of its toxic fraction. A flexible model can overfit
and drive that estimate below zero, which is prevented by the method of Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

The model is linear in a passage's lexical features (cues), and a text's score is the maximum over
its passages. The features of all training texts are materialised once. In each training step, tasks
aggregate the scores and gradients over all texts, and only those sums are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import training_copies as copies
from barlake.llm.cues import CUE_MATRIX_SCHEMA, CueMatrix, select_discriminative_cues
from barlake.llm.staging import scratch
from barlake.llm.texts import apply_text_udf, sanitize_text

# Regularisation strengths, in units of missed positives. The L1 penalty drops uninformative cues,
# and the L2 penalty spreads the weight across co-occurring cues.
_LINEAR_PENALTY, _SQUARE_PENALTY = 0.03, 0.04

# Each step is a full pass with an exact gradient, so use few steps, a high learning rate and low
# Adam betas.
_TRAINING_STEPS = 30
_LEARNING_RATE = 0.4
_MOMENTUM, _MEMORY = 0.5, 0.7

# Maps the parameters (weights, then bias) to ``compute_score_totals`` of the positives and all texts.
ScoreTotalsFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per cue. A cue ending in ``*`` is a prefix of a longer word."""

    cues: pa.StringArray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        is_active = self.weights > 0
        matrix = CueMatrix.of(texts, self.cues.filter(is_active))
        return _sigmoid(
            matrix.strongest_passages(self.weights[is_active])[0] + self.bias
        )


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    *,
    rated_ids: DataFrame | None = None,
    max_positives: int | None = None,
    max_model_bytes: int = 256 << 20,
) -> ToxicityModel:
    """Fit a model using ``docs`` with a ``doc_id`` in ``toxic_ids`` as positives and all as unlabelled.

    ``prior`` is the fraction of toxic rows in ``docs``, or among those in ``rated_ids`` if it was
    measured on that subset. Each group of exact or near duplicates counts as one text, which is
    positive if any member is. The prior is converted to the group level accordingly.

    Every cue whose counts over all texts are statistically significant is kept; this raises if they
    would exceed ``max_model_bytes``. The weights are also fitted on all texts. To measure the value
    of additional labels, ``max_positives`` fits them on that many positives, sampled by hash.

    Null and duplicate ids in ``toxic_ids`` are ignored, and null text is treated as empty. With no
    positives, or with a prior of 0, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must be a share, got {prior}")
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    if prior == 0 or docs.join(toxic_ids.select("doc_id"), "doc_id", "semi").isEmpty():
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)
    with scratch(docs.sparkSession, "toxic-examples") as stage:
        members_df = stage(copies.assign_duplicate_groups(docs, stage))
        groups_df = stage(
            copies.summarise_duplicate_groups(members_df, toxic_ids, rated_ids)
        )
        prior = copies.estimate_group_prior(groups_df, prior)
        deduplicated_df = copies.select_representatives(
            docs, members_df, groups_df, stage
        )
        positives_df = stage(
            copies.filter_by_keys(
                deduplicated_df, groups_df.where("is_confirmed"), "semi"
            )
        )
        labelled_fraction = groups_df.agg(
            F.avg(F.col("is_confirmed").cast("int"))
        ).first()[0]
        cues = select_discriminative_cues(
            positives_df, deduplicated_df, labelled_fraction, prior, max_model_bytes
        )
        if max_positives is not None:
            positives_df = positives_df.orderBy(F.xxhash64("doc_id", "text")).limit(
                max_positives
            )
        features_df = stage(build_feature_rows(positives_df, deduplicated_df, cues))
        return ToxicityModel(
            cues, *minimise_risk(partial(stored_totals, features_df), prior, len(cues))
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 when ``score >= 0.5``.

    The score depends only on ``text`` and covers all of it. It is the maximum passage score, so
    clean text neither dilutes a toxic passage nor accumulates into a high score. A null or empty
    text has no cues and gets the lowest score. Duplicate rows get equal scores, and empty input
    produces empty output.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.scores(texts)), "double", sanitize_text()
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def minimise_risk(
    totals_fn: ScoreTotalsFn, prior: float, n_cues: int
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam. Return the non-negative weights and the bias."""
    parameters, momentum, variance = np.zeros((3, n_cues + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = risk_gradient(totals_fn(parameters), parameters, prior)
        momentum = _MOMENTUM * momentum + (1 - _MOMENTUM) * gradient
        variance = _MEMORY * variance + (1 - _MEMORY) * gradient**2
        gradient_rms = np.sqrt(variance / (1 - _MEMORY**step)) + 1e-12
        learning_rate = _LEARNING_RATE * min(1, 3 * (1 - step / (_TRAINING_STEPS + 1)))
        parameters = (
            parameters - learning_rate * momentum / (1 - _MOMENTUM**step) / gradient_rms
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def risk_gradient(
    totals: np.ndarray, parameters: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the risk plus the regularisation penalties.

    With the sigmoid loss, the risk is ``prior * mean(1 - p)`` for false negatives plus
    ``max(0, mean(u) - prior * mean(p))`` for false positives, where ``p`` are the scores of the
    positives and ``u`` those of all texts. While the second estimate is negative, the step
    increases it instead.
    """
    p, u = totals[:, 1:] / totals[:, :1]
    negative_class_risk = u - prior * p
    gradient = (
        negative_class_risk - prior * p
        if negative_class_risk[0] >= 0
        else -negative_class_risk
    )[1:]
    penalty_gradient = (
        prior / totals[0, 0] * (_LINEAR_PENALTY + _SQUARE_PENALTY * parameters[:-1])
    )
    return gradient + np.append(penalty_gradient, 0)


def compute_score_totals(matrix: CueMatrix, parameters: np.ndarray) -> np.ndarray:
    """Return the text count, the sum of scores, and its gradient with respect to the weights and bias."""
    passage_sums, segment_weights = matrix.strongest_passages(parameters[:-1])
    scores = _sigmoid(passage_sums + parameters[-1])
    logit_grads = scores * (1 - scores)
    segment_grads = segment_weights * np.repeat(logit_grads, np.diff(matrix.texts))
    weight_grads = matrix.transposed_times(segment_grads, len(parameters) - 1)
    return np.concatenate(
        [[len(scores), scores.sum()], weight_grads, [logit_grads.sum()]]
    )


def build_feature_rows(
    positives_df: DataFrame, unlabelled_df: DataFrame, cues: pa.Array
) -> DataFrame:
    """Build a sparse feature row for each positive (``side`` 0) and each unlabelled text (``side`` 1)."""
    combined_df = positives_df.withColumn("side", F.lit(0)).union(
        unlabelled_df.withColumn("side", F.lit(1))
    )
    features = apply_text_udf(
        lambda texts: CueMatrix.of(texts, cues).to_rows(),
        CUE_MATRIX_SCHEMA,
        F.col("text"),
    )
    return combined_df.select("side", features.alias("row")).select("side", "row.*")


def stored_totals(rows: DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Aggregate ``compute_score_totals`` by ``side`` in one pass over the ``build_feature_rows`` output."""
    shape = 2, len(parameters) + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            sides = batch["side"].to_numpy()
            for side in np.unique(sides):
                matrix = CueMatrix.from_rows(batch.filter(sides == side))
                sums[side] += compute_score_totals(matrix, parameters)
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_indices, "total": sums.flat[flat_indices]})

    partial_sums_df = rows.mapInArrow(aggregate_partition, "cell long, total double")
    flat_indices, sums = partial_sums_df.groupBy("cell").sum("total").toArrow().columns
    totals = np.zeros(shape)
    totals.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return totals


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
