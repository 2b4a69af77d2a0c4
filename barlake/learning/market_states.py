"""Detect calm and stressed market periods with a two-state hidden Markov model.

Spark aggregates all tickers' returns into one turbulence value per date. The model is fitted to
that series on the driver by expectation-maximisation; its length is bounded by the number of dates.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.errors import ConvergenceError
from barlake.functions.literals import create_local_df
from barlake.functions.numbers import exceeds
from barlake.schemas import DATE, DOUBLE, record
from barlake.storage import checkpoint_to_storage

# Transition pseudo-counts. The large diagonal makes states persistent.
_PRIOR_TRANSITIONS = np.array([[50.0, 1.0], [1.0, 50.0]])

# As multiples of the mean turbulence.
_INITIAL_STATE_MEANS = (0.8, 1.8)

# Avoids division by zero when the market has no variation.
_EPSILON = 1e-6


def compute_market_turbulence(returns: DataFrame, max_move: float = 6.0) -> DataFrame:
    """Average absolute log returns per date, each normalised by its ticker's non-zero median.

    Normalised returns are capped at ``max_move`` so that a bad print or a split is not mistaken
    for market stress. Pass infinity to disable the cap.
    """
    abs_return = F.abs(F.log1p("daily_return"))
    median_abs_return = F.median(F.when(abs_return > 0, abs_return)).over(
        Window.partitionBy("ticker")
    )
    return (
        returns.withColumn(
            "size",
            F.least(F.zeroifnull(abs_return / median_abs_return), F.lit(max_move)),
        )
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_tickers"),
            F.avg("daily_return").alias("market_return"),
            F.avg("size").alias("turbulence"),
        )
    )


def infer_market_states(returns: DataFrame, max_move: float = 6.0) -> DataFrame:
    """Return each date's turbulence, state probabilities and most likely ``state``.

    ``p_calm`` and ``p_stressed`` are smoothed over the full history. ``p_stressed_then`` is the
    filtered probability: it uses only observations up to that date, although the parameters are
    fitted on all dates. See :func:`compute_market_turbulence` for ``max_move``.
    """
    turbulence_df = checkpoint_to_storage(compute_market_turbulence(returns, max_move))
    series = sorted(
        turbulence_df.select("trade_date", "n_tickers", "turbulence").collect()
    )
    probability_rows = []
    if series:
        dates, n_tickers, turbulence = zip(*series, strict=True)
        filtered, smoothed = fit_two_state_hmm(
            np.array(turbulence), np.array(n_tickers) / max(n_tickers)
        )
        probability_rows = zip(dates, *smoothed.T, filtered[:, 1], strict=True)
    schema = record(
        trade_date=DATE, p_calm=DOUBLE, p_stressed=DOUBLE, p_stressed_then=DOUBLE
    )
    state = F.when(exceeds(F.col("p_stressed"), 0.5), "stressed").otherwise("calm")
    probabilities_df = create_local_df(returns.sparkSession, probability_rows, schema)
    return turbulence_df.join(probabilities_df, "trade_date").withColumn("state", state)


def fit_two_state_hmm(
    observations: np.ndarray, precision: np.ndarray, max_steps: int = 20_000
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the HMM and return filtered and smoothed probabilities of its low and high states.

    Emissions are gamma distributed, with a standard deviation that is proportional to the state
    mean and grows as ``precision`` falls. A weekend on which only a few tickers trade therefore has
    little weight. Raises ``ConvergenceError`` if the means do not converge within ``max_steps``.
    """
    observations = observations + _EPSILON
    state_means = observations.mean() * np.array(_INITIAL_STATE_MEANS)
    dispersion = np.mean(precision * (observations / observations.mean() - 1) ** 2)
    transition_counts = _PRIOR_TRANSITIONS
    for _ in range(max_steps):
        loss = precision[:, None] * (
            observations[:, None] / state_means + np.log(state_means)
        )
        likelihood = np.exp(
            (loss.min(axis=1, keepdims=True) - loss) / (dispersion + _EPSILON)
        )
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        filtered, smoothed, expected_counts = forward_backward(
            likelihood, transition_matrix
        )
        weights = smoothed * precision[:, None] + _EPSILON
        previous_means = state_means
        state_means = observations @ weights / weights.sum(axis=0)
        dispersion = (
            weights * (observations[:, None] / state_means - 1) ** 2
        ).sum() / len(observations)
        transition_counts = expected_counts + _PRIOR_TRANSITIONS
        if np.allclose(state_means, previous_means, atol=1e-6):
            order = np.argsort(state_means)
            return filtered[:, order], smoothed[:, order]
    raise ConvergenceError(
        f"the market states have not converged after {max_steps} steps"
    )


def forward_backward(
    likelihood: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return filtered and smoothed state probabilities, and the expected transition counts."""
    filtered = np.empty_like(likelihood)
    predicted = np.full(len(transition_matrix), 1 / len(transition_matrix))
    for t, emission in enumerate(likelihood):
        filtered[t] = predicted * emission / (predicted @ emission)
        predicted = filtered[t] @ transition_matrix
    smoothed = filtered.copy()
    expected_counts = np.zeros_like(transition_matrix)
    for t in reversed(range(len(likelihood) - 1)):
        joint = filtered[t][:, None] * transition_matrix
        joint *= smoothed[t + 1] / joint.sum(axis=0)
        smoothed[t] = joint.sum(axis=1)
        expected_counts += joint
    return filtered, smoothed, expected_counts
