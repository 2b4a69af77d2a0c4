"""Tests for the direction classifier and the hidden Markov model of market regimes."""

from itertools import pairwise, product

import numpy as np
import pytest

from barlake.learning import direction
from barlake.learning.market_states import forward_backward, infer_market_states
from barlake.operators.bars import daily_returns
from barlake.plans import models
from barlake.plans.models_sql import DIRECTION_EXAMPLES_SQL
from tests.support import daily, day, rows, run_sql, sample_data_dir


def test_probabilities_match_reference_logistic_regression(spark, odd_tables):
    for data_dir in (sample_data_dir("sf0.01"), odd_tables):
        examples = run_sql(data_dir, DIRECTION_EXAMPLES_SQL).to_pandas()
        features = examples[["x1", "x5", "x20"]].assign(intercept=1.0).to_numpy()
        is_train = examples["known_on"] < models.TRAINING_CUTOFF
        x, y, weights = features[is_train], examples["went_up"][is_train], np.zeros(4)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            weights += np.linalg.solve(x.T * p * (1 - p) @ x, x.T @ (y - p))
        examples["p_up"] = 1 / (1 + np.exp(-features @ weights))
        holdout = examples[examples["trade_date"] >= models.TRAINING_CUTOFF]
        columns = ["ticker", "trade_date", "went_up", "p_up"]
        expected = sorted(holdout[columns].itertuples(index=False))

        actual = rows(models.direction_classifier(spark, data_dir))
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert [row[3] for row in actual] == pytest.approx(
            [row[3] for row in expected], rel=1e-6
        )

        losses = [
            -np.log(np.where(holdout["went_up"], p_up, 1 - p_up)).mean()
            for p_up in (holdout["p_up"], y.mean())
        ]
        report = rows(models.direction_log_loss(spark, data_dir))
        assert report == [pytest.approx((len(holdout), y.mean(), *losses))]


def test_model_beats_base_rate_out_of_sample_on_autocorrelated_returns(spark):
    log_returns = np.convolve(
        np.random.default_rng(2).normal(0, 0.01, 600), np.ones(4), "same"
    )
    examples = direction.build_direction_examples(
        daily(spark, {"A": np.exp(log_returns.cumsum())})
    )
    model = direction.fit_direction(examples, day("2024-01-01"))
    predictions = direction.predict_direction(
        examples.where("trade_date >= '2024-01-01'"), model
    )
    report = direction.log_loss_report(predictions, model).first()
    assert report.log_loss < 0.85 * report.base_rate_log_loss


@pytest.mark.parametrize(
    "closes", [[5] * 40, range(1, 41), [1, 2] * 20], ids=["flat", "rising", "separable"]
)
def test_degenerate_training_data_yields_valid_probabilities(spark, closes):
    examples = direction.build_direction_examples(daily(spark, {"A": closes}))
    model = direction.fit_direction(examples, day("2024-01-01"))
    for went_up, p_up in rows(
        direction.predict_direction(examples, model), "went_up", "p_up"
    ):
        assert 0 <= p_up <= 1 and (p_up > 0.5) == went_up


def test_forward_backward_matches_brute_force_enumeration():
    likelihood = np.random.default_rng(4).uniform(size=(6, 2))
    transition_probs = np.array([[0.9, 0.1], [0.3, 0.7]])
    state_weights = np.zeros((6, 2))
    transition_weights = np.zeros((2, 2))
    for path in product((0, 1), repeat=6):
        weight = (
            likelihood[range(6), path].prod()
            * transition_probs[path[:-1], path[1:]].prod()
        )
        state_weights[range(6), path] += weight
        for transition in pairwise(path):
            transition_weights[transition] += weight

    filtered, smoothed, transitions = forward_backward(likelihood, transition_probs)
    assert smoothed == pytest.approx(state_weights / state_weights[0].sum())
    assert transitions == pytest.approx(transition_weights / state_weights[0].sum())
    assert filtered[2] == pytest.approx(
        forward_backward(likelihood[:3], transition_probs)[1][2]
    )


def test_detects_synthetic_crisis_and_ignores_price_outlier(spark):
    in_crisis = np.isin(np.arange(240) // 30, (2, 6))
    rng = np.random.default_rng(6)
    closes = {
        f"T{i}": np.exp((rng.normal(size=240) * (1 + in_crisis) * i / 500).cumsum())
        for i in range(1, 21)
    }
    closes["T1"][20] *= 10
    states = (
        infer_market_states(daily_returns(daily(spark, closes)))
        .toPandas()
        .sort_values("trade_date")
    )

    assert ((states["state"] == "stressed") == in_crisis[1:]).mean() > 0.97
    assert set(states["state"][:40]) == {"calm"}
    assert ((states["p_stressed_then"] > 0.5) == in_crisis[1:]).mean() > 0.93


def test_market_states_are_persistent_and_probabilities_sum_to_one(spark, odd_tables):
    for data_dir in (sample_data_dir("sf0.01"), odd_tables):
        states = (
            models.market_regime_states(spark, data_dir)
            .toPandas()
            .sort_values("trade_date")
        )
        assert states["trade_date"].is_unique
        assert (states["p_calm"] + states["p_stressed"]).to_numpy() == pytest.approx(1)
        assert (states["state"] != states["state"].shift()).mean() < 0.1


@pytest.mark.parametrize("closes", [[1, 2], [3] * 9], ids=["one return", "flat"])
def test_zero_variance_market_is_classified_as_calm(spark, closes):
    states = infer_market_states(daily_returns(daily(spark, {"A": closes})))
    assert set(rows(states, "state")) == {("calm",)}
