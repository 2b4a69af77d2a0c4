"""Tests for k-means and the regime models built on it."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.errors import ConvergenceError
from barlake.functions.literals import create_local_df
from barlake.learning import kmeans, regimes, switching
from barlake.learning.market_states import fit_two_state_hmm
from barlake.plans import inputs, models
from barlake.plans.models_sql import REGIME_FEATURES_SQL
from barlake.research.signals import Hold, Momentum
from barlake.schemas import DOUBLE, LONG, record
from tests.clustering import assert_good_clustering
from tests.support import assert_tables_equal, daily, rows, run_sql, sample_data_dir

FEATURES = list(regimes.FEATURES)


def fit(spark, points, k: int) -> kmeans.Clustering:
    records = [(i, float(x), float(y)) for i, (x, y) in enumerate(points)]
    df = create_local_df(spark, records, record(id=LONG, x=DOUBLE, y=DOUBLE))
    return kmeans.fit_kmeans(
        df, F.array("x", "y"), k, identity=["id"], standardise=True
    )


def standardised(points: pd.DataFrame, reference: pd.DataFrame) -> np.ndarray:
    return (
        points.to_numpy() - reference.to_numpy().mean(axis=0)
    ) / reference.to_numpy().std(axis=0)


def test_returns_fewer_than_k_clusters_only_with_too_few_distinct_points(spark):
    assert sorted(fit(spark, [(0.1, 5)] * 30 + [(0.7, 5)] * 3, k=3).sizes) == [3, 30]
    imbalanced_points = [(0, 0)] * 1000 + [(100, 100)] * 1000 + [(0, 1)]
    assert sorted(fit(spark, imbalanced_points, k=3).sizes) == [1, 1000, 1000]


def test_selects_initialisation_with_lowest_cost_on_all_rows(spark, monkeypatch):
    passes, assign = [], kmeans.partitions
    monkeypatch.setattr(
        kmeans, "partitions", lambda *args: passes.append(assign(*args)) or passes[-1]
    )
    model = fit(spark, np.random.default_rng(2).standard_t(2, size=(8000, 2)), k=4)

    runs = sorted(passes[-1].values(), key=lambda run: run.cost)
    assert [run.sizes.sum() for run in runs] == [8000] * 16
    assert sorted(model.sizes) == sorted(runs[0].sizes) != sorted(runs[-1].sizes)


def test_fit_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        features_col = F.array(F.col("id") / 1)
        options = {"identity": ["id"], "standardise": True}
        kmeans.fit_kmeans_per_model(
            spark.range(1000), F.lit(0), features_col, 3, max_passes=2, **options
        )
    with pytest.raises(ConvergenceError):
        fit_two_state_hmm(np.arange(50.0), np.ones(50), max_steps=2)


def test_outliers_form_separate_clusters(spark):
    points = np.random.default_rng(0).normal(size=(3000, 2))
    points[:2] += 400
    points[2:5] -= 400
    assert sorted(fit(spark, points, k=3).sizes) == [2, 3, 2995]


def test_regimes_are_well_clustered_and_ordered_by_volatility(spark, odd_tables):
    for data_dir in (sample_data_dir("sf0.01"), odd_tables):
        actual = models.regime_clusters(spark, data_dir).toArrow()
        assert_tables_equal(
            actual.drop_columns("regime"), run_sql(data_dir, REGIME_FEATURES_SQL)
        )
        pdf = actual.to_pandas()
        assert_good_clustering(
            standardised(pdf[FEATURES], pdf[FEATURES]), pdf["regime"], k=3
        )
        assert pdf.groupby("regime")["volatility"].mean().is_monotonic_increasing


def test_regimes_are_independent_of_partitioning(spark):
    features = regimes.build_regime_features(
        inputs.load_daily_closes(spark, sample_data_dir("sf0.01"))
    )
    assert_tables_equal(
        regimes.cluster_regimes(features.repartition(5)),
        regimes.cluster_regimes(features),
    )


def test_scoring_labels_all_days_using_training_period_centres(spark):
    scored = models.regime_scoring(spark, sample_data_dir("sf0.01")).toPandas()
    training = scored[scored["in_training"]]
    assert str(training["trade_date"].max()) < "2024" < str(scored["trade_date"].max())

    centres = scored.groupby("regime")[["centre_trend", "centre_volatility"]].first()
    assert (
        list(centres.index) == [0, 1, 2]
        and centres["centre_volatility"].is_monotonic_increasing
    )
    means = training.groupby("regime")[FEATURES].mean()
    points, centres, means = (
        standardised(values, training[FEATURES])
        for values in (scored[FEATURES], centres, means)
    )
    assert np.linalg.norm(centres - means, axis=1).max() < 0.02
    nearest = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
    assert (nearest == scored["regime"]).all()


def test_model_save_and_load_round_trip(spark, tmp_path):
    model = fit(spark, np.random.default_rng(1).normal(size=(40, 2)), k=3)
    regimes.save_regimes(spark, model, str(tmp_path / "model"))
    loaded = regimes.load_regimes(spark, str(tmp_path / "model"))
    assert (loaded.centres == model.centres).all() and (
        loaded.scale == model.scale
    ).all()


def test_transitions_match_sequential_reference(spark, odd_tables):
    features = regimes.build_regime_features(
        inputs.load_daily_closes(spark, odd_tables), robust=True
    )
    labelled = rows(regimes.cluster_regimes(features), "ticker", "trade_date", "regime")
    sequences = [
        [row[2] for row in group]
        for _, group in groupby(labelled, key=lambda row: row[0])
    ]
    transitions = Counter(pair for sequence in sequences for pair in pairwise(sequence))
    runs = [
        (regime, len(list(run)))
        for sequence in sequences
        for regime, run in groupby(sequence)
    ]

    expected = []
    for (origin, target), n in sorted(transitions.items()):
        origin_total = sum(
            count for (start, _), count in transitions.items() if start == origin
        )
        lengths = [length for regime, length in runs if regime == origin]
        exits = origin_total - transitions[origin, origin]
        durations = (np.mean(lengths), origin_total / exits if exits else None)
        expected.append(
            pytest.approx(
                (origin, target, n, n / origin_total, len(lengths), *durations)
            )
        )
    assert rows(models.regime_transitions(spark, odd_tables)) == expected


def make_two_regime_series(n_days: int) -> dict[str, np.ndarray]:
    """Generate prices for low-volatility momentum tickers and volatile, oscillating uptrends."""
    noise = np.random.default_rng(5).normal(size=(6, 400))
    days = np.arange(400)
    log_returns = {
        f"QUIET{i}": 0.002 * np.sin(days * np.pi / 10 + i) + noise[i] / 1e4
        for i in range(3)
    }
    log_returns |= {
        f"WILD{i}": 0.001 + 0.05 * (-1.0) ** (days + i) + noise[i] / 1e4 for i in (3, 4)
    }
    return {
        ticker: np.exp(values.cumsum())[:n_days]
        for ticker, values in log_returns.items()
    }


def test_switching_selects_best_rule_per_regime_without_look_ahead(spark):
    rules = {"hold": Hold(), "momentum": Momentum(1)}
    full_df = switching.backtest_regime_switching(
        daily(spark, make_two_regime_series(365)), rules, k=2
    )
    report = switching.switching_report(full_df).toPandas()

    assert sorted(map(str, report["quarter_start"])) == [
        "2023-04-01",
        "2023-07-01",
        "2023-10-01",
    ]
    assert set(report["rule_by_regime"]) == {"0:momentum 1:hold"}
    assert (report["growth"] > report["hold_growth"]).all()
    truncated_df = switching.backtest_regime_switching(
        daily(spark, make_two_regime_series(200)), rules, k=2
    )
    assert_tables_equal(full_df.where("trade_date <= '2023-07-19'"), truncated_df)


def test_price_outliers_do_not_form_separate_regime(spark):
    prices = make_two_regime_series(365)
    prices["QUIET0"][[50, 150, 250]] *= 100
    closes = daily(spark, prices)
    labelled_df = regimes.cluster_regimes(
        regimes.build_regime_features(closes, robust=True), k=2
    )
    backtest_df = switching.backtest_regime_switching(closes, {"hold": Hold()}, k=2)
    for df in (labelled_df, backtest_df):
        is_correct = [
            regime == ("WILD" in ticker)
            for ticker, regime in rows(df, "ticker", "regime")
        ]
        assert np.mean(is_correct) > 0.98


def test_switching_annualises_sharpe_by_observed_date_frequency(spark):
    returns = np.random.default_rng(0).normal(0.001, 0.01, 90)
    backtest_df = daily(spark, {"A": returns}).selectExpr(
        "trade_date",
        "0 AS regime",
        "'hold' AS rule",
        "close AS earning",
        "close AS period_return",
    )
    expected = returns.mean() / returns.std(ddof=1) * np.sqrt(365.25)
    assert switching.switching_report(backtest_df).first().sharpe == pytest.approx(
        expected
    )


def test_switching_reports_all_out_of_sample_quarters_for_edge_case_data(
    spark, odd_tables
):
    report = models.regime_switching_backtest(spark, odd_tables).toPandas()
    assert sorted(map(str, report["quarter_start"])) == ["2024-01-01", "2024-04-01"]
    assert np.isfinite(report[["mean_return", "growth", "hold_growth"]]).all(axis=None)


@pytest.mark.parametrize(
    "job",
    [
        models.regime_clusters,
        models.regime_scoring,
        models.regime_transitions,
        models.regime_switching_backtest,
        models.market_regime_states,
        models.direction_classifier,
    ],
)
def test_model_jobs_return_no_rows_for_empty_input(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
