"""A walk-forward strategy that switches between signal rules by regime."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import quarter_index
from barlake.functions.numbers import round_ratio
from barlake.learning.kmeans import nearest_centroid
from barlake.learning.regimes import (
    FEATURES,
    feature_vector,
    fit_regimes_per_model,
    with_robust_features,
)
from barlake.operators.bars import daily_window, daily_series
from barlake.research.backtest import compound_returns, with_strategy_returns
from barlake.research.performance import DAYS_PER_YEAR, sharpe_ratio
from barlake.research.signals import SignalRule
from barlake.storage import checkpoint_to_storage


def backtest_regime_switching(
    closes: DataFrame,
    rules: Mapping[str, SignalRule],
    k: int = 3,
    train_quarters: int = 4,
) -> DataFrame:
    """Compute each ticker-day's return from trading the historically best rule for its regime.

    For each calendar quarter, regimes are fitted on the preceding ``train_quarters``, and each
    regime is assigned the rule with the highest mean return in that period. Ties go to the first
    rule. The first quarter has no training data and so produces no rows.
    """
    return_columns = [f"earning_{i}" for i in range(len(rules))]
    daily_df = _earnings_with_lagged_features(
        closes, list(rules.values()), return_columns
    )
    training_df = _build_training_sets(daily_df, train_quarters)
    quarter = F.col("quarter")
    regime = nearest_centroid(
        fit_regimes_per_model(training_df, quarter, k), quarter, feature_vector()
    )
    scores = F.array(*[round_ratio(F.avg(name)) for name in return_columns])
    best_rule = (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    # Small enough to broadcast: at most k rows per quarter.
    selected_rules = training_df.groupBy(quarter, regime.alias("regime")).agg(
        best_rule.alias("choice")
    )
    return (
        daily_df.withColumn("regime", regime)
        .join(F.broadcast(selected_rules), ["quarter", "regime"])
        .select(
            "ticker",
            "trade_date",
            "regime",
            F.get(F.lit(list(rules)), "choice").alias("rule"),
            F.get(F.array(*return_columns), "choice").alias("earning"),
            "period_return",
        )
    )


def _earnings_with_lagged_features(
    closes: DataFrame, rules: list[SignalRule], return_columns: list[str]
) -> DataFrame:
    """Compute daily strategy returns with features as of the prior close, when positions are set."""
    return checkpoint_to_storage(
        with_strategy_returns(daily_series(with_robust_features(closes)), rules)
        .withColumns({name: F.lag(name).over(daily_window()) for name in FEATURES})
        .where(F.col("trend").isNotNull())
        .select("ticker", "trade_date", *FEATURES, "period_return", *return_columns)
        .withColumn("quarter", quarter_index("trade_date"))
    )


def _build_training_sets(daily_df: DataFrame, train_quarters: int) -> DataFrame:
    """Replicate each row for every later ``quarter`` whose training window includes it."""
    last_quarter = daily_df.agg(F.max("quarter")).first()[0]
    target_quarters = F.sequence(
        F.col("quarter") + 1, F.col("quarter") + train_quarters
    )
    return daily_df.withColumn("quarter", F.explode(target_quarters)).where(
        F.col("quarter") <= last_quarter
    )


def switching_report(strategy_returns: DataFrame) -> DataFrame:
    """Report each regime's rule and equal-weighted performance against buy-and-hold, per quarter.

    Some tickers trade at weekends, so the Sharpe ratio is annualised using the observed frequency
    of trading dates.
    """
    regime_rule = F.concat_ws(":", "regime", "rule")
    calendar_days = F.datediff(F.max("trade_date"), F.min("trade_date")) + 1
    dates_per_year = F.count("*") / calendar_days * DAYS_PER_YEAR
    return (
        strategy_returns.groupBy("trade_date")
        .agg(
            F.avg("earning").alias("switching"),
            F.avg("period_return").alias("holding"),
            F.count("*").alias("n_positions"),
            F.collect_set(regime_rule).alias("choices"),
        )
        .groupBy(F.trunc("trade_date", "quarter").alias("quarter_start"))
        .agg(
            F.array_distinct(F.flatten(F.collect_list("choices"))).alias(
                "rule_by_regime"
            ),
            F.count("*").alias("n_days"),
            F.sum("n_positions").alias("n_positions"),
            F.avg("switching").alias("mean_return"),
            sharpe_ratio("switching", periods_per_year=dates_per_year).alias("sharpe"),
            compound_returns("switching").alias("growth"),
            compound_returns("holding").alias("hold_growth"),
        )
        .withColumn("rule_by_regime", F.array_join(F.sort_array("rule_by_regime"), " "))
    )
