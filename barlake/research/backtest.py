"""Backtests of equal-weighted strategies.

Each row's strategy return is the *previous* row's signal times the current return, which avoids
look-ahead bias. All rules are evaluated in a single pass over the closes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.dates import quarter_index, utc_month_start
from barlake.functions.numbers import round_ratio, sum_or_zero
from barlake.operators.bars import daily_series, lagged_return
from barlake.operators.series import Series, cumulative_window
from barlake.research.performance import annualise_growth, sharpe_ratio
from barlake.research.signals import Momentum, MovingAverageCrossover, SignalRule


def with_strategy_returns(
    closes: Series, rules: Sequence[SignalRule], tradable: str | None = None
) -> DataFrame:
    """Add ``period_return`` and the following columns for the rule at each index ``i``:

    - ``signal_i``, and ``position_i``, which is the previous row's signal;
    - ``traded_i``, the absolute change in position from the previous row;
    - ``earning_i``, the strategy return (position times period return).

    Period and strategy returns are null on a ticker's first row. If ``tradable`` names a boolean
    column, they are also null wherever that column is not true on the previous row.
    """

    def build_indicator_columns(window: WindowSpec) -> dict[str, Column]:
        indicators = {
            name: expr
            for rule in rules
            for name, expr in rule.indicators(window).items()
        }
        was_tradable = F.lag(tradable).over(window) if tradable else F.lit(True)
        return {
            "period_return": F.when(was_tradable, lagged_return(window)),
            **indicators,
        }

    def build_position_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for i, rule in enumerate(rules):
            signal = rule.signal()
            columns[f"signal_{i}"] = signal
            columns[f"position_{i}"] = position = F.lag(signal).over(window)
            columns[f"traded_{i}"] = F.abs(position - F.lag(signal, 2, 0).over(window))
            columns[f"earning_{i}"] = position * F.col("period_return")
        return columns

    max_lookback = max(rule.history for rule in rules)
    return closes.rolling(
        build_indicator_columns, build_position_columns, before=max_lookback + 2
    ).frame


def _aggregate_portfolio_returns(
    closes: Series, rules: Sequence[SignalRule], tradable: str | None = None
) -> DataFrame:
    """Aggregate tickers into each rule's mean return, turnover and signal changes per period."""
    agg_exprs = [F.count("period_return").alias("n_tickers")]
    for i in range(len(rules)):
        signal_changed = F.col(f"signal_{i}") != F.col(f"position_{i}")
        agg_exprs.append(F.avg(f"earning_{i}").alias(f"return_{i}"))
        agg_exprs.append(F.avg(f"traded_{i}").alias(f"turnover_{i}"))
        agg_exprs.append(F.count_if(signal_changed).alias(f"switches_{i}"))
    return (
        with_strategy_returns(closes, rules, tradable)
        .groupBy(closes.order)
        .agg(*agg_exprs)
    )


def compound_returns(return_col: str) -> Column:
    """Compound period returns into a growth factor. Losses are capped at 100%."""
    growth_factor = 1 + F.col(return_col)
    return F.product(F.when(growth_factor < 0, 0.0).otherwise(growth_factor))


def monthly_performance(closes: Series, rule: SignalRule) -> DataFrame:
    """Compute a rule's period count, mean return and growth factor for each UTC month."""
    return (
        _aggregate_portfolio_returns(closes, [rule])
        .where(F.col("return_0").isNotNull())
        .groupBy(utc_month_start(closes.order).alias("month_start"))
        .agg(
            F.count("*").alias("n_steps"),
            F.avg("return_0").alias("mean_return"),
            compound_returns("return_0").alias("growth"),
        )
    )


def _compute_wide_equity_curves(
    closes: DataFrame, rules: Sequence[SignalRule], tradable: str | None
) -> DataFrame:
    """Return daily returns with each rule's equity ``value_i`` and running ``peak_i``, based at 1."""
    # The unpartitioned window is safe: after aggregation there is only one row per date.
    running_window = cumulative_window(Window.orderBy("trade_date"))
    rule_indexes = range(len(rules))
    peak_columns = {
        f"peak_{i}": F.greatest(F.max(f"value_{i}").over(running_window), F.lit(1))
        for i in rule_indexes
    }
    return (
        _aggregate_portfolio_returns(daily_series(closes), rules, tradable)
        .withColumns(
            {
                f"value_{i}": compound_returns(f"return_{i}").over(running_window)
                for i in rule_indexes
            }
        )
        .withColumns(peak_columns)
    )


def compute_equity_curves(
    closes: DataFrame, strategies: Mapping[str, SignalRule]
) -> DataFrame:
    """Return the ticker count, growth factor, equity and running peak per strategy and date.

    Dates on which no ticker has a return are omitted.
    """
    strategy_structs = [
        F.struct(
            F.lit(name).alias("strategy"),
            "trade_date",
            "n_tickers",
            F.greatest(1 + F.col(f"return_{i}"), F.lit(0.0)).alias("growth"),
            F.col(f"value_{i}").alias("value"),
            F.col(f"peak_{i}").alias("peak"),
        )
        for i, name in enumerate(strategies)
    ]
    equity_curves = _compute_wide_equity_curves(closes, list(strategies.values()), None)
    return equity_curves.where(F.col("n_tickers") > 0).select(
        F.inline(F.array(*strategy_structs))
    )


def evaluate_strategies(
    closes: DataFrame, strategies: Mapping[str, SignalRule], tradable: str | None = None
) -> DataFrame:
    """Compute each strategy's final value, Sharpe ratio, maximum drawdown and CAGR on daily closes.

    If ``tradable`` names a boolean column, positions are taken only at closes where it is true.
    """
    equity_curves = _compute_wide_equity_curves(
        closes, list(strategies.values()), tradable
    )
    elapsed_days = F.datediff(F.max("trade_date"), F.min("trade_date"))

    def build_report_struct(i: int, name: str) -> Column:
        return_col = f"return_{i}"
        drawdown = F.col(f"value_{i}") / F.col(f"peak_{i}") - 1
        return F.struct(
            F.lit(name).alias("strategy"),
            F.count(return_col).alias("n_days"),
            compound_returns(return_col).alias("final_value"),
            sharpe_ratio(return_col).alias("sharpe"),
            F.min(drawdown).alias("max_drawdown"),
            annualise_growth(compound_returns(return_col), elapsed_days).alias("cagr"),
        )

    return _aggregate_to_report_rows(
        equity_curves,
        [build_report_struct(i, name) for i, name in enumerate(strategies)],
    )


def sweep_crossovers(
    closes: DataFrame, fast_periods: Sequence[int], slow_periods: Sequence[int]
) -> DataFrame:
    """Compute mean daily return, Sharpe ratio and signal changes for every fast/slow period pair."""
    rules = [
        MovingAverageCrossover(fast, slow)
        for fast in fast_periods
        for slow in slow_periods
    ]
    report_structs = [
        F.struct(
            F.lit(rule.fast).alias("fast"),
            F.lit(rule.slow).alias("slow"),
            F.count(f"return_{i}").alias("n_days"),
            F.avg(f"return_{i}").alias("mean_return"),
            sharpe_ratio(f"return_{i}").alias("sharpe"),
            sum_or_zero(f"switches_{i}").alias("n_switches"),
        )
        for i, rule in enumerate(rules)
    ]
    return _aggregate_to_report_rows(
        _aggregate_portfolio_returns(daily_series(closes), rules), report_structs
    )


def evaluate_net_of_costs(
    closes: DataFrame, strategies: Mapping[str, SignalRule], costs_bps: Sequence[int]
) -> DataFrame:
    """Evaluate daily strategies net of a transaction cost, in basis points, on each position change.

    Reversing from short to long is charged twice. Rebalancing to equal weights is not charged.
    """
    strategy_structs = [
        F.struct(
            F.lit(name).alias("strategy"),
            F.col(f"return_{i}").alias("gross"),
            F.col(f"turnover_{i}").alias("turnover"),
        )
        for i, name in enumerate(strategies)
    ]
    return (
        _aggregate_portfolio_returns(daily_series(closes), list(strategies.values()))
        .select(F.inline(F.array(*strategy_structs)))
        .dropna()
        .withColumn("cost_bps", F.explode(F.lit(list(costs_bps))))
        .withColumn(
            "net", F.col("gross") - F.col("turnover") * F.col("cost_bps") / 10_000
        )
        .groupBy("strategy", "cost_bps")
        .agg(
            F.avg("turnover").alias("daily_turnover"),
            F.avg("net").alias("mean_return"),
            sharpe_ratio("net").alias("sharpe"),
            compound_returns("net").alias("final_value"),
        )
    )


def _aggregate_to_report_rows(
    portfolio_returns: DataFrame, report_structs: Sequence[Column]
) -> DataFrame:
    return portfolio_returns.agg(F.array(*report_structs).alias("reports")).select(
        F.inline("reports")
    )


def select_lookbacks_walk_forward(
    closes: DataFrame,
    lookbacks: Sequence[int] = (5, 10, 20, 60),
    train_quarters: int = 2,
    min_train_returns: int = 20,
) -> DataFrame:
    """Select the momentum lookback with the highest training return for each ticker and quarter.

    Both scores are 1 plus a sum of strategy returns: ``train_score`` over the preceding
    ``train_quarters`` and ``test_score`` over the quarter itself. Ties go to the shortest lookback.
    """
    quarterly_returns = (
        with_strategy_returns(
            daily_series(closes), [Momentum(lookback) for lookback in lookbacks]
        )
        .where(F.col("period_return").isNotNull())
        .groupBy("ticker", F.trunc("trade_date", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("n_test"),
            *[
                F.sum(f"earning_{i}").alias(f"earned_{i}")
                for i in range(len(lookbacks))
            ],
        )
        .withColumn("quarter", quarter_index("quarter_start"))
    )
    train_window = (
        Window.partitionBy("ticker")
        .orderBy("quarter")
        .rangeBetween(-train_quarters, -1)
    )
    candidates = [
        F.struct(
            (-round_ratio(F.sum(f"earned_{i}").over(train_window))).alias("train_loss"),
            F.lit(lookback).alias("lookback"),
            F.col(f"earned_{i}").alias("test_gain"),
        )
        for i, lookback in enumerate(lookbacks)
    ]
    best_lookbacks = quarterly_returns.withColumns(
        {
            "best": F.array_min(F.array(*candidates)),
            "n_train": F.sum("n_test").over(train_window),
        }
    )
    return best_lookbacks.where(F.col("n_train") >= min_train_returns).select(
        "ticker",
        "quarter_start",
        "best.lookback",
        (1 - F.col("best.train_loss")).alias("train_score"),
        (1 + F.col("best.test_gain")).alias("test_score"),
        "n_test",
    )
