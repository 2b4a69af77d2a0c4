"""Backtest strategies on daily closes derived from the bars stored in a lake."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barlake.functions.dates import TimestampLike
from barlake.lake.store import Lake
from barlake.operators.bars import daily_closes
from barlake.operators.joins import Tickers
from barlake.research.backtest import compute_equity_curves, evaluate_strategies
from barlake.research.signals import SignalRule
from barlake.storage import checkpoint_to_storage


@dataclass(frozen=True, eq=False)
class BacktestResult:
    """Daily equity ``curves`` and a one-row ``summary`` for each strategy."""

    curves: DataFrame
    summary: DataFrame


def backtest_lake(
    lake: Lake,
    start: TimestampLike,
    end: TimestampLike,
    strategies: Mapping[str, SignalRule],
    tickers: Tickers | None = None,
) -> BacktestResult:
    """Backtest over the full UTC days ``start`` to ``end``, scanning only those bars, and only once."""
    bars = lake.read_bars(
        start, end, tickers, end_of_day=True, ordered=False, values=["close"]
    )
    closes = checkpoint_to_storage(daily_closes(bars))
    return BacktestResult(
        compute_equity_curves(closes, strategies),
        evaluate_strategies(closes, strategies),
    )
