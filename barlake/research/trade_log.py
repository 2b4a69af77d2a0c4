"""Round-trip trades for a long-only rule with stop-loss, profit-target and time-limit exits.

A trade's exit depends only on the bars after its signal, so a window computes a candidate trade
for every signal. Only trade selection is sequential: a candidate is taken if the previous trade
has exited. Tickers that are split into segments run this selection in parallel. A trade carried
over from an earlier segment can overlap only a segment's first few candidates, so each segment
computes its final exit time starting from each of those. Running the same selection over these
few rows then determines the actual first trade of every segment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.numbers import RATIO_DECIMALS, round_ratio
from barlake.operators.series import SEGMENT_KEY, Series
from barlake.research.signals import SignalRule
from barlake.schemas import PRICE_COLUMNS
from barlake.storage import checkpoint_to_storage


@dataclass(frozen=True)
class ExitRules:
    """Sell at ``stop`` or ``target`` times the entry price, or after holding ``max_bars`` bars."""

    stop: float = 0.95
    target: float = 1.1
    max_bars: int = 40

    def __post_init__(self) -> None:
        if not 0 <= self.stop < 1 < self.target or self.max_bars < 1:
            raise ValueError(
                f"expected 0 <= stop < 1 < target and a positive max_bars: {self}"
            )


def round_trips(
    bars: Series, entry_rule: SignalRule, exit_rules: ExitRules = ExitRules()
) -> DataFrame:
    """Return one row per trade, entering at the next open after a signal of 1 unless already long.

    From the entry bar on, the trade exits for the first ``reason`` that applies, in this order:
    ``stop``, ``target``, ``time``, ``end`` (no more bars). The first two fill at their price level,
    or at the open if it gaps past that level. The last two fill at the close.
    """

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        bar = F.struct(F.unix_micros(bars.order).alias("time"), *PRICE_COLUMNS)
        next_bars = F.collect_list(bar).over(window.rowsBetween(1, exit_rules.max_bars))
        return {**entry_rule.indicators(window), "ahead": next_bars}

    def build_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
        return _simulate_candidate_trades(
            df.where((entry_rule.signal() == 1) & (F.size("ahead") > 0)),
            key,
            exit_rules,
        )

    def select_by_ticker(unsplit_df: DataFrame) -> DataFrame:
        return _select_trades_per_group(
            build_candidates(unsplit_df, ["ticker"]),
            ["ticker"],
            _select_non_overlapping_trades,
        )

    def select_by_segment(segmented_df: DataFrame) -> DataFrame:
        candidates = checkpoint_to_storage(build_candidates(segmented_df, SEGMENT_KEY))
        possible_starts = _select_trades_per_group(
            candidates,
            SEGMENT_KEY,
            partial(_resolve_final_exit_times, n=exit_rules.max_bars),
        )
        starts = _select_trades_per_group(
            possible_starts, ["ticker"], _select_non_overlapping_trades
        )
        starts = starts.select(*SEGMENT_KEY, F.col("entry_time").alias("start"))
        eligible = candidates.join(starts, list(SEGMENT_KEY)).where(
            F.col("entry_time") >= F.col("start")
        )
        return _select_trades_per_group(
            eligible, SEGMENT_KEY, _select_non_overlapping_trades
        )

    with_indicators = bars.rolling(
        window_columns, before=entry_rule.history, after=exit_rules.max_bars
    )
    timestamp_columns = {
        name: F.timestamp_micros(name) for name in ("entry_time", "exit_time")
    }
    return with_indicators.apply(select_by_ticker, select_by_segment).withColumns(
        timestamp_columns
    )


def _simulate_candidate_trades(
    signals: DataFrame, key: Sequence[str], exit_rules: ExitRules
) -> DataFrame:
    """Simulate one trade per signal from the subsequent bars in its ``ahead`` column."""
    entry_bar = F.get("ahead", 0)
    exit_bar = F.get("ahead", F.col("n_bars") - 1)

    def hits_stop(bar: Column) -> Column:
        return round_ratio(bar.low / entry_bar.open) <= round(
            exit_rules.stop, RATIO_DECIMALS
        )

    def hits_target(bar: Column) -> Column:
        return round_ratio(bar.high / entry_bar.open) >= round(
            exit_rules.target, RATIO_DECIMALS
        )

    hit_offsets = F.transform(
        "ahead", lambda bar, i: F.when(hits_stop(bar) | hits_target(bar), i + 1)
    )
    reason = (
        F.when(hits_stop(exit_bar), "stop")
        .when(hits_target(exit_bar), "target")
        .when(F.col("n_bars") == exit_rules.max_bars, "time")
        .otherwise("end")
    )
    exit_price = (
        F.when(
            hits_stop(exit_bar),
            F.least(exit_bar.open, exit_rules.stop * entry_bar.open),
        )
        .when(
            hits_target(exit_bar),
            F.greatest(exit_bar.open, exit_rules.target * entry_bar.open),
        )
        .otherwise(exit_bar.close)
    )
    return signals.withColumn(
        "n_bars", F.coalesce(F.array_min(hit_offsets), F.size("ahead"))
    ).select(
        *key,
        entry_bar.time.alias("entry_time"),
        exit_bar.time.alias("exit_time"),
        entry_bar.open.alias("entry_price"),
        exit_price.alias("exit_price"),
        reason.alias("reason"),
        "n_bars",
    )


def _select_trades_per_group(
    trades: DataFrame, key: Sequence[str], selector: Callable
) -> DataFrame:
    """Call ``selector`` with each group's trades, sorted by entry time, and their successors.

    A trade's successor is the index of the first trade that enters after it exits.
    """

    def process_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("entry_time")
        entry_times, exit_times = (
            group[name].to_numpy() for name in ("entry_time", "exit_time")
        )
        return selector(
            group, np.searchsorted(entry_times, exit_times, side="right").tolist()
        )

    return trades.groupBy(*key).applyInArrow(
        process_group, trades.schema.simpleString()
    )


def _select_non_overlapping_trades(trades: pa.Table, successors: list[int]) -> pa.Table:
    indices = [0]
    while successors[indices[-1]] < len(trades):
        indices.append(successors[indices[-1]])
    return trades.take(indices)


def _resolve_final_exit_times(
    trades: pa.Table, successors: list[int], n: int
) -> pa.Table:
    """Return the first ``n`` trades, each with the final ``exit_time`` of its successor chain."""
    final_indices = list(range(len(trades)))
    for i in reversed(range(len(trades))):
        if successors[i] < len(trades):
            final_indices[i] = final_indices[successors[i]]
    column_index = trades.schema.get_field_index("exit_time")
    return trades[:n].set_column(
        column_index, "exit_time", trades["exit_time"].take(final_indices[:n])
    )
