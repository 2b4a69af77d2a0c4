"""Distance-based pairs trading with a quarterly walk-forward backtest.

Follows Gatev, Goetzmann and Rouwenhorst, "Pairs Trading" (2006). A pair's *spread* is the log ratio
of its closes on overlapping dates. Tickers are paired by the lowest standard deviation of the
spread over the preceding quarters, and a wide spread is then traded for mean reversion.

Overlapping dates differ for every pair, so pairs cannot be pruned in advance. As with correlations,
the search uses blocked matrix multiplication: each task has bounded size and emits one row per ticker.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import quarter_index
from barlake.functions.numbers import RATIO_DECIMALS, round_ratio
from barlake.operators.joins import join_lookup
from barlake.research.correlation import (
    TICKERS_PER_BLOCK,
    to_dense_matrix,
    replicate_to_tiles,
)
from barlake.schemas import DOUBLE, INT, LONG, STRING, record
from barlake.storage import checkpoint_to_storage

# At or below this spread standard deviation, two tickers are treated as duplicate price series.
_MIN_DEVIATION = 1e-6

# Upper bound on the error of a one-pass variance, as a fraction of the sum of squares.
_RELATIVE_ERROR = 1e-12
_ROUNDING_TOLERANCE = 10.0**-RATIO_DECIMALS

_PAIR_KEY = ["quarter", "ticker_a", "ticker_b"]
_PARTNER_SCHEMA = record(quarter=INT, ticker=STRING, partner=STRING, deviation=DOUBLE)
_TRADING_STATE_SCHEMA = record(
    position=INT, n_trades=LONG, growth=DOUBLE, close_a=DOUBLE, close_b=DOUBLE
)


@dataclass(frozen=True)
class PairsRule:
    """Formation and trading parameters for the pairs strategy.

    A pair needs ``min_days`` overlapping dates in the preceding ``formation_quarters`` to be traded.
    A position opens when the spread is more than ``entry`` standard deviations from its formation
    mean, and closes when the spread reverts to that mean or the quarter ends.
    """

    formation_quarters: int = 2
    entry: float = 2.0
    min_days: int = 60

    def __post_init__(self) -> None:
        if self.formation_quarters < 1 or self.entry < 0 or self.min_days < 2:
            raise ValueError(
                f"expected a quarter, two days and no negative entry, got {self}"
            )


def backtest_pairs(
    closes: DataFrame, rule: PairsRule, block_tickers: int = TICKERS_PER_BLOCK
) -> DataFrame:
    """Backtest pairs of mutual nearest neighbours, returning one row per quarter and pair.

    Ties are broken alphabetically. ``deviation`` is the spread's standard deviation in the formation
    period. Capital is split equally between the legs, ``growth`` compounds over the ``n_days``
    overlapping trading dates, and ``n_trades`` counts the positions opened.
    """
    quarter_closes = checkpoint_to_storage(
        _explode_to_quarters(closes, rule.formation_quarters)
    )
    pairs = find_mutual_partners(
        quarter_closes.where("is_formation"), rule.min_days, block_tickers
    )
    leg_a, leg_b = (
        quarter_closes.withColumnsRenamed(
            {"ticker": f"ticker_{leg}", "close": f"close_{leg}"}
        )
        for leg in "ab"
    )
    pair_closes = pairs.join(leg_a, ["quarter", "ticker_a"]).join(
        leg_b, ["quarter", "ticker_b", "trade_date", "is_formation"]
    )
    spread = F.when(F.col("is_formation"), F.log(F.col("close_a") / F.col("close_b")))
    trading_day = F.when(
        ~F.col("is_formation"), F.struct("trade_date", "close_a", "close_b")
    )
    pair_stats = pair_closes.groupBy(*_PAIR_KEY).agg(
        F.avg(spread).alias("mean"),
        F.stddev_samp(spread).alias("deviation"),
        F.sort_array(F.collect_list(trading_day)).alias("days"),
    )
    return pair_stats.withColumn(
        "book", _simulate_pair_trades(F.col("days"), rule.entry)
    ).select(
        F.expr("make_date(quarter DIV 4, quarter % 4 * 3 + 1, 1)").alias(
            "quarter_start"
        ),
        "ticker_a",
        "ticker_b",
        "deviation",
        F.size("days").cast("long").alias("n_days"),
        "book.n_trades",
        "book.growth",
    )


def find_mutual_partners(
    formation_closes: DataFrame, min_days: int, block_tickers: int
) -> DataFrame:
    """Find mutual nearest neighbours by spread deviation per ``quarter``, with ``ticker_a < ticker_b``."""
    observation = F.struct(
        F.unix_date("trade_date").alias("days"), F.log("close").alias("levels")
    )
    vectors = checkpoint_to_storage(
        formation_closes.groupBy("quarter", "ticker")
        .agg(F.sort_array(F.collect_list(observation)).alias("entries"))
        .select("quarter", "ticker", "entries.days", "entries.levels")
        .where(F.size("days") >= min_days)
    )
    n_tickers = vectors.groupBy("quarter").count().agg(F.max("count")).first()[0] or 0

    def search_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        quarter, *blocks = key
        left, right = (
            pdf[pdf["block"] == block].sort_values("ticker") for block in blocks
        )
        matches = (
            []
            if left.empty or right.empty
            else _find_closest_in_tile(left, right, min_days)
        )
        return pd.DataFrame(
            [(quarter, *row) for row in matches], columns=_PARTNER_SCHEMA.names
        )

    tiles = replicate_to_tiles(vectors, n_tickers, block_tickers).groupBy(
        "quarter", "left", "right"
    )
    sorted_pair = F.least("ticker", "partner"), F.greatest("ticker", "partner")
    return (
        tiles.applyInPandas(search_tile, _PARTNER_SCHEMA)
        .groupBy("quarter", "ticker")
        .agg(F.min(F.struct("deviation", "partner"))["partner"].alias("partner"))
        .groupBy(
            "quarter",
            sorted_pair[0].alias("ticker_a"),
            sorted_pair[1].alias("ticker_b"),
        )
        .count()
        .where(F.col("count") == 2)
        .drop("count")
    )


def _explode_to_quarters(closes: DataFrame, formation_quarters: int) -> DataFrame:
    """Replicate each close to its own ``quarter`` and to later quarters that use it for formation.

    Quarters with no closes of their own are dropped.
    """
    closes = checkpoint_to_storage(closes)
    trade_quarter = quarter_index("trade_date")
    exploded = closes.withColumn(
        "quarter",
        F.explode(F.sequence(trade_quarter, trade_quarter + formation_quarters)),
    )
    quarters = closes.select(trade_quarter.alias("quarter")).distinct()
    quarter_closes = join_lookup(
        exploded, F.broadcast(quarters), ["quarter"], "left_semi"
    )
    return quarter_closes.withColumn("is_formation", F.col("quarter") > trade_quarter)


def _simulate_pair_trades(days: Column, entry_threshold: float) -> Column:
    """Fold over a pair's days in order: accrue the return, then apply the exit and entry rules."""

    def update_state(state: Column, day: Column) -> Column:
        z_score = round_ratio(
            (F.log(day["close_a"] / day["close_b"]) - F.col("mean"))
            / F.col("deviation")
        )
        return_diff = (
            day["close_a"] / state["close_a"] - day["close_b"] / state["close_b"]
        )
        daily_return = F.when(
            state["position"] != 0, state["position"] * return_diff / 2
        ).otherwise(0)
        held_position = F.when(
            state["position"] * z_score < 0, state["position"]
        ).otherwise(0)
        should_open = (held_position == 0) & (F.abs(z_score) > entry_threshold)
        return F.struct(
            F.when(should_open, -F.signum(z_score)).otherwise(held_position),
            state["n_trades"] + should_open.cast("int"),
            state["growth"] * F.greatest(1 + daily_return, F.lit(0)),
            day["close_a"],
            day["close_b"],
        ).cast(_TRADING_STATE_SCHEMA)

    return F.aggregate(
        days,
        F.expr("struct(0, 0, 1, NULL, NULL)").cast(_TRADING_STATE_SCHEMA),
        update_state,
    )


def _find_closest_in_tile(
    left: pd.DataFrame, right: pd.DataFrame, min_days: int
) -> list[tuple]:
    """Return each ticker's closest partner in the opposite block, with their rounded spread deviation."""
    calendar = np.unique(np.concatenate([*left["days"], *right["days"]]))
    x, y = (to_dense_matrix(block, calendar, "levels") for block in (left, right))
    tickers_x = left["ticker"].to_numpy()
    tickers_y = right["ticker"].to_numpy()
    lower_bounds, upper_bounds = _deviation_bounds(x, y, min_days)
    sides = [(tickers_x, x, tickers_y, y, lower_bounds, upper_bounds)]
    if np.array_equal(tickers_x, tickers_y):
        np.fill_diagonal(upper_bounds, 0)
    else:
        sides.append((tickers_y, y, tickers_x, x, lower_bounds.T, upper_bounds.T))
    return [row for side in sides for row in _select_best_partners(*side)]


def _deviation_bounds(x: np.ndarray, y: np.ndarray, min_days: int) -> list[np.ndarray]:
    """Return lower and upper bounds on each pair's spread deviation; zero if it has too few dates."""
    mask_x, mask_y = ((~np.isnan(log_prices)).astype(float) for log_prices in (x, y))
    x, y = (
        np.nan_to_num(log_prices - np.nanmedian(log_prices, axis=1)[:, None])
        for log_prices in (x, y)
    )
    n = mask_x @ mask_y.T
    sum_sq = (x * x) @ mask_y.T + mask_x @ (y * y).T
    spread_sum = x @ mask_y.T - mask_x @ y.T
    n[n < min_days] = np.inf
    sq_dev = sum_sq - 2 * x @ y.T - spread_sum**2 / n
    max_error = _RELATIVE_ERROR * sum_sq
    return [
        np.sqrt(np.maximum(sq_dev + sign * max_error, 0) / (n - 1)) for sign in (-1, 1)
    ]


def _select_best_partners(
    tickers: np.ndarray,
    log_prices: np.ndarray,
    partner_tickers: np.ndarray,
    partner_log_prices: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> list[tuple]:
    """Prune candidates using the bounds, then pick each ticker's partner by exact spread deviation."""
    cutoff = np.where(
        lower_bounds > _MIN_DEVIATION + _ROUNDING_TOLERANCE, upper_bounds, np.inf
    ).min(axis=1, keepdims=True)
    is_candidate = (upper_bounds > _MIN_DEVIATION) & (
        lower_bounds <= cutoff + _ROUNDING_TOLERANCE
    )
    matches = []
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        spreads = log_prices[row] - partner_log_prices[is_candidate[row]]
        deviations = np.nanstd(spreads, axis=1, ddof=1).round(RATIO_DECIMALS)
        deviations[deviations <= _MIN_DEVIATION] = np.inf
        if np.isfinite(best_deviation := deviations.min()):
            matches.append(
                (
                    tickers[row],
                    partner_tickers[is_candidate[row]][deviations.argmin()],
                    best_deviation,
                )
            )
    return matches
