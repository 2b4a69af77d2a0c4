"""Exact pairwise correlations of daily returns, without materialising a row per ticker pair.

Each pair is correlated over its overlapping dates, so an index cannot prune pairs in advance.
The computation uses blocked matrix multiplication instead. Tickers are hashed into blocks of
bounded size, and each block pair (a *tile*) runs in one task that emits only a few rows per ticker.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.numbers import RATIO_DECIMALS
from barlake.operators.components import with_component_id
from barlake.operators.joins import join_lookup
from barlake.operators.ranking import top_per_group
from barlake.storage import checkpoint_to_storage

# Keeps each matrix in a tile at about 8 MB.
TICKERS_PER_BLOCK = 1_024
_MIN_BLOCKS = 4

# Below this fraction of the sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def build_return_vectors(returns: DataFrame, min_days: int) -> DataFrame:
    """Collect each ticker's ``days`` (since the Unix epoch) and ``returns`` into date-sorted arrays.

    Tickers with constant returns or fewer than ``min_days`` returns are dropped. Array length is
    bounded by the number of calendar days.
    """
    epoch_day = F.unix_date("trade_date")
    observation = F.struct(
        epoch_day.alias("days"), F.col("daily_return").alias("returns")
    )
    return (
        returns.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(observation)).alias("entries"))
        .select("ticker", "entries.days", "entries.returns")
        .where(F.array_size("days") >= min_days)
        .where(F.array_min("returns") < F.array_max("returns"))
    )


def find_top_peers(
    returns: DataFrame,
    n: int = 5,
    min_days: int = 60,
    block_tickers: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Return each ticker's ``n`` most correlated peers, breaking ties alphabetically."""
    schema = "ticker string, peer string, correlation double, n_days bigint"
    candidates = _map_tiles(
        returns,
        lambda tile: _top_peers_in_tile(tile, n),
        schema,
        min_days,
        block_tickers,
    )
    ranked = top_per_group(candidates, ["ticker"], [F.desc("correlation"), "peer"], n)
    return ranked.select("ticker", "position", "peer", "correlation", "n_days")


def find_correlated_groups(
    tickers: DataFrame,
    returns: DataFrame,
    threshold: float = 0.7,
    min_days: int = 60,
    block_tickers: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Group ``tickers`` into connected components, with an edge where correlation >= ``threshold``."""
    schema = "ticker string, peer string, n_links bigint"
    edges = checkpoint_to_storage(
        _map_tiles(
            returns,
            lambda tile: _summarise_tile_edges(tile, threshold),
            schema,
            min_days,
            block_tickers,
        )
    )
    components = checkpoint_to_storage(with_component_id(tickers, edges))
    group_sizes = components.groupBy("leader").agg(F.count("*").alias("group_size"))
    degrees = edges.groupBy("ticker").agg(F.sum("n_links").alias("n_links"))
    enriched = join_lookup(
        join_lookup(components, group_sizes, ["leader"]), degrees, ["ticker"]
    )
    return enriched.fillna({"n_links": 0})


@dataclass(frozen=True)
class _Tile:
    """Correlation matrix of ``tickers`` (rows) against ``peers`` (columns), both sorted by name.

    Undefined correlations are stored as ``-inf``.
    """

    tickers: np.ndarray
    peers: np.ndarray
    correlations: np.ndarray
    shared_days: np.ndarray

    def sides(self) -> Iterator["_Tile"]:
        """Yield this tile and, if its two blocks differ, its transpose."""
        yield self
        if not np.array_equal(self.tickers, self.peers):
            yield _Tile(
                self.peers, self.tickers, self.correlations.T, self.shared_days.T
            )


def replicate_to_tiles(
    vectors: DataFrame, n_tickers: int, block_tickers: int
) -> DataFrame:
    """Hash each row to a ``block`` and replicate it to every ``(left, right)`` tile of that block."""
    n_blocks = max(_MIN_BLOCKS, math.ceil(n_tickers / block_tickers))
    return vectors.select(
        "*",
        F.pmod(F.xxhash64("ticker"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other"),
    ).withColumns(
        {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
    )


def _map_tiles(
    returns: DataFrame,
    reduce_tile: Callable[[_Tile], pd.DataFrame],
    schema: str,
    min_days: int,
    block_tickers: int,
) -> DataFrame:
    vectors = checkpoint_to_storage(build_return_vectors(returns, min_days))
    replicated = replicate_to_tiles(vectors, vectors.count(), block_tickers)

    def process_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ticker")
        left, right = (pdf[pdf["block"] == block] for block in key)
        if left.empty or right.empty:
            return pd.DataFrame()
        return reduce_tile(_correlate_blocks(left, right, min_days))

    return replicated.groupBy("left", "right").applyInPandas(process_tile, schema)


def to_dense_matrix(
    vectors: pd.DataFrame, calendar: np.ndarray, value_col: str = "returns"
) -> np.ndarray:
    """Build a ticker-by-day matrix over the sorted ``calendar``, with NaN for missing values."""
    matrix = np.full((len(vectors), len(calendar)), np.nan)
    for row, days, values in zip(
        matrix, vectors["days"], vectors[value_col], strict=True
    ):
        row[calendar.searchsorted(days)] = values
    return matrix


def _correlate_blocks(left: pd.DataFrame, right: pd.DataFrame, min_days: int) -> _Tile:
    calendar = np.unique(np.concatenate([*left["days"], *right["days"]]))
    raw_x = to_dense_matrix(left, calendar)
    raw_y = to_dense_matrix(right, calendar)
    mask_x, mask_y = ((~np.isnan(raw)).astype(float) for raw in (raw_x, raw_y))
    x, y = (
        np.nan_to_num(raw - np.nanmedian(raw, axis=1)[:, None])
        for raw in (raw_x, raw_y)
    )

    n = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        correlations = (x @ y.T - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)

    tickers = left["ticker"].to_numpy()
    peers = right["ticker"].to_numpy()
    is_valid = (n >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    if np.array_equal(tickers, peers):
        np.fill_diagonal(is_valid, False)
    is_imprecise = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for i, j in np.argwhere(is_valid & is_imprecise):
        correlations[i, j] = _correlate_pair(raw_x[i], raw_y[j])
    is_valid &= np.isfinite(correlations)
    correlations = np.where(is_valid, correlations.round(RATIO_DECIMALS), -np.inf)
    return _Tile(tickers, peers, correlations, n.astype(np.int64))


def _correlate_pair(x: np.ndarray, y: np.ndarray) -> float:
    overlap = ~(np.isnan(x) | np.isnan(y))
    x, y = x[overlap], y[overlap]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def _top_peers_in_tile(tile: _Tile, n: int) -> pd.DataFrame:
    frames = []
    for side in tile.sides():
        top_indices = np.argsort(-side.correlations, axis=1, kind="stable")[:, :n]
        rows = np.indices(top_indices.shape)[0].ravel()
        columns = top_indices.ravel()
        pairs = {
            "ticker": side.tickers[rows],
            "peer": side.peers[columns],
            "correlation": side.correlations[rows, columns],
            "n_days": side.shared_days[rows, columns],
        }
        frames.append(pd.DataFrame(pairs))
    candidates = pd.concat(frames)
    return candidates[np.isfinite(candidates["correlation"])]


def _summarise_tile_edges(tile: _Tile, threshold: float) -> pd.DataFrame:
    """Return each connected ticker with its degree and the smallest ticker in its component.

    This preserves the tile's connected components with one row per ticker, even if the tile is
    fully connected.
    """
    adjacency = tile.correlations >= threshold
    component_ids = {}
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows, columns = _find_connected_component(adjacency, unvisited.argmax())
        unvisited &= ~rows
        members = [*tile.tickers[rows], *tile.peers[columns]]
        component_ids.update(dict.fromkeys(members, min(members)))
    edges = [
        (ticker, component_ids[ticker], degree)
        for side in tile.sides()
        for ticker, degree in zip(
            side.tickers, (side.correlations >= threshold).sum(axis=1)
        )
        if degree
    ]
    return pd.DataFrame(edges, columns=["ticker", "peer", "n_links"])


def _find_connected_component(
    adjacency: np.ndarray, start_row: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the rows and columns reachable from ``start_row`` by breadth-first search."""
    visited_rows, visited_columns = (
        np.zeros(size, dtype=bool) for size in adjacency.shape
    )
    frontier_rows = np.arange(len(visited_rows)) == start_row
    while frontier_rows.any():
        visited_rows |= frontier_rows
        frontier_columns = adjacency[frontier_rows].any(axis=0) & ~visited_columns
        visited_columns |= frontier_columns
        frontier_rows = adjacency[:, frontier_columns].any(axis=1) & ~visited_rows
    return visited_rows, visited_columns
