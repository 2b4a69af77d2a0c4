"""Nearest-neighbour search over price shapes without a full cross join.

Shapes are partitioned into Voronoi cells around sampled pivots. A query first searches its own
cell, which gives an upper bound on the distance to its matches. It then probes only the cells whose
boundary is close enough to contain a better match. Skewed cells are split into bounded-size tiles.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.literals import array_literal
from barlake.learning.lloyd import squared_distances
from barlake.operators.ranking import top_per_group
from barlake.storage import checkpoint_to_storage

SHAPES_PER_CELL = 1_024

# Limits the broadcast pivots to about 3 MB.
_MAX_CELLS = 16_384

# Number of rows compared with all pivots at a time.
_CHUNK_ROWS = 256

_MATCH_SCHEMA = "ticker string, match_ticker string, match_end date, distance double"


def find_similar_shapes(
    shapes: DataFrame,
    n: int = 5,
    reach: float = 0.5,
    cell_shapes: int = SHAPES_PER_CELL,
) -> DataFrame:
    """Find the ``n`` nearest shapes from other tickers for each ticker's latest shape.

    A cell is probed if its boundary is within ``reach`` times the distance of the ``n``-th match
    in the query's own cell. At 1 the search is exact. The offset to a match is rarely perpendicular
    to a boundary, so 0.5 still gives about 99% recall while probing a fraction of the cells.
    """
    n_cells = min(math.ceil(shapes.count() / cell_shapes), _MAX_CELLS)
    pivot_rows = (
        shapes.orderBy(F.xxhash64("ticker", "end_date")).select("shape").take(n_cells)
    )
    pivots = shapes.sparkSession.sparkContext.broadcast(
        np.unique([row.shape for row in pivot_rows], axis=0)
    )
    indexed_df = checkpoint_to_storage(
        shapes.withColumn("cell", _make_nearest_cell_udf(pivots)("shape"))
    )
    tile_size = 2 * cell_shapes
    n_shape_parts = _parts_per_cell(indexed_df, tile_size)

    def search(queries: DataFrame) -> DataFrame:
        return _search_cells(
            indexed_df, n_shape_parts, queries, _parts_per_cell(queries, tile_size), n
        )

    def select_top_matches(matches: DataFrame) -> DataFrame:
        return top_per_group(
            matches, ["ticker"], ["distance", "match_ticker", "match_end"], n
        )

    queries = indexed_df.where("is_latest")
    same_cell_matches = checkpoint_to_storage(select_top_matches(search(queries)))
    radii = same_cell_matches.where(F.col("position") == n).select("ticker", "distance")
    radius = F.coalesce(reach * F.col("distance"), F.lit(math.inf))
    probes = checkpoint_to_storage(
        queries.join(radii, "ticker", "left")
        .withColumn(
            "cell", F.explode(_make_cells_within_udf(pivots)("shape", "cell", radius))
        )
        .select(*indexed_df.columns)
    )
    top_matches = select_top_matches(
        same_cell_matches.drop("position").unionByName(search(probes))
    )
    return top_matches.select(
        "ticker", "position", "match_ticker", "match_end", "distance"
    )


def _stack_in_chunks(shapes: pd.Series) -> list[np.ndarray]:
    return [
        np.stack(shapes[i : i + _CHUNK_ROWS])
        for i in range(0, len(shapes), _CHUNK_ROWS)
    ]


def _make_nearest_cell_udf(pivots: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf("int")
    def nearest_cell(shapes: pd.Series) -> pd.Series:
        cells = [
            squared_distances(chunk, pivots.value).argmin(axis=1)
            for chunk in _stack_in_chunks(shapes)
        ]
        return pd.Series(np.concatenate(cells))

    return nearest_cell


def _make_cells_within_udf(pivots: Broadcast) -> Callable[..., Column]:
    def find_probe_cells(shape: np.ndarray, cell: int, radius: float) -> np.ndarray:
        """Return the other cells whose boundary with ``cell`` is within ``radius`` of ``shape``.

        The boundary between two cells is the hyperplane halfway between their pivots.
        """
        shape_and_pivot = np.stack([shape, pivots.value[cell]])
        shape_sq_dists, pivot_sq_dists = squared_distances(
            shape_and_pivot, pivots.value
        )
        other_cells = np.delete(np.arange(len(shape_sq_dists)), cell)
        pivot_dists = np.sqrt(pivot_sq_dists[other_cells]).clip(min=np.finfo(float).eps)
        return other_cells[
            (shape_sq_dists[other_cells] - shape_sq_dists[cell]) / (2 * pivot_dists)
            <= radius
        ]

    @F.pandas_udf("array<int>")
    def cells_within(
        shapes: pd.Series, cells: pd.Series, radii: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(find_probe_cells, shapes, cells, radii)))

    return cells_within


def _parts_per_cell(df: DataFrame, rows_per_part: int) -> Column:
    """Return the number of parts to split each cell into. Collects one row count per cell."""
    counts = dict(df.groupBy("cell").count().collect())
    cells = range(max(counts, default=0) + 1)
    n_parts = [math.ceil(counts.get(cell, 0) / rows_per_part) for cell in cells]
    return F.zeroifnull(F.get(array_literal(n_parts, "int"), "cell"))


def _search_cells(
    shapes: DataFrame,
    n_shape_parts: Column,
    queries: DataFrame,
    n_query_parts: Column,
    n: int,
) -> DataFrame:
    """Search each cell as a block nested-loop join, with one tile per query part and shape part."""

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ):
        return df.where(n_replicas > 0).select(
            "cell",
            F.pmod(F.xxhash64("ticker", "end_date"), n_salts)
            .cast("int")
            .alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
            F.lit(salt_col == "query_part").alias("is_query"),
            "ticker",
            "end_date",
            "shape",
        )

    tiles = salt_and_replicate(
        queries, "query_part", n_query_parts, "shape_part", n_shape_parts
    ).unionByName(
        salt_and_replicate(
            shapes, "shape_part", n_shape_parts, "query_part", n_query_parts
        )
    )
    return tiles.groupBy("cell", "query_part", "shape_part").applyInPandas(
        lambda tile: _search_tile(tile, n), _MATCH_SCHEMA
    )


def _search_tile(tile: pd.DataFrame, n: int) -> pd.DataFrame:
    tile = tile.sort_values(["ticker", "end_date"])
    tile["code"] = tile["ticker"].factorize()[0]
    queries = tile[tile["is_query"]]
    shapes = tile[~tile["is_query"]]
    if queries.empty or shapes.empty:
        return pd.DataFrame()
    query_vectors = np.stack(queries["shape"])
    shape_vectors = np.stack(shapes["shape"])
    distances = squared_distances(query_vectors, shape_vectors)
    distances[np.equal.outer(queries["code"].to_numpy(), shapes["code"].to_numpy())] = (
        np.inf
    )
    top_n = distances.argpartition(min(n, len(shapes)) - 1, axis=1)[:, :n]
    query_idx, top_n_idx = np.nonzero(
        np.isfinite(np.take_along_axis(distances, top_n, axis=1))
    )
    match_idx = top_n[query_idx, top_n_idx]
    return pd.DataFrame(
        {
            "ticker": queries["ticker"].to_numpy()[query_idx],
            "match_ticker": shapes["ticker"].to_numpy()[match_idx],
            "match_end": shapes["end_date"].to_numpy()[match_idx],
            "distance": np.linalg.norm(
                query_vectors[query_idx] - shape_vectors[match_idx], axis=1
            ),
        }
    )
