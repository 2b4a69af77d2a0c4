"""Common factors in daily returns: leading singular vectors of the ticker-by-date matrix.

The matrix stays distributed, partitioned by ticker. Only its products with a block of date-indexed
vectors are aggregated and collected, and their size is independent of the number of tickers.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.research.correlation import to_dense_matrix, build_return_vectors
from barlake.storage import checkpoint_to_storage

# Up to this many dates, the full date-by-date Gram matrix (at most 8 MB) is computed in one pass.
MAX_DIRECT_SOLVE_DATES = 1_024

_KRYLOV_BLOCK_SIZE = 32
_RESIDUAL_TOLERANCE = 1e-10
_CHUNK_ROWS = 1_024


def compute_explained_variance(
    returns: DataFrame,
    n_factors: int = 3,
    min_returns: int = 60,
    direct_dates: int = MAX_DIRECT_SOLVE_DATES,
) -> DataFrame:
    """Return each ticker's fraction of variance explained by the first factor and by all factors.

    Each ticker's returns are centred, zero-filled on missing dates, and scaled to unit norm.
    """
    vectors = checkpoint_to_storage(build_return_vectors(returns, min_returns))
    days = vectors.select(F.explode("days")).distinct().collect()
    calendar = np.sort([day for (day,) in days])
    factors = (
        _top_eigenvectors(vectors, calendar, n_factors, direct_dates) if days else None
    )

    def compute_variance_ratios(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for rows, matrix in _iter_normalised_rows(batches, calendar):
            squared_loadings = (matrix @ factors) ** 2
            yield rows[["ticker"]].assign(
                n_returns=rows["days"].map(len),
                first_share=squared_loadings[:, 0],
                explained_share=squared_loadings.sum(axis=1),
            )

    schema = (
        "ticker string, n_returns bigint, first_share double, explained_share double"
    )
    return vectors.mapInPandas(compute_variance_ratios, schema)


def _iter_normalised_rows(
    batches: Iterator[pd.DataFrame], calendar: np.ndarray
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            rows = batch.iloc[start : start + _CHUNK_ROWS]
            matrix = to_dense_matrix(rows, calendar)
            centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
            yield rows, centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _top_eigenvectors(
    vectors: DataFrame, calendar: np.ndarray, n: int, direct_dates: int
) -> np.ndarray:
    """Compute the Gram matrix's top ``n`` eigenvectors by block Krylov iteration.

    The basis is extended with the residuals until the first ``n`` Ritz vectors converge.
    """
    n_dates = len(calendar)
    if n_dates <= direct_dates:
        block = np.eye(n_dates)
    else:
        block = np.random.default_rng(0).standard_normal(
            (n_dates, n + _KRYLOV_BLOCK_SIZE)
        )
    basis = np.empty((n_dates, 0))
    gram_products = np.empty((n_dates, 0))
    while True:
        new_basis = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, new_basis])
        gram_products = np.hstack(
            [gram_products, _multiply_gram_matrix(vectors, calendar, new_basis)]
        )
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_products)
        top_indices = np.argsort(-eigvals)[: n + _KRYLOV_BLOCK_SIZE]
        ritz_vectors = basis @ eigvecs[:, top_indices]
        block = (
            gram_products @ eigvecs[:, top_indices]
            - ritz_vectors * eigvals[top_indices]
        )
        if (
            basis.shape[1] == n_dates
            or np.linalg.norm(block[:, :n]) <= _RESIDUAL_TOLERANCE * eigvals.max()
        ):
            return ritz_vectors[:, :n]


def _multiply_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ block`` for the ticker-by-date matrix ``A``."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(
            matrix.T @ (matrix @ block)
            for _, matrix in _iter_normalised_rows(batches, calendar)
        )
        yield pd.DataFrame(
            {"cell": np.arange(np.size(total)), "value": np.ravel(total)}
        )

    sums = (
        vectors.mapInPandas(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    return sums.sort_by("cell")["value"].to_numpy().reshape(block.shape)
