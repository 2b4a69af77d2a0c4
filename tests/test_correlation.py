"""Tests for tiled correlations and common factors, checked against dense computations."""

import numpy as np
import pytest

from barlake.learning.factors import compute_explained_variance
from barlake.operators.bars import daily_returns
from barlake.plans import inputs, market
from barlake.plans.market_sql import CORRELATION_GROUPS_SQL, TOP_CORRELATED_PEERS_SQL
from barlake.research import correlation
from tests.support import assert_tables_equal, daily, rows, run_sql, sample_data_dir


def test_peers_and_groups_match_sql_with_small_tiles(spark, odd_tables):
    for data_dir, block_tickers in ((sample_data_dir("sf0.01"), 6), (odd_tables, 1)):
        closes = inputs.load_daily_closes(spark, data_dir)
        tickers = closes.select("ticker").distinct()
        returns = daily_returns(closes)
        peers = correlation.find_top_peers(returns, block_tickers=block_tickers)
        assert_tables_equal(peers, run_sql(data_dir, TOP_CORRELATED_PEERS_SQL))
        groups = correlation.find_correlated_groups(
            tickers, returns, block_tickers=block_tickers
        )
        assert_tables_equal(groups, run_sql(data_dir, CORRELATION_GROUPS_SQL))


def test_excludes_pairs_with_constant_returns_on_overlapping_dates(spark):
    closes = {
        "DOUBLES_LATE": [5, 6, 4, 7, 5, 6, 5, 6, 3, 6, 12, 24, 48],
        "LATE": [None] * 8 + [3, 4, 2, 5, 4],
        "ALSO_LATE": [None] * 8 + [6, 8, 4, 10, 8],
        "TOO_LATE": [None] * 9 + [4, 2, 5, 4, 9],
    }
    peers = correlation.find_top_peers(daily_returns(daily(spark, closes)), min_days=4)
    assert rows(peers) == [
        ("ALSO_LATE", 1, "LATE", 1.0, 4),
        ("LATE", 1, "ALSO_LATE", 1.0, 4),
    ]


def test_fully_correlated_tile_emits_one_row_per_ticker():
    tickers = np.array([f"T{i:03d}" for i in range(200)], dtype=object)
    corr_matrix = np.where(np.eye(200), -np.inf, 1.0)
    edges = correlation._summarise_tile_edges(
        correlation._Tile(tickers, tickers, corr_matrix, corr_matrix), 0.7
    )
    assert edges.to_numpy().tolist() == [[ticker, "T000", 199] for ticker in tickers]


def reference_variance_shares(returns) -> list[tuple]:
    wide = returns.toPandas().pivot(
        index="ticker", columns="trade_date", values="daily_return"
    )
    wide = wide[(wide.count(axis=1) >= 60) & (wide.nunique(axis=1) > 1)]
    centred = wide.sub(wide.mean(axis=1), axis=0).fillna(0).to_numpy()
    normalised = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    squared_loadings = (
        normalised @ np.linalg.svd(normalised, full_matrices=False).Vh[:3].T
    ) ** 2
    shares = zip(
        wide.index,
        wide.count(axis=1),
        squared_loadings[:, 0],
        squared_loadings.sum(axis=1),
        strict=True,
    )
    return [pytest.approx(row, abs=1e-8) for row in shares]


def test_explained_variance_matches_dense_svd(spark, odd_tables, empty_tables):
    for data_dir in (sample_data_dir("sf0.001"), odd_tables):
        expected = reference_variance_shares(inputs.load_daily_returns(spark, data_dir))
        assert rows(market.return_factors(spark, data_dir)) == expected
    assert market.return_factors(spark, empty_tables).isEmpty()


def test_iterative_solver_matches_dense_svd_on_long_date_range(spark):
    returns = inputs.load_daily_returns(spark, sample_data_dir("sf0.1"))
    assert rows(
        compute_explained_variance(returns, direct_dates=10)
    ) == reference_variance_shares(returns)


def test_variance_is_fully_explained_with_fewer_tickers_than_factors(spark):
    returns = daily_returns(daily(spark, {"A": [1, 2, 3], "B": [3, 1, 2]}))
    shares = rows(
        compute_explained_variance(returns, min_returns=2),
        "first_share",
        "explained_share",
    )
    assert shares == [pytest.approx((1, 1))] * 2
