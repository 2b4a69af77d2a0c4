"""Tests for the ticker dimension, its SCD Type 2 history, listing profiles and fundamentals."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.lake import snapshots
from barlake.lake.dim_history import DimHistory
from barlake.operators import fundamentals, profile
from barlake.operators.universe import Universe, build_dim, cik_coverage, sample_dim
from barlake.plans.ingestion_sql import REFRESH_TICKER_DIM_SQL
from barlake.plans.universe import dim_sample
from tests.support import (
    NAN,
    list_data_files,
    day,
    rows,
    run_sql,
    sample_data_dir,
    symbol,
    table,
)


def make_filing(
    ticker: str,
    end_date: str,
    filing_date: str,
    equity: float | None,
    timeframe="annual",
) -> dict:
    return {
        "ticker": ticker,
        "timeframe": timeframe,
        "end_date": day(end_date),
        "filing_date": day(filing_date),
        "financials": {"balance_sheet": {"equity": {"value": equity}}},
    }


def make_snapshot(ticker: str, as_of: str, market_cap: float | None) -> dict:
    return {"ticker": ticker, "as_of": day(as_of), "market_cap": market_cap}


def test_build_dim_filters_before_deduplicating_and_does_not_coalesce_rows(spark):
    records = [
        symbol("A", "XNYS", name="dead", active=False),
        symbol("A", "XNAS", name="nasdaq", cik="01"),
        symbol("A", "XNYS", name="first"),
        symbol("A", "XNYS", name="second", cik="02"),
        symbol("B", "xnys"),
        symbol("C", "ARCX", name="fund", type="ETF"),
    ]
    listing = table(spark, schemas.LISTING, records)

    def get_dim_rows(universe: Universe) -> list[tuple]:
        return rows(build_dim(listing, universe), "name", "cik")

    assert get_dim_rows(Universe()) == [("first", None)]
    assert get_dim_rows(Universe(["XNAS", "XNYS"])) == [("nasdaq", "01")]
    assert get_dim_rows(Universe(active=False)) == [("dead", None)]
    assert get_dim_rows(Universe(["ARCX"], type="ETF")) == [("fund", None)]


@pytest.mark.parametrize(
    ("with_cik", "total", "percent"), [(1, 16, 6.2), (3, 2000, 0.2)]
)
def test_cik_coverage_rounds_half_to_even(spark, with_cik, total, percent):
    dim = spark.range(total).select(F.when(F.col("id") < with_cik, "").alias("cik"))
    assert rows(cik_coverage(dim)) == [(total, with_cik, percent)]


def test_dim_sample_returns_ten_distinct_dim_rows(spark):
    data_dir = sample_data_dir("sf0.01")
    dim_rows = {
        tuple(row.values())
        for row in run_sql(data_dir, REFRESH_TICKER_DIM_SQL).to_pylist()
    }
    sampled_rows = rows(dim_sample(spark, data_dir))
    assert len(set(sampled_rows)) == 10 and set(sampled_rows) <= dim_rows
    assert set(rows(dim_sample(spark, data_dir, n=len(dim_rows) + 1))) == dim_rows


def test_sample_is_independent_of_partitioning_and_uniform_across_seeds(spark):
    dim = table(spark, schemas.DIM, [{"ticker": ticker} for ticker in "ABCD"])
    assert rows(sample_dim(dim, 2)) == rows(sample_dim(dim.repartition(3), 2))
    sample_counts = Counter(
        row.ticker for seed in range(40) for row in sample_dim(dim, 2, seed).collect()
    )
    assert all(10 <= sample_counts[ticker] <= 30 for ticker in "ABCD")


def test_profiles_count_nan_as_null_and_skip_missing_columns(spark):
    records = [make_snapshot("A", "2024-01-01", cap) for cap in (NAN, None, 1.0)]
    details = table(spark, schemas.TICKER_DETAILS, records)
    scopes = {"all": F.lit(True)}
    null_counts = rows(
        profile.profile_columns(details, scopes), "position", "column_name", "n_null"
    )
    assert null_counts == [
        (1, "market_cap", 2),
        (2, "as_of", 0),
        (3, "seq", 0),
        (4, "ticker", 0),
    ]
    counts = profile.category_counts(details, scopes, ["market", "ticker"])
    assert rows(counts) == [("all", "ticker", "A", 3, 1)]
    assert rows(profile.category_counts(details, scopes)) == []


def test_dim_history_merge_is_incremental_atomic_and_idempotent(
    spark, lake, monkeypatch
):
    history = DimHistory(lake)

    def merge(snapshot_date: str, *symbols: dict) -> None:
        history.merge(table(spark, schemas.LISTING, symbols), snapshot_date)

    def raise_os_error(*_):
        raise OSError("the machine went away")

    merge("2024-01-01", symbol("A", name=None), symbol("B", name="old"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(snapshots, "write_marker", raise_os_error)
        merge("2024-02-01", symbol("LOST"))
    merge("2024-02-01", symbol("A", name=None), symbol("B", name="new"))
    files_before_rerun = list_data_files(lake.root)
    merge("2024-02-01", symbol("A", name=None), symbol("B", name="new"))

    assert list_data_files(lake.root) == files_before_rerun
    assert rows(history.read(), "ticker", "valid_from", "valid_to") == [
        ("A", day("2024-01-01"), None),
        ("B", day("2024-01-01"), day("2024-02-01")),
        ("B", day("2024-02-01"), None),
    ]
    assert rows(history.on("2024-01-31"), "name") == [(None,), ("old",)]
    assert rows(history.on("2024-02-01"), "name") == [(None,), ("new",)]
    with pytest.raises(ValueError, match="older"):
        merge("2024-01-15", symbol("A"))


def test_book_to_market_is_null_for_missing_or_zero_inputs_but_allows_negative_equity(
    spark,
):
    cases = [
        (50, 200),
        (50, 0),
        (50, None),
        (None, 200),
        (0, 200),
        (NAN, 200),
        (-50, 200),
    ]
    filings = [
        make_filing(str(i), "2023-12-31", "2024-02-01", equity)
        for i, (equity, _) in enumerate(cases)
    ]
    details = [
        make_snapshot(str(i), as_of, cap)
        for i, (_, period_end_cap) in enumerate(cases)
        for as_of, cap in (
            ("2023-12-01", 1),
            ("2023-12-31", period_end_cap),
            ("2024-01-15", 100),
        )
    ]
    input_dfs = table(spark, schemas.FILING, filings), table(
        spark, schemas.TICKER_DETAILS, details
    )

    def compute_ratios(cap_date_col: str) -> list:
        latest_df = fundamentals.latest_book_to_market(*input_dfs, cap_date_col)
        return [ratio for _, ratio in rows(latest_df, "ticker", "book_to_market")]

    assert compute_ratios("end_date") == [0.25, None, None, None, None, None, -0.25]
    assert compute_ratios("filing_date") == [0.5, 0.5, 0.5, None, None, None, -0.5]


def test_point_in_time_join_uses_only_data_published_by_previous_day(spark):
    records = [
        make_filing("A", "2022-12-31", "2023-02-01", 10),
        make_filing("A", "2023-12-31", "2024-02-01", 20),
        make_filing("A", "2022-12-31", "2024-02-05", 30),
        make_filing("A", "2024-01-31", "2024-02-05", 40, "quarterly"),
    ]
    filings = table(spark, schemas.FILING, records)
    details = table(
        spark, schemas.TICKER_DETAILS, [make_snapshot("A", "2024-02-01", 100)]
    )
    ticker_days = [
        {"ticker": "A", "day": day(f"2024-02-0{day_of_month}")}
        for day_of_month in (1, 2, 9)
    ]
    point_in_time_df = fundamentals.with_known_book_to_market(
        table(
            spark, schemas.record(ticker=schemas.STRING, day=schemas.DATE), ticker_days
        ),
        "day",
        filings,
        details,
    )
    assert rows(point_in_time_df, "equity", "book_to_market") == [
        (10, None),
        (20, 0.2),
        (20, 0.2),
    ]
    assert rows(fundamentals.book_equity(filings, "quarterly", ["A"]), "equity") == [
        (40,)
    ]
    assert rows(fundamentals.book_equity(filings, tickers=[])) == []
