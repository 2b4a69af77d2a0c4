"""Tests for split-adjusting a stored lake. Prices are synthetic, with constant company values."""

from dataclasses import replace

import pytest

from barlake import cli, schemas
from barlake.errors import UnknownAdjustmentBasisError
from barlake.lake import maintenance
from barlake.lake.mirror import sync_mirror
from barlake.lake.rebasing import (
    upsert_split_adjusted,
    rebase_lake,
    scan_split_adjusted,
)
from barlake.lake.share_basis import find_months_to_fetch
from barlake.lake.store import Lake
from barlake.operators.joins import to_ticker_df
from tests.support import at, bar, bars, list_data_files, day, rows, table

FETCHED_ON = day("2024-03-01")


@pytest.fixture
def splits(spark):
    forward = {
        "ticker": "A",
        "ex_date": day("2024-03-05"),
        "split_from": 1,
        "split_to": 2,
    }
    reverse = {
        "ticker": "B",
        "ex_date": day("2024-03-07"),
        "split_from": 4,
        "split_to": 1,
    }
    applied = forward | {"ticker": "PLAIN", "ex_date": FETCHED_ON}
    invalid = forward | {"ticker": "PLAIN", "split_to": 0}
    return table(spark, schemas.SPLIT, [forward, forward, reverse, applied, invalid])


@pytest.fixture
def filled(spark, lake) -> Lake:
    records = [
        bar(t, f"2024-0{n}-10", 100.0) for t in ("A", "B", "PLAIN") for n in (1, 2)
    ]
    lake.write_bars(bars(spark, *records), fetched_on=FETCHED_ON)
    return lake


def levels(df) -> set[tuple]:
    return set(rows(df, "ticker", "close", "volume"))


def test_scan_applies_or_reverses_splits_to_match_basis_date(filled, splits):
    unchanged = {(ticker, 100.0, 100.0) for ticker in ("B", "PLAIN")}
    assert (
        levels(scan_split_adjusted(filled, splits, "2024-03-05"))
        == {("A", 50.0, 200.0)} | unchanged
    )
    pre_split_df = scan_split_adjusted(filled, splits, "2024-02-29", ["PLAIN"])
    assert levels(pre_split_df) == {("PLAIN", 200.0, 50.0)}
    assert pre_split_df.columns == filled.scan().columns


def test_rebase_is_atomic_per_ticker_and_idempotent_after_crash(
    spark, filled, splits, monkeypatch
):
    def simulate_crash(_lake: Lake) -> None:
        raise OSError("the machine went away")

    plain_files = list_data_files(filled.bars_path)[-2:]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "tidy", simulate_crash)
        rebase_lake(filled, splits, "2024-03-20", wave_months=1)
    assert levels(filled.scan(["A", "B"])) == {("A", 50.0, 200.0), ("B", 100.0, 100.0)}

    assert rebase_lake(filled, splits, "2024-03-20", wave_months=1) == 2
    assert levels(filled.scan(["A", "B"])) == {("A", 50.0, 200.0), ("B", 400.0, 25.0)}
    assert list_data_files(filled.bars_path)[-2:] == plain_files
    assert (
        rebase_lake(filled, splits, "2024-04-01") == 0
        and maintenance.audit(filled).isEmpty()
    )

    tickers = to_ticker_df(spark, ["A"])
    months_to_fetch = find_months_to_fetch(
        filled, tickers, splits, "2024-01-01", day("2024-03-20")
    )
    assert rows(months_to_fetch, "reason") == [("stale",), ("stale",), ("unfetched",)]


def test_refresh_treats_months_rebased_to_another_date_as_stale(spark, filled, splits):
    def get_reasons(ticker: str) -> set[tuple]:
        tickers = to_ticker_df(spark, [ticker])
        return set(
            rows(
                find_months_to_fetch(filled, tickers, splits, "2024-01-01", FETCHED_ON),
                "reason",
            )
        )

    assert get_reasons("PLAIN") == get_reasons("A") == {("unfetched",)}
    for ticker, basis_date in (("PLAIN", "2024-02-29"), ("A", "2024-03-05")):
        rebase_lake(replace(filled, defer_tidy=True), splits, basis_date)
        assert get_reasons(ticker) == {("stale",), ("unfetched",)}


def test_merge_aligns_adjustment_basis_and_mirror_preserves_it(
    spark, filled, splits, tmp_path, capsys
):
    landed_bars = [
        bar("A", "2024-02-11", 100.0, fetched_at=at("2024-03-04T23:59")),
        bar("A", "2024-03-06", 50.0, volume=200.0, fetched_at=at("2024-03-07")),
    ]
    updates_path = str(tmp_path / "updates")
    splits_path = str(tmp_path / "splits")
    table(spark, schemas.LANDED_BAR, landed_bars).write.parquet(updates_path)
    splits.write.parquet(splits_path)
    cli.main(
        ["rebase", filled.root, splits_path, "2024-03-06", "--merge", updates_path]
    )
    assert capsys.readouterr().out == "months restated: 2\n"
    assert rows(filled.scan(["A"]), "close", "volume") == [(50.0, 200.0)] * 4

    mirror = replace(filled, env="dev")
    sync_mirror(filled, mirror)
    basis_dates = rows(
        mirror.months().where("ticker = 'A'"), "month", "fetched_on", "rebased_on"
    )
    rebased_on = day("2024-03-06")
    assert basis_dates == [
        (1, FETCHED_ON, rebased_on),
        (2, FETCHED_ON, rebased_on),
        (3, None, rebased_on),
    ]


def test_rebase_preserves_revision_order_and_refetch_resets_basis(spark, lake, splits):
    revisions = [bar("A", "2024-01-10", close) for close in (8.0, None, 4.0)]
    lake.write_bars(bars(spark, *revisions), fetched_on=FETCHED_ON)
    rebase_lake(lake, splits, "2024-03-20")
    assert rows(lake.scan(), "revision", "close") == [(0, 4.0), (1, None), (2, 2.0)]

    lake.write_bars(bars(spark, *revisions), fetched_on=FETCHED_ON)
    assert rows(lake.months(), "rebased_on") == [(None,)]


def test_unknown_basis_raises_only_for_tickers_with_splits(spark, lake, splits):
    undated_df = bars(
        spark, *[bar(t, "2024-01-10", fetched_at=None) for t in ("A", "NEVER")]
    )
    with pytest.raises(UnknownAdjustmentBasisError, match="a bar of A"):
        upsert_split_adjusted(lake, undated_df, splits, "2024-03-20")
    lake.write_bars(undated_df)
    with pytest.raises(
        UnknownAdjustmentBasisError, match="ticker=A/year=2024/month=01"
    ):
        rebase_lake(lake, splits, "2024-03-20")
    assert scan_split_adjusted(lake, splits, "2024-03-20", ["NEVER"]).count() == 1
