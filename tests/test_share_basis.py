"""Tests for incremental refresh across a split. Prices are synthetic; company value is constant."""

import json
from datetime import date

from barlake import schemas
from barlake.lake.backfill import backfill
from barlake.lake.share_basis import find_months_to_fetch, refresh_split_adjusted
from barlake.operators.bars import daily_closes, daily_returns
from barlake.operators.joins import to_ticker_df
from barlake.sources.responses import failed_requests
from barlake.sources.vendor import Vendor
from tests.support import list_data_files, day, to_epoch_millis, rows, table

TICKERS = ["PLAIN", "SPLIT"]
BACKFILL_SCOPE = {"tickers": TICKERS, "start": "2023-12-01"}
EX_DATE = day("2024-03-05")
SPLITS = [
    {"ticker": "SPLIT", "ex_date": EX_DATE, "split_from": 1, "split_to": 2},
    {"ticker": "PLAIN", "ex_date": day("2024-09-02"), "split_from": 1, "split_to": 2},
    {"ticker": "PLAIN", "ex_date": EX_DATE, "split_from": 0, "split_to": 2},
]


def make_vendor_as_of(spark, today: date, down: str | None = None) -> Vendor:
    """Create a vendor with a bar on the 10th of each month of 2024, adjusted as of ``today``."""
    timestamps = {
        date(2024, n, 10): to_epoch_millis(f"2024-{n:02}-10T15:00")
        for n in range(1, 13)
    }
    has_split = today >= EX_DATE

    def transport(_endpoint: str, request: dict) -> tuple[str, str | None]:
        close = 50 if request["ticker"] == "SPLIT" and has_split else 100
        days = [
            d
            for d in timestamps
            if request["from_date"] <= d <= min(request["to_date"], today)
        ]
        body = json.dumps(
            {"results": [{"timestamp": timestamps[d], "close": close} for d in days]}
        )
        return ("error", None) if request["ticker"] == down else ("ok", body)

    return Vendor(spark, lambda: transport, parallel_calls=2, today=lambda: today)


def test_split_causes_no_spurious_return_even_after_failed_fetch(spark, lake):
    def get_fetch_plan(today: str) -> list[tuple]:
        months = find_months_to_fetch(
            lake, to_ticker_df(spark, TICKERS), splits, "2023-12-01", day(today)
        )
        return [(ticker, month.month, reason) for ticker, month, reason in rows(months)]

    splits = table(spark, schemas.SPLIT, SPLITS)
    backfill(
        spark,
        make_vendor_as_of(spark, day("2024-02-15")),
        lake.root,
        end="2024-02-15",
        **BACKFILL_SCOPE,
    )
    plain_january_file = list_data_files(lake.bars_path)[0]

    failing_vendor = make_vendor_as_of(spark, day("2024-03-20"), down="SPLIT")
    report = refresh_split_adjusted(
        lake, failing_vendor, splits, **BACKFILL_SCOPE
    ).report
    assert set(rows(failed_requests(report), "ticker")) == {("SPLIT",)}
    assert get_fetch_plan("2024-03-21") == [
        ("PLAIN", 3, "incomplete"),
        ("SPLIT", 12, "unfetched"),
        ("SPLIT", 1, "stale"),
        ("SPLIT", 2, "stale"),
        ("SPLIT", 3, "unfetched"),
    ]

    vendor = make_vendor_as_of(spark, day("2024-03-21"))
    refresh_split_adjusted(lake, vendor, splits, **BACKFILL_SCOPE)
    assert rows(lake.scan(["SPLIT"]), "close") == [(50.0,)] * 3
    assert (
        rows(daily_returns(daily_closes(lake.scan())), "daily_return") == [(0.0,)] * 4
    )
    assert list_data_files(lake.bars_path)[0] == plain_january_file
    fetch_dates = rows(lake.months().where("ticker = 'PLAIN'"), "fetched_on")
    assert fetch_dates == [
        (day(f"2024-{month_day}"),) for month_day in ("02-15", "03-20", "03-21")
    ]

    files = list_data_files(lake.bars_path)
    assert refresh_split_adjusted(
        lake, vendor, splits, **BACKFILL_SCOPE
    ).report.isEmpty()
    assert list_data_files(lake.bars_path) == files
