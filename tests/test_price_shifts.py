"""Tests for detecting unreported splits from synthetic prices with a constant market cap."""

import json
from datetime import date

import pytest

from barlake import schemas
from barlake.lake.price_shifts import invalidate_adjustment_basis, detect_price_shifts
from barlake.lake.share_basis import refresh_split_adjusted
from barlake.sources.vendor import Vendor
from tests.support import bar, bars, day, hourly_bars, to_epoch_millis, rows, table

BACKFILL_SCOPE = {"tickers": ["LISTED", "PLAIN", "UNLISTED"], "start": "2024-01-01"}
EX_DATE = day("2024-03-05")
SPLITS = [{"ticker": "LISTED", "ex_date": EX_DATE, "split_from": 1, "split_to": 2}]
EXPECTED_ADJUSTED_CLOSES = {("LISTED", 50.0), ("PLAIN", 100.0), ("UNLISTED", 50.0)}


def make_vendor_as_of(spark, as_of: str, failing_to_date: date | None = None) -> Vendor:
    """Build a fake vendor with three bars per month. Requests ending on ``failing_to_date`` fail."""
    dates = [date(2024, month, n) for month in (1, 2, 3) for n in (6, 7, 8)]
    today = day(as_of)
    timestamps = {d: to_epoch_millis(f"{d}T15:00") for d in dates}
    has_split = today >= EX_DATE

    def transport(_endpoint: str, request: dict) -> tuple[str, str | None]:
        close = 50 if has_split and request["ticker"] != "PLAIN" else 100
        requested_dates = [
            d
            for d in dates
            if request["from_date"] <= d <= min(request["to_date"], today)
        ]
        body = json.dumps(
            {
                "results": [
                    {"timestamp": timestamps[d], "close": close}
                    for d in requested_dates
                ]
            }
        )
        return (
            ("error", None) if request["to_date"] == failing_to_date else ("ok", body)
        )

    return Vendor(spark, lambda: transport, parallel_calls=2, today=lambda: today)


def test_shift_detection_requires_majority_and_tolerates_rounding_and_outliers(
    spark, lake
):
    incoming_closes = {
        "CORRECTED": [30, 30, 30, 30, 15, 15],
        "FEW": [15, 15, 0, -1, float("nan"), float("inf")],
        "ROUNDED": [9.99, 10, 10.01, 10, 300, 10],
        "TIED": [15, 15, 15, 30, 30, 30],
    }
    lake.write_bars(
        hourly_bars(spark, dict.fromkeys([*incoming_closes, "UNTOUCHED"], [30] * 6))
    )
    superseded = bar("CORRECTED", "2024-01-02", 15.0, seq=0)
    ignored_df = bars(spark, superseded, bar("NEW", "2024-01-02"), bar("FEW", None))
    shifts = detect_price_shifts(
        lake, hourly_bars(spark, incoming_closes).union(ignored_df)
    )
    assert rows(
        shifts, "ticker", "n_compared", "n_agreeing", "ratio", "is_shifted"
    ) == [
        ("CORRECTED", 6, 4, 1.0, False),
        ("FEW", 2, 2, pytest.approx(1 / 2), False),
        ("ROUNDED", 6, 5, pytest.approx(1 / 3), True),
        ("TIED", 6, 3, 1.0, False),
    ]


@pytest.mark.parametrize("history_fails", [False, True])
def test_incremental_load_refetches_history_after_unreported_split(
    spark, lake, history_fails
):
    def refresh_and_get_requests(vendor: Vendor) -> list[tuple]:
        report = refresh_split_adjusted(
            lake, vendor, splits, check_prices=True, **BACKFILL_SCOPE
        ).report
        return rows(report.selectExpr("ticker", "month(from_date)", "month(to_date)"))

    splits = table(spark, schemas.SPLIT, SPLITS)
    refresh_split_adjusted(
        lake, make_vendor_as_of(spark, "2024-02-15"), splits, **BACKFILL_SCOPE
    )
    vendor = make_vendor_as_of(
        spark, "2024-03-20", day("2024-01-31") if history_fails else None
    )
    assert refresh_and_get_requests(vendor) == [
        ("LISTED", 1, 3),
        ("PLAIN", 2, 3),
        ("UNLISTED", 1, 1),
        ("UNLISTED", 2, 3),
    ]
    if history_fails:
        assert rows(lake.months().where("fetched_on IS NULL"), "ticker") == [
            ("UNLISTED",)
        ]
        assert refresh_and_get_requests(make_vendor_as_of(spark, "2024-03-20")) == [
            ("UNLISTED", 1, 1)
        ]
    closes = rows(lake.scan(), "ticker", "close")
    assert set(closes) == EXPECTED_ADJUSTED_CLOSES and len(closes) == 27


def test_invalidate_adjustment_basis_is_noop_on_empty_lake(lake):
    invalidate_adjustment_basis(lake, ["A"])
    assert lake.table().index.commits == ()
