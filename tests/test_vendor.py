"""Tests for vendor API requests and response parsing."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark import TaskContext

from barlake import schemas
from barlake.errors import VendorError
from barlake.functions.dates import DayRange
from barlake.functions.widths import BarInterval
from barlake.operators.fundamentals import latest_book_to_market
from barlake.operators.universe import Universe
from barlake.session import get_shuffle_partitions
from barlake.sources import vendor as vendor_module
from barlake.sources.responses import read_bar_responses
from tests.fake_vendor import FakeTransport, read_logged_calls
from tests.support import at, day, collect_in_order, rows, table


def parse_responses(spark, **responses_by_ticker: list[tuple[str, str | None]]):
    records = [
        {"ticker": ticker, "outcome": outcome, "body": body, "response_id": response_id}
        for ticker, responses in responses_by_ticker.items()
        for response_id, (outcome, body) in enumerate(responses)
    ]
    return read_bar_responses(table(spark, schemas.BAR_RESPONSE, records[::-1]))


def test_only_bad_responses_are_retried_and_failures_are_isolated(vendor, tmp_path):
    tickers = ["A", "A", "BUSY", "CRASH", "DOWN", "QUIET"]
    result = vendor.fetch_bars(tickers, DayRange.of("2024-01-01", "2024-02-01"))

    assert rows(result.report, "ticker", "status", "attempts", "n_bars") == [
        ("A", "ok", 1, 2),
        ("BUSY", "ok", 3, 2),
        ("CRASH", "failed", 1, 0),
        ("DOWN", "failed", 3, 0),
        ("QUIET", "empty", 1, 0),
    ]
    assert result.rows.count() == result.rows.count() == 4
    call_counts = Counter(call["ticker"] for call in read_logged_calls(tmp_path))
    assert call_counts == {"A": 1, "BUSY": 3, "CRASH": 1, "DOWN": 3, "QUIET": 1}


def test_requests_are_distributed_across_configured_number_of_tasks(spark, vendor):
    def connect():
        return lambda *_: ("ok", "{}", TaskContext.get().partitionId())

    n_tasks = get_shuffle_partitions(spark)
    date_exprs = ["DATE '2024-01-01' AS from_date", "DATE '2024-01-31' AS to_date"]
    requests = spark.range(400).selectExpr("string(id) AS ticker", *date_exprs)
    response_log = replace(
        vendor, connect=connect, parallel_calls=n_tasks
    ).call_for_bars(requests)
    assert (response_log.count(), len(set(rows(response_log, "answer_id")))) == (
        400,
        n_tasks,
    )


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(vendor_module.time, "sleep", delays.append)
    list(
        vendor_module._call_with_retries(
            FakeTransport(), "bars", {"ticker": "DOWN"}, 1.0
        )
    )
    assert delays == [0, 1.0, 2.0]


def test_bars_are_sorted_by_timestamp_and_failed_tickers_are_logged(vendor, caplog):
    result = vendor.bars(["B", "DOWN", "A"], "2024-01-01", day("2024-02-01"))
    times = (at("2024-01-01T15:00"), at("2024-02-01T15:00"))
    assert collect_in_order(result.rows, "timestamp", "ticker") == [
        (t, x) for t in times for x in "AB"
    ]
    assert "1 tickers had failed requests: DOWN" in caplog.text


def test_report_includes_every_failed_ticker(vendor):
    tickers = sorted(f"CRASH{i}" for i in range(150))
    report = vendor.bars(tickers, "2024-01-01", "2024-02-01").report
    assert rows(report, "ticker", "status") == [
        (ticker, "failed") for ticker in tickers
    ]


@pytest.mark.parametrize("tickers", ["QUIET", []])
def test_empty_result_has_bar_schema(vendor, tickers):
    bars_df = vendor.bars(tickers, "2024-01-01", "2024-02-01").rows
    assert (bars_df.schema, bars_df.count()) == (schemas.BAR, 0)


@pytest.mark.usefixtures("far_time_zone")
@pytest.mark.parametrize(
    ("width", "spans"),
    [
        (BarInterval("week"), ["2023-11-20/2024-01-10"]),
        (BarInterval("hour"), ["2023-11-20/2023-12-31", "2024-01-01/2024-01-10"]),
        (
            BarInterval("minute", 5),
            ["2023-11-20/2023-11-30", "2023-12-01/2023-12-31", "2024-01-01/2024-01-10"],
        ),
    ],
)
def test_long_date_ranges_are_requested_in_chunks(vendor, tmp_path, width, spans):
    vendor.bars("A", "2023-11-20", "2024-01-10", width, adjusted=False)
    calls = read_logged_calls(tmp_path)
    assert sorted(f"{call['from_date']}/{call['to_date']}" for call in calls) == spans
    request_params = {
        (call["timespan"], call["multiplier"], call["adjusted"]) for call in calls
    }
    assert request_params == {(width.timespan, width.multiplier, False)}


def test_dim_prefers_first_exchange_and_raises_if_any_exchange_fails(vendor):
    for exchanges in (["XNYS", "XNAS"], ["XNAS", "XNYS"]):
        exchange_by_ticker = dict(
            rows(vendor.dim(Universe(exchanges)), "ticker", "primary_exchange")
        )
        assert exchange_by_ticker == {
            "A": "XNYS",
            "BOTH": exchanges[0],
            "BUSY": "XNAS",
            "DOWN": "XNAS",
        }
    assert vendor.dim(Universe([])).isEmpty()
    with pytest.raises(VendorError, match="XASE"):
        vendor.dim(Universe(["XNYS", "XASE"]))


def test_book_to_market_from_fetched_filings_and_details(vendor):
    filings = vendor.filings(["A", "DOWN"])
    details = vendor.details(filings.rows.withColumnRenamed("end_date", "as_of"))
    ratios = latest_book_to_market(filings.rows, details.rows)
    assert rows(ratios, "ticker", "end_date", "book_to_market") == [
        ("A", day("2023-12-31"), 0.25)
    ]
    assert rows(filings.report, "ticker", "status") == [("A", "ok"), ("DOWN", "failed")]


def test_responses_after_terminal_outcome_are_ignored(spark):
    one_bar = ("ok", '{"results": [{}]}')
    two_bars = ("ok", '{"results": [{}, {}]}')
    bad_response = ("bad_response", None)
    error = ("error", None)
    result = parse_responses(
        spark,
        TWICE=[one_bar, two_bars],
        ERROR=[bad_response, error, one_bar],
        FOURTH=[bad_response, bad_response, bad_response, one_bar],
        UNANSWERED=[bad_response, bad_response],
    )
    assert rows(result.report, "ticker", "status", "attempts", "n_bars") == [
        ("ERROR", "failed", 2, 0),
        ("FOURTH", "failed", 3, 0),
        ("TWICE", "ok", 1, 1),
        ("UNANSWERED", "failed", 2, 0),
    ]


def test_response_body_must_be_a_single_valid_json_object(spark):
    # These response bodies are synthetic, and most are intentionally malformed.
    expected_statuses = {
        ' {"results": [{"close": 1}]}\n': "ok",
        "{}": "empty",
        '{"results": null}': "empty",
        '{"results": "none"}': "empty",
        '{"results": {"close": 1}}': "empty",
        '{"results": [{"close": 1}]': "failed",
        '{"results": [{"close": 1}, {"clo': "failed",
        '{"results": [{"close": 1}]} trailing': "failed",
        '{"results": [{"close": 1}]}}': "failed",
        '{"results": [{"close": 1}]}{}': "failed",
        '{"results": [{"close": 1}]},"status":"OK"': "failed",
        '{},"content":{"results": [{"close": 1}]}': "failed",
        '{"results": [{"close": 1}]},"checksum":0} trailing': "failed",
        '{"status": oops, "results": [{"close": 1}]}': "failed",
        "{'results': []}": "failed",
        '[{"results": []}]': "failed",
        '"text"': "failed",
        "null": "failed",
        "": "failed",
    }
    result = parse_responses(
        spark, **{body: [("ok", body)] for body in expected_statuses}
    )
    assert dict(rows(result.report, "ticker", "status")) == expected_statuses
    assert result.rows.count() == 1


def test_each_result_yields_a_row_and_invalid_numbers_become_null(spark):
    body = """{"results": [
        {"timestamp": 1.7e12, "open": 4, "volume": 1.2e+06, "transactions": 3.0},
        {"timestamp": "1700000000000", "open": "NaN", "high": [1], "volume": 5, "vwap": {}},
        {"timestamp": 1e30, "volume": 6, "transactions": 1e30},
        null, 7]}"""
    result = parse_responses(spark, A=[("ok", body)])
    assert rows(result.rows, "volume", "timestamp", "open", "transactions") == [
        (None, None, None, None),
        (None, None, None, None),
        (5.0, None, None, None),
        (6.0, None, None, None),
        (1.2e6, at("2023-11-14T22:13:20"), 4.0, 3),
    ]
