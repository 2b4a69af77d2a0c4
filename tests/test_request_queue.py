"""Tests for streaming vendor requests: batching, recovery and overlapping synthetic responses."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from barlake import schemas
from barlake.lake.snapshots import SnapshotStore
from barlake.lake.store import Lake
from barlake.sources.vendor import Vendor
from barlake.streaming.request_queue import RequestQueue
from tests.fake_vendor import read_logged_calls
from tests.support import list_data_files, day, to_epoch_millis, rows, table


def requests(spark, *ticker_dates: tuple[str, str]):
    records = [
        {"ticker": t, "from_date": day(d), "to_date": day(d)} for t, d in ticker_dates
    ]
    return table(spark, schemas.BAR_RESPONSE, records)


@pytest.mark.parametrize(
    ("owner", "step", "repeated"),
    [(SnapshotStore, "publish", {"C", "CRASH"}), (Lake, "upsert_bars", set())],
)
def test_restart_replays_at_most_one_batch_of_requests(
    spark, lake, vendor, tmp_path, monkeypatch, owner, step, repeated
):
    queue = RequestQueue(lake)
    tickers = ["A", "B", "C", "CRASH"]
    assert queue.drain(vendor).isEmpty()
    assert (
        queue.add(requests(spark, *[(t, "2024-01-02") for t in ["A", "B", "B", ""]]), 2)
        == 2
    )
    assert queue.add(requests(spark, *[(t, "2024-01-02") for t in tickers]), 2) == 2

    allowed_calls = iter([getattr(owner, step)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            owner, step, lambda *args, **kwargs: next(allowed_calls)(*args, **kwargs)
        )
        queue.drain(vendor)
    assert (
        rows(queue.report(), "ticker") == rows(lake.list_tickers()) == [("A",), ("B",)]
    )

    statuses = dict(rows(queue.drain(vendor), "ticker", "status"))
    assert statuses == {"A": "ok", "B": "ok", "C": "ok", "CRASH": "failed"}
    assert rows(lake.scan(), "ticker") == [("A",), ("B",), ("C",)]

    files = list_data_files(lake.root)
    queue.drain(vendor)
    call_counts = Counter(call["ticker"] for call in read_logged_calls(tmp_path))
    assert call_counts == {ticker: 1 + (ticker in repeated) for ticker in tickers}
    assert list_data_files(lake.root) == files


def test_keeps_latest_response_regardless_of_batch_order(spark, lake):
    shared_ts = to_epoch_millis("2024-05-02T15:00")
    base_ts = to_epoch_millis("2024-06-03T15:00")

    def transport(_endpoint: str, request: dict) -> tuple[str, str, int]:
        response_id = {1: 2**50, 2: 7, 3: 9}[request["from_date"].day]
        results = [
            {"timestamp": shared_ts, "close": 0},
            {"timestamp": shared_ts, "close": response_id},
            {"timestamp": base_ts + response_id % 100, "close": "no number"},
            {"timestamp": "noon"},
        ]
        return "ok", json.dumps({"results": results}), response_id

    queue = RequestQueue(lake)
    queue.add(
        requests(spark, *[("A", f"2024-01-0{n}") for n in (1, 2, 3)]), batch_size=2
    )
    report = queue.drain(Vendor(spark, lambda: transport, parallel_calls=2))

    assert sorted(Counter(rows(report, "batch")).values()) == [1, 2]
    stored = rows(lake.scan(with_seq=True), "month", "seq", "close")
    assert stored == [(5, 2**50, 2.0**50), (6, 7, None), (6, 9, None), (6, 2**50, None)]
