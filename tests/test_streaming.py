"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

from functools import partial
from itertools import islice, starmap
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barlake import schemas
from barlake.plans import streams_sql
from barlake.sources.tables import read_table
from barlake.storage import write_table
from barlake.streaming import state
from barlake.streaming.alerts import BreakoutAlerts
from barlake.streaming.daily_bars import DailyBarStream
from barlake.streaming.feeds import catch_up, read_file_stream, replay
from barlake.streaming.hourly_bars import HourlyBarStream
from barlake.streaming.price_board import PriceBoard
from barlake.streaming.upserts import upsert_writer
from tests.support import (
    assert_tables_equal,
    at,
    bar,
    bars,
    list_data_files,
    rows,
    run_sql,
    symbol,
    table,
    make_trade,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands one batch and runs a job from its checkpoint until caught up."""

    def run(job, *records: dict) -> None:
        schema = schemas.TRADE if "trade_id" in records[0] else schemas.LANDED_BAR
        landing_dir = str(tmp_path / "landing")
        write_table(
            table(spark, schema, records).coalesce(1), landing_dir, mode="append"
        )
        catch_up(read_file_stream(spark, landing_dir, schema), [job])

    return run


def inject_failure_after_write(monkeypatch, folder_name: str) -> None:
    """Raise OSError once, right after the next state write under `folder_name` succeeds."""

    def write_then_fail(df, path, **options) -> None:
        write_table(df, path, **options)
        if folder_name in Path(path).parts:
            monkeypatch.undo()
            raise OSError("the machine went away")

    monkeypatch.setattr(state, "write_table", write_then_fail)


def test_hourly_bar_is_not_emitted_until_one_hour_after_window_end(
    spark, tmp_path, deliver
):
    stream = HourlyBarStream(str(tmp_path / "stream"))
    first_trade = make_trade(1, "2024-03-01T10:30", 1.0)
    deliver(stream.bar_writer, first_trade, make_trade(2, "2024-03-01T11:59:59.999999"))
    assert rows(stream.bars(spark)) == []

    on_time_trade = make_trade(
        3, "2024-03-01T10:00", 2.0, reported_at=at("2024-03-01T11:59:59.999999")
    )
    late_trade = make_trade(
        4, "2024-03-01T10:45", 9.0, reported_at=at("2024-03-01T12:00")
    )
    deliver(
        stream.bar_writer,
        first_trade,
        on_time_trade,
        late_trade,
        make_trade(5, "2024-03-01T12:00"),
    )
    expected = [("A", at("2024-03-01T10:00"), 2.0, 2.0, 1.0, 1.0, 2.0, 1.5, 2)]
    assert rows(stream.bars(spark)) == expected

    deliver(stream.bar_writer, first_trade)
    assert rows(stream.bars(spark)) == expected


def test_single_batch_replay_matches_sql_for_hourly_bars_and_late_trades(
    spark, tmp_path, odd_tables
):
    stream = HourlyBarStream(str(tmp_path))
    jobs = [stream.bar_writer, stream.late_trade_writer]
    trades = read_table(spark, odd_tables, "trades")
    replay(
        trades, F.col("trade_id"), jobs, deliveries=1, ending=stream.end_of_feed(trades)
    )
    assert_tables_equal(
        stream.bars(spark), run_sql(odd_tables, streams_sql.STREAM_HOURLY_BARS_SQL)
    )
    late_ids = stream.late_trades(spark).select("trade_id")
    assert_tables_equal(late_ids, run_sql(odd_tables, streams_sql.LATE_TRADE_IDS_SQL))


@pytest.mark.parametrize("batch_sizes", [[5], [2, 3], [1, 1, 1, 1, 1]])
def test_future_dated_trade_does_not_cause_other_trades_to_be_dropped(
    spark, tmp_path, deliver, batch_sizes
):
    stream = HourlyBarStream(str(tmp_path / "stream"))
    future_dated_trade = make_trade(
        2, "2024-03-01T18:00", reported_at=at("2024-03-01T10:10")
    )
    subsequent_trades = [
        make_trade(hour, f"2024-03-01T{hour}:30") for hour in (10, 11, 12)
    ]
    trades = [make_trade(1, "2024-03-01T10:05"), future_dated_trade, *subsequent_trades]
    trade_iter = iter(trades)
    sentinel_df = stream.end_of_feed(table(spark, schemas.TRADE, trades))
    for size in batch_sizes:
        deliver(stream.bar_writer, *islice(trade_iter, size))
    assert rows(stream.bars(spark), "transactions") == [(2,)]

    deliver(stream.bar_writer, *sentinel_df.toArrow().to_pylist())
    assert rows(stream.bars(spark), "timestamp", "transactions") == [
        (at(f"2024-03-01T{hour}:00"), n) for hour, n in ((10, 2), (11, 1), (12, 1))
    ]


def test_only_affected_state_partitions_are_rewritten_and_file_count_is_bounded(
    spark, tmp_path
):
    tickers, base_dir = "ABCDEFGH", str(tmp_path)
    board = PriceBoard(
        f"{base_dir}/board", table(spark, schemas.DIM, map(symbol, tickers))
    )
    daily_stream = DailyBarStream(f"{base_dir}/days")
    alerts = BreakoutAlerts(f"{base_dir}/alerts")

    def run_batch(batch_id: int, batch_tickers: str) -> set[str]:
        times = {
            ticker: f"2024-03-0{n}T15:0{batch_id}"
            for n, ticker in enumerate(batch_tickers, start=1)
        }
        trades = [
            make_trade(10 * batch_id + ord(ticker), time, ticker=ticker)
            for ticker, time in times.items()
        ]
        for job in (board, daily_stream):
            job.merge_batch(table(spark, schemas.TRADE, trades), batch_id)
        alerts.process_batch(
            table(spark, schemas.LANDED_BAR, starmap(bar, times.items())), batch_id
        )
        return set(list_data_files(base_dir))

    first_files = run_batch(0, tickers)
    second_files = run_batch(1, "A")
    assert first_files < second_files and len(second_files - first_files) == 4
    assert len(run_batch(2, "A")) == len(second_files) and run_batch(
        3, "A"
    ) == run_batch(3, "A")
    assert rows(daily_stream.bars(spark).where("ticker = 'A'"), "transactions") == [
        (4,)
    ]


def test_failed_batch_leaves_price_board_unchanged(spark, tmp_path, monkeypatch):
    board = PriceBoard(str(tmp_path), table(spark, schemas.DIM, [symbol("A")]))
    old_df, new_df = (
        table(spark, schemas.TRADE, [make_trade(n, "2024-03-01", float(n))])
        for n in (1, 2)
    )
    board.merge_batch(old_df, 0)
    inject_failure_after_write(monkeypatch, "board")
    with pytest.raises(OSError):
        board.merge_batch(new_df, 1)
    (tmp_path / "board" / "manifest-0.json").write_text('{"version": 2, "cut off')
    assert rows(board.read(spark), "price") == [(1.0,)]

    board.merge_batch(new_df, 1)
    assert rows(board.read(spark), "price") == [(2.0,)]


def test_daily_bars_merge_late_trades_exactly_once_across_a_crash(
    spark, tmp_path, deliver, monkeypatch
):
    stream = DailyBarStream(str(tmp_path / "stream"))
    first_trade = make_trade(1, "2024-03-01T15:00", 1.0)
    deliver(stream.writer, first_trade, make_trade(2, "2024-03-04T15:00", 5.0))
    unaffected_file = list_data_files(f"{stream.folder}/bars")[-1]

    inject_failure_after_write(monkeypatch, "counted")
    late_trade = make_trade(3, "2024-03-01T14:00", 2.0)
    with pytest.raises(StreamingQueryException):
        deliver(stream.writer, first_trade, late_trade)
    deliver(stream.writer, late_trade)

    assert rows(stream.bars(spark), "open", "close", "volume") == [(2, 1, 2), (5, 5, 1)]
    assert unaffected_file in list_data_files(f"{stream.folder}/bars")


def test_alerts_are_emitted_exactly_once_across_a_crash(
    spark, tmp_path, deliver, monkeypatch
):
    stream = BreakoutAlerts(str(tmp_path / "stream"), lookback=2)

    def make_bar(hour: int, close: float) -> dict:
        return bar("A", f"2024-03-01T{hour}:00", close)

    deliver(
        stream.writer,
        make_bar(10, 5.0),
        make_bar(12, 6.0),
        make_bar(11, 99.0),
        make_bar(13, 7.0),
    )
    inject_failure_after_write(monkeypatch, "state")
    with pytest.raises(StreamingQueryException):
        deliver(stream.writer, make_bar(13, 99.0), make_bar(14, 4.0))
    deliver(stream.writer, make_bar(15, 7.0), make_bar(16, 8.0))

    assert [row[1:] for row in rows(stream.alerts(spark).drop("ticker"))] == [
        ("up", 7.0, 6.0),
        ("down", 4.0, 6.0),
        ("up", 8.0, 7.0),
    ]


def test_upsert_keeps_highest_seq_when_updates_arrive_out_of_order(
    spark, lake, deliver
):
    lake.write_bars(
        bars(spark, bar("A", "2024-01-02", 1.0, seq=99), bar("B", "2024-01-02", 1.0))
    )
    unaffected_file = list_data_files(lake.bars_path)[-1]
    job = partial(upsert_writer, lake)
    newer = bar("A", "2024-01-02", 3.0, seq=7)
    older = bar("A", "2024-01-02", 2.0, seq=5)
    deliver(job, newer)
    deliver(job, older, bar("A", "2024-01-03", 4.0, seq=6))
    deliver(job, newer)

    stored_rows = rows(lake.scan(with_seq=True), "ticker", "close", "seq")
    assert stored_rows == [("A", 3.0, 7), ("A", 4.0, 6), ("B", 1.0, None)]
    assert list_data_files(lake.bars_path)[-1] == unaffected_file


def test_price_board_does_not_overwrite_newer_trade_with_older(
    spark, tmp_path, deliver
):
    board = PriceBoard(
        str(tmp_path / "stream"), table(spark, schemas.DIM, map(symbol, "AB"))
    )
    deliver(
        board.writer,
        make_trade(5, "2024-03-01T15:00", 2.0),
        make_trade(6, "2024-03-01", ticker="OTC"),
    )
    assert rows(board.read(spark), "name", "price") == [("A Inc.", 2.0)]

    deliver(
        board.writer,
        make_trade(4, "2024-03-01T15:00", 1.0),
        make_trade(7, "2024-03-01", ticker="B"),
    )
    assert rows(board.read(spark), "name", "price") == [
        ("A Inc.", 2.0),
        ("B Inc.", 10.0),
    ]
