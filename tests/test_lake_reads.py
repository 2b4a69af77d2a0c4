"""Tests that lake jobs minimize small-file reads and prune unused columns."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.lake import layout, maintenance, promotion
from barlake.lake.daily_table import DailyTable
from barlake.lake.differences import diff_bars
from barlake.lake.price_shifts import detect_price_shifts
from barlake.lake.store import Lake
from barlake.lake.table import BarTable
from barlake.plans.strategies import MOMENTUM_VS_HOLD
from barlake.plans.streams import stream_bar_upserts
from barlake.research.lake_backtest import backtest_lake
from tests.support import assert_tables_equal, bar, bars, get_final_plan, rows


@pytest.fixture
def filled(spark, lake) -> Lake:
    prices = [
        ("2024-01-02T15:00", 1.0),
        ("2024-01-03T15:00", 2.0),
        ("2024-02-01T15:00", 3.0),
    ]
    lake.write_bars(
        bars(spark, *[bar(ticker, *price) for ticker in "AB" for price in prices])
    )
    return lake


@pytest.fixture
def published(monkeypatch) -> list:
    """Capture the batches passed to subsequent ``BarTable.publish`` calls."""
    batches, original_publish = [], BarTable.publish
    monkeypatch.setattr(
        BarTable,
        "publish",
        lambda *a, **k: batches.append(a[1]) or original_publish(*a, **k),
    )
    return batches


def decoded(reads: list[tuple[str, list[str]]]) -> set[str]:
    return {name for _, columns in reads for name in columns}


def get_scanned_index_files(df: DataFrame) -> list[str]:
    return [file for file in df.inputFiles() if "/index/" in file]


def test_ticker_summary_reads_only_timestamp(filled, file_reads):
    actual = rows(maintenance.summarize_tickers(filled), "ticker", "n_bars", "n_months")
    assert actual == [("A", 3, 2), ("B", 3, 2)]
    assert decoded(file_reads()) == {"timestamp"}


def test_projection_is_consistent_across_task_staged_and_native_reads(
    spark, filled, file_reads, remote_root
):
    replace(filled, defer_tidy=True).write_bars(
        bars(spark, bar("B", "2024-01-09", 5.0))
    )
    columns = [
        "ticker",
        "timestamp",
        "volume",
        "close",
        "seq",
        "year",
        "month",
        "revision",
    ]
    for source in (filled, replace(filled, root=f"{remote_root}/lake")):
        projected_df = source.scan(with_seq=True, values=["volume", "close"])
        assert projected_df.columns == columns
        assert_tables_equal(projected_df, filled.scan(with_seq=True).select(*columns))


def test_price_shift_detection_reads_only_timestamp_and_close(
    spark, filled, file_reads
):
    shifts = detect_price_shifts(filled, bars(spark, bar("A", "2024-01-03T15:00", 2.0)))
    assert rows(shifts, "ticker", "month", "n_compared", "ratio") == [("A", 1, 1, 1.0)]
    assert decoded(file_reads()) == {"timestamp", "close"}


def test_daily_table_reads_only_timestamp_and_close(filled, file_reads):
    table = DailyTable(filled)
    table.build()
    table.catch_up(0)
    assert rows(table.read(), "ticker", "close") == [
        (x, n) for x in "AB" for n in (1.0, 2.0, 3.0)
    ]
    assert decoded(file_reads()) == {"timestamp", "close"}


def test_upsert_avoids_sort_aggregate_and_overrides_any_revision(
    spark, filled, published
):
    lake = replace(filled, defer_tidy=True)
    ts = "2024-01-03T15:00"
    lake.write_bars(
        bars(spark, bar("A", ts, 7.0, seq=2**63 - 1), bar("A", ts, 6.0, seq=5))
    )
    lake.upsert_bars(bars(spark, bar("A", ts, None, seq=1), bar("B", ts, 9.0, seq=2)))
    assert "SortAggregate" not in get_final_plan(published[-1])
    january_rows = (
        lake.scan().where("month = 1").orderBy("ticker", "timestamp").collect()
    )
    assert [(row.ticker, row.close) for row in january_rows] == [
        ("A", None),
        ("B", 1.0),
        ("B", 9.0),
    ]


def test_compaction_opens_each_file_once(filled, file_reads, tmp_path):
    assert maintenance.compact(filled, str(tmp_path / "copy")).count() == 6
    paths = [path for path, _ in file_reads()]
    assert len(paths) == len(set(paths)) == 4


def test_diff_opens_each_changed_file_once(spark, filled, file_reads):
    dev = replace(filled, env="dev")
    dev.write_bars(filled.scan().withColumn("close", F.expr("if(close = 3, 4, close)")))
    file_reads()
    actual = rows(diff_bars(filled, dev), "ticker", "fields")
    assert actual == [("A", "close"), ("B", "close")]
    paths = [path for path, _ in file_reads()]
    assert len(paths) == len(set(paths)) == 4


@pytest.mark.parametrize("remember_seq", [False, True])
def test_upsert_into_new_partitions_avoids_extra_shuffle(
    spark, lake, published, remember_seq
):
    duplicates = [bar("A", "2024-01-02", float(seq), seq=seq) for seq in (2, 3, 1)]
    lake.upsert_bars(bars(spark, *duplicates), remember_seq=remember_seq)
    assert "Exchange" not in get_final_plan(published[-1])
    assert rows(lake.scan(with_seq=True), "close", "seq") == [
        (3.0, 3 if remember_seq else None)
    ]


def test_promotion_planning_reads_only_timestamp(spark, filled, file_reads):
    dev = replace(filled, env="dev")
    last_ts = {"A": "2024-01-03T15:00", "B": "2024-01-04T15:00"}
    dev.write_bars(
        bars(
            spark,
            *[bar(x, t) for x in last_ts for t in ("2024-01-02T15:00", last_ts[x])],
        )
    )
    file_reads()
    plan = promotion.plan_promotion(dev, filled).where("month = 1")
    assert rows(plan, "ticker", "action") == [("A", "replaced"), ("B", "held")]
    assert decoded(file_reads()) == {"timestamp"}


def test_streaming_upsert_summary_reads_only_required_columns(
    spark, odd_tables, file_reads
):
    summary_df = stream_bar_upserts(spark, odd_tables)
    file_reads()
    assert summary_df.collect()
    assert decoded(file_reads()) == {"timestamp", "close", "volume", "seq"}


def test_backtest_reads_only_timestamp_and_close(filled, file_reads):
    backtest_lake(filled, "2024-01-01", "2024-12-31", MOMENTUM_VS_HOLD)
    reads = file_reads()
    assert len(reads) == 4 and decoded(reads) == {"timestamp", "close"}


def test_write_hashes_each_bar_once_per_seed(spark, lake, monkeypatch):
    written_dfs = []
    original_write = layout.write_months
    monkeypatch.setattr(
        layout,
        "write_months",
        lambda *a: written_dfs.append(a[0]) or original_write(*a),
    )
    lake.write_bars(
        bars(spark, bar("A", "2024-01-02", 1.0), bar("A", "2024-02-02", None))
    )
    assert get_final_plan(written_dfs[0]).count("xxhash64(") == 2
    assert lake.table().index.head.batch_digest == maintenance.compute_lake_digest(lake)


def test_upsert_finalizes_partitions_without_rescanning_index(
    spark, filled, monkeypatch
):
    surveyed_dfs = []
    original_survey = BarTable.survey
    monkeypatch.setattr(
        BarTable, "survey", lambda *a: surveyed_dfs.append(a[1]) or original_survey(*a)
    )
    filled.upsert_bars(bars(spark, bar("A", "2024-01-04T15:00", 4.0)))
    assert [get_scanned_index_files(months) for months in surveyed_dfs] == [[]]
    assert rows(filled.scan(["A"]), "close") == [(1.0,), (2.0,), (3.0,), (4.0,)]


def test_query_on_updated_index_prunes_unused_columns(spark, filled):
    filled.write_bars(bars(spark, bar("A", "2024-01-04T15:00", 4.0)))
    counts = filled.months().select("ticker", "month", "n_bars", "last_write")
    assert rows(counts) == [
        ("A", 1, 1, 2),
        ("A", 2, 1, 1),
        ("B", 1, 2, 1),
        ("B", 2, 1, 1),
    ]
    plan = get_final_plan(counts)
    assert "SortAggregate" not in plan and "digest" not in plan


def test_copy_months_does_not_rescan_index(filled, published, file_reads):
    dev = replace(filled, env="dev")
    dev.copy_months(filled, filled.months().where("month = 1"))
    assert [get_scanned_index_files(batch) for batch in published] == [[]]
    assert_tables_equal(dev.scan(), filled.scan().where("month = 1"))


def test_scan_months_evaluates_requested_partitions_once(spark, filled, file_reads):
    calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda _: calls.add(1) or "A", "string", useArrow=False
    ).asNondeterministic()
    tickers_df = spark.range(1).select(counting_udf("id").alias("ticker"))
    result_df = filled.scan_months(
        tickers_df.withColumns({"year": F.lit(2024), "month": F.lit(1)})
    )
    assert rows(result_df, "ticker", "close") == [("A", 1.0), ("A", 2.0)]
    assert calls.value == 1


def test_promotion_preview_shuffles_and_sorts_once(spark, filled):
    dev = replace(filled, env="dev")
    prices = [("2024-01-02T15:00", 1.0), ("2024-01-04T15:00", 4.0)]
    dev.write_bars(
        bars(
            spark,
            *[bar("A", *price) for price in prices * 2],
            bar("B", prices[0][0], None),
        )
    )
    preview = maintenance.preview_promotion(dev, filled)
    assert rows(preview) == [("A", 2024, 1, 1, 1, 1, 0), ("B", 2024, 1, 0, 1, 0, 1)]
    plan = get_final_plan(preview)
    assert plan.count("Exchange ") == plan.count(" Sort [") == 1
