"""Tests for the daily table's incremental refresh, checked against a full rebuild."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barlake.lake import daily_table, history, layout
from barlake.lake.daily_table import DailyTable
from barlake.lake.journal import Journal
from barlake.operators.joins import to_ticker_df
from barlake.plans.lake import refresh_daily_features
from tests.support import (
    assert_tables_equal,
    bar,
    bars,
    list_data_files,
    day,
    get_final_plan,
    rows,
)

HISTORY = [
    *[
        bar("THIN", f"{year}-06-01T15:00", year - 2000.0)
        for year in (2017, 2018, 2021, 2024)
    ],
    *[
        bar("BUSY", f"{y}-0{n}-01T15:00", float(n))
        for y in range(2020, 2025)
        for n in (3, 6, 9)
    ],
    bar("IDLE", "2024-01-02T15:00"),
]

# A corrected close, a close updated to null, and an evening bar that falls in the next UTC month.
UPDATES = [
    bar("BUSY", "2022-09-01T15:00", 50.0),
    bar("THIN", "2021-06-01T15:00", None),
    bar("THIN", "2024-02-01T00:00", 7.0),
]


@pytest.fixture
def table(spark, lake) -> DailyTable:
    lake.write_bars(bars(spark, *HISTORY))
    daily = DailyTable(lake, lookback=2)
    daily.build()
    return daily


def assert_matches_full_rebuild(table: DailyTable) -> None:
    rebuilt = replace(table, lake=replace(table.lake, env="dev"))
    rebuilt.lake.write_bars(table.lake.scan())
    rebuilt.build()
    assert_tables_equal(table.read(), rebuilt.read())


def test_refresh_reads_and_rewrites_only_affected_partitions(spark, table):
    before = set(list_data_files(table.path))
    unaffected_files = [
        file
        for root in (table.path, table.lake.bars_path)
        for partition in ("ticker=BUSY/year=2020", "ticker=IDLE")
        for file in Path(root, partition).rglob("*.parquet")
    ]
    contents = [file.read_bytes() for file in unaffected_files]
    for file in unaffected_files:
        file.write_bytes(b"made-up bytes that cannot be read")
    table.refresh(bars(spark, *UPDATES))
    for file, content in zip(unaffected_files, contents):
        file.write_bytes(content)

    after = set(list_data_files(table.path))
    assert sorted(str(Path(file).parent) for file in after - before) == [
        "ticker=BUSY/year=2022",
        "ticker=BUSY/year=2023",
        "ticker=THIN/year=2021",
        "ticker=THIN/year=2024",
    ]
    assert_matches_full_rebuild(table)
    table.refresh(bars(spark, *UPDATES))
    assert set(list_data_files(table.path)) == after


def test_refresh_recovers_from_failure_during_partition_overwrite(
    spark, table, monkeypatch
):
    def delete_partition_and_fail(*_, **__):
        (file,) = Path(table.path, "ticker=BUSY/year=2022").glob("*.parquet")
        file.unlink()
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily_table, "write_table", delete_partition_and_fail)
        table.refresh(bars(spark, *UPDATES))
    table.refresh(bars(spark, *UPDATES))
    assert_matches_full_rebuild(table)


def test_catch_up_applies_overwritten_months_and_rollbacks(spark, table):
    before = rows(table.read())
    last_applied_write = history.last_write(table.lake)
    replace(table.lake, defer_tidy=True).write_bars(bars(spark, *UPDATES))
    last_applied_write = table.catch_up(last_applied_write)
    assert last_applied_write == 2 and rows(table.read()) != before
    assert_matches_full_rebuild(table)

    history.roll_back(table.lake, 1)
    assert table.catch_up(last_applied_write) == 3 and rows(table.read()) == before


def test_pyarrow_partition_io_matches_native_spark_io(spark, table, remote_root):
    files = [Path(table.path, file) for file in list_data_files(table.path)]
    assert all("arrow" in pq.read_metadata(file).created_by for file in files)
    assert not table.read().inputFiles()

    remote = replace(table, lake=replace(table.lake, root=f"{remote_root}/lake"))
    assert_tables_equal(table.read(), remote.read())
    tickers = to_ticker_df(spark, ["BUSY", "THIN", "NOSUCH"])
    local_partitions, remote_partitions = (
        layout.list_year_partitions(spark, x.path, tickers) for x in (table, remote)
    )
    assert rows(local_partitions) == rows(remote_partitions) != []
    assert_tables_equal(table._read(local_partitions), remote._read(remote_partitions))


def test_build_reads_each_month_once(spark, lake, file_reads):
    lake.write_bars(bars(spark, *HISTORY))
    file_reads()
    DailyTable(lake).build()
    paths = [path for path, _ in file_reads()]
    assert len(paths) == len(set(paths)) == len(HISTORY)


def test_refresh_finds_changed_years_in_one_shuffle(spark, table, monkeypatch):
    committed = []
    monkeypatch.setattr(Journal, "commit", lambda _, df: committed.append(df))
    table.refresh(bars(spark, *UPDATES))
    plan = get_final_plan(committed[0])
    assert (
        plan.count("Exchange") == plan.count("Window [lag") == 1 and "Join" not in plan
    )


def test_refresh_does_not_broadcast_prior_closes(spark, odd_tables):
    assert "BroadcastHashJoin" not in get_final_plan(
        refresh_daily_features(spark, odd_tables)
    )


def test_refresh_skips_invalid_closes_and_bars_with_missing_keys(spark, table):
    null_close = bar("THIN", "2018-06-01T15:00", None)
    negative_close = bar("IDLE", "2025-01-02T15:00", -1.0)
    missing_key_bars = [
        bar(None, "2024-06-01T15:00"),
        bar("", "2024-06-01T15:00"),
        bar("THIN", None),
    ]
    table.refresh(
        bars(spark, null_close, null_close, negative_close, *missing_key_bars)
    )
    assert not Path(table.path, "ticker=IDLE/year=2025").exists()

    table.refresh(
        bars(spark, *[bar("THIN", "2024-06-01T15:00", close) for close in (1.0, 34.0)])
    )
    assert rows(table.read().where("ticker = 'THIN'").drop("ticker")) == [
        (day("2017-06-01"), 17.0, None, None),
        (day("2021-06-01"), 21.0, 21 / 17 - 1, None),
        (day("2024-06-01"), 34.0, 34 / 21 - 1, 1.0),
    ]
    table.refresh(bars(spark))
    assert_matches_full_rebuild(table)
