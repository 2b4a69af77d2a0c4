"""Tests for month index consistency under writes, crashes, and concurrent writers."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from barlake import cli, schemas, storage
from barlake.errors import ConcurrentWriteError
from barlake.lake import index, layout, maintenance
from barlake.lake.backfill import backfill, top_up
from barlake.lake.index import MonthIndex
from barlake.lake.store import Lake
from tests.support import at, bar, bars, list_data_files, day, rows, table

JANUARY_PARTITION = "ticker=A/year=2024/month=01"


def die(*_) -> None:
    raise OSError("the machine went away")


def test_writes_and_upserts_keep_index_consistent_with_files(spark, lake, monkeypatch):
    monkeypatch.setattr(index, "_MAX_PARTS", 3)
    lake.write_bars(
        bars(spark, *[bar(t, f"2024-01-0{n}") for t in "ABC" for n in (2, 3)])
    )
    lake.write_bars(bars(spark, bar("B", "2024-01-09")))
    lake.upsert_bars(bars(spark, bar("C", "2024-01-03"), bar("C", "2024-01-05")))

    assert rows(
        lake.months(), "ticker", "n_bars", "first_bar", "last_bar", "last_write"
    ) == [
        ("A", 2, at("2024-01-02"), at("2024-01-03"), 1),
        ("B", 1, at("2024-01-09"), at("2024-01-09"), 2),
        ("C", 3, at("2024-01-02"), at("2024-01-05"), 3),
    ]
    sizes = [
        Path(lake.bars_path, file).stat().st_size
        for file in list_data_files(lake.bars_path)
    ]
    assert rows(lake.months(), "ticker", "n_bytes") == list(zip("ABC", sizes))
    assert maintenance.audit(lake).isEmpty()
    assert len(lake.table().index.commits) <= 3


@pytest.mark.parametrize(
    "moment", ["before_publishing", "between_two_files", "before_settling"]
)
def test_upsert_is_atomic_on_crash_and_completes_on_retry(
    spark, lake, monkeypatch, moment
):
    def delete_partition_and_fail(*_) -> None:
        shutil.rmtree(Path(lake.bars_path, JANUARY_PARTITION))
        die()

    crash_patches = {
        "before_publishing": (index, "write_marker", die),
        "between_two_files": (layout, "write_months", delete_partition_and_fail),
        "before_settling": (MonthIndex, "with_changes", die),
    }
    lake.write_bars(bars(spark, bar("A", "2024-01-02", 1.0)))
    update = bars(spark, bar("A", "2024-01-03", 2.0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*crash_patches[moment])
        lake.upsert_bars(update)

    old_rows, new_rows = [(1.0,)], [(1.0,), (2.0,)]
    actual = rows(lake.read_bars("2024-01-01", "2024-02-01"), "close")
    assert actual == (old_rows if moment == "before_publishing" else new_rows)

    lake.upsert_bars(update)
    assert rows(lake.scan(), "close") == new_rows
    assert rows(lake.months(), "n_bars", "last_write", "stage") == [(2, 2, None)]
    assert maintenance.audit(lake).isEmpty()
    assert (
        len(list_data_files(lake.bars_path)) == 1
        and list_data_files(lake.path("stages")) == []
    )


def test_partition_stays_staged_when_write_verification_fails(spark, lake, monkeypatch):
    lake.write_bars(bars(spark, bar("A", "2024-01-02", 1.0)))
    original_write = layout.write_months
    monkeypatch.setattr(
        layout, "write_months", lambda df, path: original_write(df.limit(1), path)
    )
    with pytest.raises(
        PySparkException, match="other bars than were staged are in A 2024 1"
    ):
        lake.write_bars(
            bars(spark, bar("A", "2024-01-02", 2.0), bar("A", "2024-01-03", 3.0))
        )
    assert rows(lake.scan(), "close") == [(2.0,), (3.0,)]


def test_staging_dirs_from_other_runs_are_reported_but_not_deleted(
    spark, lake, monkeypatch, tmp_path
):
    lake.write_bars(bars(spark, bar("A", "2024-01-02", 1.0)))
    replace(lake, defer_tidy=True).write_bars(bars(spark, bar("A", "2024-01-02", 2.0)))
    (staging_dir,) = Path(lake.path("stages", "hourly")).iterdir()
    assert maintenance.leftovers(lake).isEmpty()

    monkeypatch.setattr(storage, "_own_folders", set())
    cli.main(["tidy", lake.root, "--leftovers", str(tmp_path / "list")])
    assert (
        rows(spark.read.text(str(tmp_path / "list"))) == [(str(staging_dir),)]
        and staging_dir.exists()
    )
    assert rows(spark.read.parquet(lake.bars_path), "close") == [(2.0,)]


def test_write_from_stale_snapshot_is_rejected(spark, lake):
    lake.write_bars(bars(spark, bar("A", "2024-01-02", 1.0)))
    slow_writer = lake.table()
    fast_writer = lake.table()
    fast_writer.publish(bars(spark, bar("A", "2024-01-02", 2.0)))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.publish(bars(spark, bar("A", "2024-01-02", 3.0)))
    assert rows(lake.scan(), "close") == [(2.0,)]


def test_later_of_two_concurrent_commits_is_aborted(spark, lake, monkeypatch):
    def write_marker_after_competing_commit(*marker_args) -> None:
        monkeypatch.undo()
        fast_writer.publish(bars(spark, bar("A", "2024-01-02", 2.0)))
        index.write_marker(*marker_args)

    lake.write_bars(bars(spark, bar("A", "2024-01-02", 1.0)))
    slow_writer = lake.table()
    fast_writer = lake.table()
    monkeypatch.setattr(index, "write_marker", write_marker_after_competing_commit)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.publish(bars(spark, bar("A", "2024-01-02", 3.0)))
    assert lake.table().index.commits == fast_writer.index.commits
    assert rows(lake.scan(), "close") == [(2.0,)]


def test_unindexed_partitions_are_readable_and_indexed_on_first_write(spark, lake):
    dev = replace(lake, env="dev")
    dev.write_bars(bars(spark, bar("A", "2024-01-02", 1.0)))
    shutil.copytree(dev.bars_path, lake.bars_path)
    (file,) = Path(lake.bars_path, JANUARY_PARTITION).glob("*.parquet")
    shutil.copy(file, file.with_name("a second file.parquet"))
    assert rows(lake.scan(), "close") == [(1.0,), (1.0,)]

    lake.write_bars(bars(spark, bar("B", "2024-01-02", 2.0)))
    assert rows(lake.months(), "ticker", "n_bars", "last_write") == [
        ("A", 2, 0),
        ("B", 1, 1),
    ]
    assert lake.scan().count() == 3


def test_incremental_load_recovers_from_outage_without_listing_directories(
    spark, vendor, lake
):
    backfill(
        spark, vendor, lake.root, tickers=["DOWN"], start="2024-01-01", end="2024-01-31"
    )
    assert Path(lake.bars_path).is_dir() and lake.months().isEmpty()
    assert maintenance.preview_promotion(lake, lake).isEmpty()

    lake.write_dim(table(spark, schemas.DIM, [{"ticker": "A"}]))
    sessions = [
        {"session_date": day(date_str)} for date_str in ("2024-01-15", "2024-02-15")
    ]
    calendar = table(spark, schemas.MARKET_DAY, sessions)
    assert top_up(lake, vendor, calendar).n_partitions == 2

    # A directory listing would now report January as missing and trigger a refetch.
    Path(lake.bars_path, JANUARY_PARTITION).rename(Path(lake.root, "elsewhere"))
    assert rows(top_up(lake, vendor, calendar).report, "from_date") == [
        (day("2024-02-01"),)
    ]


def test_supports_remote_root_with_glob_characters(spark, remote_root):
    lake = Lake(spark, f"{remote_root}/a[1]{{x,y}}*")
    lake.write_dim(table(spark, schemas.DIM, [{"ticker": "A"}]))
    lake.write_bars(bars(spark, bar("A", "2024-01-02"), bar("A", "2024-02-02")))
    lake.upsert_bars(bars(spark, bar("A", "2024-01-03")))
    assert lake.scan(lake.read_dim()).count() == 3
