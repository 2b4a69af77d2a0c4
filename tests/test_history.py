"""Tests for the lake's change log, time travel reads, and rollbacks."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from barlake import cli, schemas
from barlake.errors import SnapshotExpiredError
from barlake.lake import index, layout, maintenance
from barlake.lake import table as table_module
from barlake.lake.history import change_log, last_write, roll_back, scan_as_of
from barlake.lake.promotion import promote
from tests.support import bar, bars, list_data_files, day, rows, table

MONTH_PARTITION_SCHEMA = schemas.record(layout.MONTH_COLUMNS, ticker=schemas.STRING)


def make_january_bars(spark, **closes: float):
    return bars(
        spark, *[bar(ticker, "2024-01-02", close) for ticker, close in closes.items()]
    )


def test_change_log_reports_all_change_types_across_index_compaction(
    spark, lake, monkeypatch, capsys
):
    monkeypatch.setattr(index, "_MAX_PARTS", 2)
    lake.write_bars(make_january_bars(spark, A=1.0, B=1.0, C=1.0))
    emptied_months = table(
        spark, MONTH_PARTITION_SCHEMA, [{"ticker": "C", "year": 2024, "month": 1}]
    )
    lake.write_bars(
        make_january_bars(spark, A=1.0, B=2.0, D=2.0), covers=emptied_months
    )
    lake.upsert_bars(bars(spark, bar("B", "2024-01-03"), bar("C", "2024-01-03")))

    assert rows(
        change_log(lake, 1), "write", "ticker", "change", "n_before", "n_after"
    ) == [
        (2, "A", "same", 1, 1),
        (2, "B", "changed", 1, 1),
        (2, "C", "emptied", 1, 0),
        (2, "D", "added", 0, 1),
        (3, "B", "changed", 1, 2),
        (3, "C", "added", 0, 1),
    ]
    assert change_log(lake).count() == 9 and change_log(lake, 3).isEmpty()
    cli.main(["log", lake.root, "--after-write", "2"])
    assert (
        capsys.readouterr().out
        == "write 3, months added: 1\nwrite 3, months changed: 1\n"
    )

    with pytest.raises(ValueError, match="from 0 to 3"):
        change_log(lake, 4)
    shutil.rmtree(lake.table().index.unused_parts()[0])
    with pytest.raises(SnapshotExpiredError, match="write 1"):
        change_log(lake)


def test_rollback_reverts_and_restores_promotion_without_rewriting_files(spark, lake):
    dev = replace(lake, env="dev")
    lake.write_bars(
        make_january_bars(spark, A=1.0, KEPT=1.0), fetched_on=day("2024-02-01")
    )
    dev.write_bars(
        make_january_bars(spark, A=2.0, NEW=2.0), fetched_on=day("2024-03-01")
    )
    old_rows = rows(lake.scan())
    files = list_data_files(lake.bars_path)
    promote(dev, lake)
    new_rows = rows(lake.scan())
    assert rows(scan_as_of(lake, 1)) == old_rows != new_rows
    assert (
        scan_as_of(lake, 0).isEmpty() and scan_as_of(lake, 1, ["A", "NEW"]).count() == 1
    )

    assert roll_back(lake, 1) == 2 and rows(lake.scan()) == old_rows
    assert roll_back(lake, 1) == 0 and last_write(lake) == 3
    assert roll_back(lake, 2) == 2 and rows(lake.scan()) == new_rows

    cli.main(["roll-back", lake.root, "1"])
    lake.tidy()
    assert rows(lake.scan()) == old_rows and list_data_files(lake.bars_path) == files
    fetch_dates = dict(rows(lake.table().entries(), "ticker", "fetched_on"))
    assert fetch_dates == {
        "A": day("2024-02-01"),
        "KEPT": day("2024-02-01"),
        "NEW": None,
    }
    assert maintenance.audit(lake).isEmpty()


def test_rollback_to_expired_snapshot_fails_atomically(spark, lake):
    lake.write_bars(make_january_bars(spark, A=1.0))
    lake.write_bars(make_january_bars(spark, A=1.0, B=1.0))
    assert rows(scan_as_of(lake, 1), "ticker", "close") == [("A", 1.0)]

    lake.write_bars(make_january_bars(spark, A=2.0))
    with pytest.raises(SystemExit, match="bars of write 1 were tidied away"):
        cli.main(["roll-back", lake.root, "1"])
    with pytest.raises(SnapshotExpiredError):
        scan_as_of(lake, 2)
    assert rows(lake.scan(), "ticker", "close") == [("A", 2.0), ("B", 1.0)]


def test_only_missing_file_paths_are_collected_to_driver(spark, lake, monkeypatch):
    lake.write_bars(make_january_bars(spark, **{"A": 1.0, "X:B": 1.0, "C": 1.0}))
    deleted_file = Path(lake.bars_path, list_data_files(lake.bars_path)[-1])
    deleted_file.unlink()
    checked_paths = []
    original_lookup = table_module.missing_paths
    monkeypatch.setattr(
        table_module,
        "missing_paths",
        lambda *args: checked_paths.extend(args[1]) or original_lookup(*args),
    )
    assert (
        lake.table().lost_paths(lake.months()) == checked_paths == [str(deleted_file)]
    )
