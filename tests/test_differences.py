"""Tests for the row-level diff of bars between two lakes."""

import shutil
from dataclasses import replace
from pathlib import Path

from barlake import cli
from barlake.lake.differences import diff_bars
from tests.support import NAN, bar, bars, rows


def test_diff_reports_each_difference_without_reading_identical_months(
    spark, lake, tmp_path
):
    def bar_at(hour: int, **overrides) -> dict:
        return bar("A", f"2024-01-02T{hour:02}:00", **overrides)

    mirror = replace(lake, root=str(tmp_path / "mirror"))
    shared_bars = [bar_at(0), bar("A", "2024-01-03"), bar("EQUAL", "2024-01-02")]
    primary_bars = [
        bar_at(1),
        bar_at(2),
        bar_at(2),
        bar_at(3),
        bar_at(5, low=None),
        bar_at(6, open=-0.0, high=NAN),
    ]
    mirror_bars = [
        bar_at(1, vwap=9.9),
        bar_at(2),
        bar_at(4),
        bar_at(5, high=None),
        bar_at(6, open=0.0, high=None),
    ]
    duplicate_key_bars = [bar_at(7, open=1.0), bar_at(7, open=2.0)]
    lake.write_bars(
        bars(
            spark,
            *shared_bars,
            *primary_bars,
            *duplicate_key_bars,
            bar("B", "2024-02-01T09:00"),
        )
    )
    mirror.write_bars(
        bars(spark, *shared_bars, *mirror_bars, *reversed(duplicate_key_bars))
    )
    for side in (lake, mirror):
        shutil.rmtree(Path(side.bars_path, "ticker=EQUAL"))

    diffs = rows(diff_bars(lake, mirror, wave_months=1))
    assert [(ticker, time.hour, *rest) for ticker, time, *rest in diffs] == [
        ("A", 1, "changed", 1, 1, "vwap"),
        ("A", 2, "changed", 2, 1, None),
        ("A", 3, "missing", 1, 0, None),
        ("A", 4, "surplus", 0, 1, None),
        ("A", 5, "changed", 1, 1, "high,low"),
        ("B", 9, "missing", 1, 0, None),
    ]
    cli.main(["diff", lake.root, mirror.root, str(tmp_path / "found")])
    assert rows(spark.read.parquet(str(tmp_path / "found"))) == diffs
    assert diff_bars(lake, lake).isEmpty()
