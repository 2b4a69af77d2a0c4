"""Tests for legacy lakes with many tickers, whose small files are read directly in Spark tasks."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake import small_files
from barlake.sources.legacy import read_legacy_bars
from tests.support import NAN, rows

EPOCH_NANOS = 1_704_153_600_123_456_789
SCHEMA_VARIANTS = [
    {
        "timestamp": pa.array([EPOCH_NANOS, -1], pa.timestamp("ns", "UTC")),
        "volume": [1, 2**60 + 1],
    },
    {"timestamp": pa.array([5, None], pa.timestamp("ms")), "transactions": [2.5, NAN]},
    {"timestamp": [EPOCH_NANOS] * 2, "volume": pa.array([1, 2**64 - 1], pa.uint64())},
    {"ticker": ["other", None], "close": pa.array([0.1, None], pa.float32())},
]


@pytest.mark.usefixtures("far_time_zone")
def test_task_reads_match_native_reader_on_mixed_schemas(spark, tmp_path, monkeypatch):
    data_by_ticker = {
        f"T{i} +%3A": SCHEMA_VARIANTS[i % len(SCHEMA_VARIANTS)] for i in range(36)
    }
    for ticker, columns in (
        data_by_ticker | {"CAPITALS": {"Close": [1.0, 2.0]}}
    ).items():
        partition_dir = tmp_path / f"ticker={ticker}" / "year=2024" / "month=01"
        partition_dir.mkdir(parents=True)
        pq.write_table(pa.table(columns), partition_dir / "data.parquet")
        (partition_dir / "notes.txt").write_text("no bars")

    actual = read_legacy_bars(spark, str(tmp_path))
    assert len([file for file in actual.inputFiles() if "ticker=" in file]) == 1
    monkeypatch.setattr(small_files, "FEW_PATHS", 100)
    expected = read_legacy_bars(spark, str(tmp_path))
    assert actual.dtypes == expected.dtypes
    assert len(rows(actual)) == 74 and rows(actual) == rows(expected)
