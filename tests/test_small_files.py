"""Tests for lakes with many small partitions, whose files executors list, read and write."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barlake import schemas, small_files
from barlake.lake import maintenance
from barlake.lake.store import Lake
from barlake.session import using_settings
from barlake.storage import write_table
from tests.support import assert_tables_equal, bar, bars, list_data_files, rows

TICKERS = ["0700", "X:BTC", "a b+c", "p%41/q=}", "Ω", *(f"T{i}" for i in range(35))]


@pytest.fixture
def wide_lake(spark, lake) -> Lake:
    closes = [
        ("2024-01-03", 1.0),
        ("2024-01-02", 3.0),
        ("2024-01-02", 2.0),
        ("2024-02-01", None),
    ]
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        lake.write_bars(
            bars(spark, *[bar(ticker, *row) for ticker in TICKERS for row in closes])
        )
    return lake


@pytest.mark.usefixtures("far_time_zone")
def test_executor_reads_match_native_reader_without_driver_file_listing(
    wide_lake, remote_root
):
    remote_lake = replace(wide_lake, root=f"{remote_root}/lake")
    for df in (wide_lake.scan(), wide_lake.table().survey()):
        assert not [file for file in df.inputFiles() if "/bars/" in file]
    assert_tables_equal(wide_lake.scan(with_seq=True), remote_lake.scan(with_seq=True))
    assert maintenance.audit(remote_lake).isEmpty()

    files = list_data_files(wide_lake.bars_path)
    january_file = pq.ParquetFile(Path(wide_lake.bars_path, files[0]))
    assert len(files) == 2 * len(TICKERS)
    assert january_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert january_file.schema_arrow.names == schemas.BAR.names[1:]
    assert january_file.read()["close"].to_pylist() == [3.0, 2.0, 1.0]


def test_scan_combines_small_large_and_staged_partitions(spark, wide_lake, monkeypatch):
    wide_lake.upsert_bars(
        bars(spark, *[bar("T0", f"2024-01-{n:02}", 4.0) for n in range(1, 31)])
    )
    replace(wide_lake, defer_tidy=True).write_bars(
        bars(spark, bar("T1", "2024-01-09", 5.0))
    )
    (max_bytes,) = wide_lake.months().agg(F.max("n_bytes")).first()
    monkeypatch.setattr(small_files, "LARGE_FILE_BYTES", max_bytes)
    mixed_df = wide_lake.scan()
    assert len([file for file in mixed_df.inputFiles() if "/bars/" in file]) == 1
    monkeypatch.setattr(small_files, "LARGE_FILE_BYTES", 0)
    assert_tables_equal(mixed_df, wide_lake.scan())


def test_missing_or_corrupt_file_fails_scan_and_is_reported_by_audit(wide_lake):
    corrupt_file, missing_file = (
        next(Path(wide_lake.bars_path).glob(f"ticker=T{n}/*/*/*")) for n in (0, 1)
    )
    corrupt_file.write_bytes(b"made up for the test, and not Parquet")
    missing_file.unlink()
    for skipped, failing in (("T0", "T1"), ("T1", "T0")):
        with pytest.raises(PySparkException, match=f"ticker={failing}/"):
            wide_lake.scan(set(TICKERS) - {skipped}).count()
    problems = rows(maintenance.audit(wide_lake), "ticker", "problem")
    assert problems == [("T0", "missing"), ("T1", "missing")]


def test_task_retry_is_idempotent_and_returns_rows_for_existing_partitions(
    spark, tmp_path
):
    df = spark.range(0, 6, 1, 1).withColumn("part", F.expr("id DIV 2"))
    root = str(tmp_path / "table")
    write_table(df.where("part = 1"), root, partition_by=["part"], grouped=True)
    remaining_df = small_files.write_new_partitions(df, root, ["part"])
    for _ in range(2):
        assert rows(remaining_df, "id") == [(2,), (3,)]
        assert rows(spark.read.parquet(root), "id") == rows(df, "id")


def test_failed_write_of_new_table_leaves_no_partial_output(spark, tmp_path):
    def fail_after_last_batch(batches):
        yield from batches
        raise OSError("the machine went away")

    df = spark.range(0, 50_000, 1, 1).withColumn("part", F.expr("id DIV 1000"))
    failing_df = df.mapInArrow(fail_after_last_batch, df.schema)
    with pytest.raises(Exception, match="the machine went away"):
        write_table(
            failing_df, str(tmp_path / "table"), partition_by=["part"], grouped=True
        )
    assert not (tmp_path / "table").exists()


def test_executors_overwrite_current_run_files_and_fall_back_to_native_writer(
    spark, tmp_path
):
    def write(factor: int, mode: str) -> list[str]:
        df = spark.range(0, 3, 1, 1).selectExpr(f"id * {factor} AS n", "id AS part")
        write_table(df, str(root), mode=mode, partition_by=["part"], grouped=True)
        return list_data_files(root)

    root = tmp_path / "table"
    old_files = write(1, "error")
    (root / old_files[1]).rename(root / "part=1" / "from-another-run.parquet")
    new_files = write(10, "overwrite")
    writers = [
        pq.read_metadata(root / file).created_by.split()[0] for file in new_files
    ]
    assert writers == ["parquet-cpp-arrow", "parquet-mr", "parquet-cpp-arrow"]
    assert not set(old_files) & set(new_files)
    assert len(write(100, "append")) == 6
    assert rows(spark.read.parquet(str(root)), "n") == [
        (n,) for n in (0, 0, 10, 20, 100, 200)
    ]
