"""Tests for lake writes, reads, upserts, and maintenance."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from barlake import schemas
from barlake.errors import EmptyUniverseError
from barlake.functions.widths import BarInterval
from barlake.lake import layout, maintenance
from barlake.lake.layout import BatchSize
from barlake.lake.store import Lake
from barlake.operators.bars import close_series, daily_closes
from barlake.operators.joins import to_ticker_df
from barlake.operators.resample import resample_to_widths
from barlake.plans.lake import lake_compact
from barlake.plans.lake_sql import COMPACT_MONTHS_SQL
from barlake.session import using_settings
from barlake.sources.tables import read_landed_bars
from tests.support import (
    assert_tables_equal,
    at,
    bar,
    bars,
    list_data_files,
    collect_in_order,
    rows,
    run_sql,
    sample_data_dir,
    table,
)


def months(lake: Lake) -> list[str]:
    return [str(Path(file).parent) for file in list_data_files(lake.bars_path)]


def closes(lake: Lake) -> list[tuple]:
    return rows(lake.scan(), "ticker", "close")


def corrupt_month_file(lake: Lake, partition: str) -> None:
    """Overwrite a month partition's file with invalid bytes so that any read of it fails."""
    (file,) = Path(lake.bars_path, partition).glob("*.parquet")
    file.write_bytes(b"this is not Parquet")


@pytest.mark.usefixtures("far_time_zone")
def test_writes_one_sorted_snappy_file_per_ticker_and_utc_month(spark, lake):
    batch = bars(
        spark,
        bar("A", "2024-01-31T23:00"),
        bar("A", "2024-02-01T00:00"),
        bar("A", "2024-01-02"),
        bar("A", "2024-01-02"),
        bar("", "2024-01-02"),
        bar("B", None),
    )
    size = lake.write_bars(batch)

    assert size == BatchSize(4, n_tickers=1, n_partitions=2, n_rejected=2)
    assert lake.bars_path.endswith("/prod/bars/hourly")
    assert months(lake) == [
        "ticker=A/year=2024/month=01",
        "ticker=A/year=2024/month=02",
    ]
    january_file = pq.ParquetFile(
        Path(lake.bars_path, list_data_files(lake.bars_path)[0])
    )
    assert january_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert january_file.schema_arrow.names == schemas.BAR.names[1:]
    timestamps = ["2024-01-02", "2024-01-02", "2024-01-31T23:00"]
    assert january_file.read()["timestamp"].to_pylist() == list(map(at, timestamps))


def test_write_overwrites_only_affected_partitions(spark, lake):
    initial_bars = (
        bar("A", "2024-01-02", 1.0),
        bar("A", "2024-02-01", 2.0),
        bar("B", "2024-01-02", 3.0),
    )
    lake.write_bars(bars(spark, *initial_bars))
    _, *unaffected_files = list_data_files(lake.bars_path)

    for _ in range(2):
        lake.write_bars(bars(spark, bar("A", "2024-01-25", 4.0)))
    lake.write_bars(bars(spark))

    assert closes(lake) == [("A", 2.0), ("A", 4.0), ("B", 3.0)]
    assert list_data_files(lake.bars_path)[1:] == unaffected_files


def test_skewed_partition_is_written_as_single_file(spark, lake):
    large_df = bars(spark, bar("A", "2024-01-02")).crossJoin(spark.range(3_000_001))
    small_df = bars(
        spark, *[bar("B", f"2024-{month:02}-02") for month in range(1, 11)] * 40
    )
    size = lake.write_bars(large_df.drop("id").union(small_df))
    assert (
        size.n_rows == 3_000_401 and len(months(lake)) == len(set(months(lake))) == 11
    )


def test_write_evaluates_source_once(spark, lake):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    source_df = bars(
        spark, bar("A", "2024-01-02"), bar("B", "2024-01-02"), bar("B", None)
    )
    assert lake.write_bars(
        source_df.mapInArrow(count_rows, source_df.schema)
    ) == BatchSize(2, 2, 2, 1)
    assert row_counter.value == 3


def test_empty_batch_writes_no_files(spark, lake):
    assert lake.write_bars(bars(spark)) == BatchSize(0, 0, 0, 0)
    assert not any(path.is_file() for path in Path(lake.root).rglob("*"))


def test_latest_revision_is_preserved_across_copy_upsert_and_compaction(
    spark, lake, tmp_path
):
    timestamps = [f"2024-01-{n:02}T15:00" for n in range(1, 21)]
    revisions = [bar("A", ts, close) for close in (3.0, 1.0, 2.0) for ts in timestamps]
    lake.write_bars(bars(spark, *revisions).repartition(5))
    dev = replace(lake, env="dev")
    dev.write_bars(lake.scan())
    dev.upsert_bars(bars(spark, bar("A", "2024-01-25T15:00", 2.0)))
    compacted_df = maintenance.compact(lake, str(tmp_path / "compact"))

    for df in (lake.read_bars("2024-01-01", "2024-02-01"), dev.scan(), compacted_df):
        assert set(rows(daily_closes(df), "close")) == {(2.0,)}


def test_lake_closes_match_landed_bar_closes(spark, lake):
    landed_df = read_landed_bars(spark, sample_data_dir("sf0.01"))
    lake.write_bars(landed_df)
    assert_tables_equal(daily_closes(lake.scan()), daily_closes(landed_df))
    assert_tables_equal(close_series(lake.scan()).frame, close_series(landed_df).frame)


def test_tickers_round_trip_unchanged(spark, lake):
    tickers = ["0700", "BRK.B", "X:BTCUSD", "a b", "abc", "aBc", "p%41/q=}", "Ω"]
    lake.write_bars(bars(spark, *[bar(ticker, "2024-01-02") for ticker in tickers]))

    assert collect_in_order(lake.list_tickers()) == [
        (ticker,) for ticker in sorted(tickers)
    ]
    for ticker in tickers:
        assert rows(lake.read_ticker(ticker, "2024-01-01", "2024-02-01"), "ticker") == [
            (ticker,)
        ]


def test_read_range_ends_at_midnight_unless_end_of_day_is_set(spark, lake):
    timestamps = [
        "2024-01-31T23:00",
        "2024-02-01T00:00",
        "2024-02-01T23:59:59.999",
        "2024-02-02",
    ]
    lake.write_bars(
        bars(spark, *[bar(ticker, ts) for ticker in "BA" for ts in timestamps])
    )

    def read_range(**options) -> list[tuple]:
        df = lake.read_bars(datetime(2024, 1, 31, 23), "2024-02-01", **options)
        assert df.columns == [*schemas.BAR.names, "revision"]
        return collect_in_order(df, "timestamp", "ticker")

    assert read_range() == [
        (at(ts), ticker) for ts in timestamps[:2] for ticker in "AB"
    ]
    assert read_range(end_of_day=True, tickers=["A", "A", "b"]) == [
        (at(ts), "A") for ts in timestamps[:3]
    ]


def test_empty_reads_return_full_schema(spark, lake):
    missing_table_df = lake.read_bars("2024-01-01", "2024-02-01")
    assert rows(lake.list_tickers()) == []
    lake.write_bars(bars(spark, bar("A", "2024-01-15")))
    for empty_df in (
        missing_table_df,
        lake.read_bars("2024-01-01", "2024-02-01", []),
        lake.read_bars("2024-01-01", "2024-02-01", ["NOSUCH", ""]),
        lake.read_bars("2024-01-20", "2024-01-10"),
        replace(lake, env="dev").read_bars("2024-01-01", "2024-02-01"),
        replace(lake, width=BarInterval("day")).read_bars("2024-01-01", "2024-02-01"),
    ):
        assert (empty_df.drop("revision").schema, empty_df.count()) == (schemas.BAR, 0)


def test_reads_and_upserts_prune_partitions(spark, lake):
    lake.write_bars(
        bars(spark, *[bar(t, d) for t in "AB" for d in ("2024-01-05", "2024-02-05")])
    )
    corrupt_month_file(lake, "ticker=A/year=2024/month=02")
    assert len(rows(lake.read_bars("2024-01-01", "2024-01-31"))) == 2
    assert len(rows(lake.read_ticker("B", "2024-01-01", "2024-03-01"))) == 2

    corrupt_month_file(lake, "ticker=B/year=2024/month=01")
    lake.upsert_bars(bars(spark, bar("A", "2024-01-06"), bar("B", "2024-02-06")))
    assert len(rows(lake.read_ticker("A", "2024-01-01", "2024-01-31"))) == 2


def test_pruned_partitions_are_not_listed_even_with_many_tickers(spark, lake):
    tickers = [f"T{i}" for i in range(501)]
    lake.write_bars(
        bars(spark, *[bar(t, f"2024-0{n}-05") for t in tickers[:2] for n in (1, 2)])
    )
    # Spark's partition discovery fails if it lists this directory.
    conflicting_dir = Path(lake.bars_path, "ticker=T0/year=2024/month=02/trap=1")
    conflicting_dir.mkdir()
    (conflicting_dir / "made-up.parquet").write_bytes(b"this is not Parquet")
    with pytest.raises(PySparkException, match="CONFLICTING"):
        lake.table().survey()

    assert (lake.scan().count(), lake.list_tickers().count()) == (4, 2)
    assert (
        lake.read_bars("2023-01-01", "2024-01-31", to_ticker_df(spark, tickers)).count()
        == 2
    )
    lake.upsert_bars(bars(spark, *[bar(ticker, "2024-01-06") for ticker in tickers]))
    assert lake.read_bars("2024-01-01", "2024-01-31").count() == 503


def test_stale_streaming_updates_are_ignored_after_batch_upsert(spark, lake):
    def upsert_with_seq(seq: int, close: float) -> None:
        updates = [bar("A", ts, close, seq=seq) for ts in ("2024-01-02", "2024-01-03")]
        lake.upsert_bars(bars(spark, *updates), remember_seq=True)

    upsert_with_seq(7, 7.0)
    lake.upsert_bars(bars(spark, bar("A", "2024-01-03", 1.0)))
    upsert_with_seq(5, 5.0)
    upsert_with_seq(7, 7.0)
    assert closes(lake) == [("A", 1.0), ("A", 7.0)]


def test_calendar_bars_are_filtered_by_timespan_and_ticker(spark, lake):
    hourly_df = bars(
        spark, *[bar(t, d) for t in "AB" for d in ("2024-01-02", "2024-01-03")]
    )
    lake.write_calendar_bars(
        resample_to_widths(hourly_df, [BarInterval("day"), BarInterval("week")])
    )
    assert lake.read_calendar_bars(["day", "year"]).count() == 4
    assert rows(lake.read_calendar_bars(["week"], ["B"]), "ticker", "volume") == [
        ("B", 200.0)
    ]


def test_upsert_preserves_unmatched_rows_and_is_idempotent(spark, lake):
    lake.write_bars(
        bars(spark, bar("A", "2024-01-02", 1.0), bar("A", "2024-01-20", 2.0))
    )
    updates = bars(
        spark,
        bar("A", "2024-01-20", 9.0),
        bar("A", "2024-01-20", None),
        bar("A", "2024-01-25", 3.0),
    )
    for _ in range(2):
        lake.upsert_bars(updates)
        assert closes(lake) == [("A", None), ("A", 1.0), ("A", 3.0)]
    assert months(lake) == ["ticker=A/year=2024/month=01"]
    assert list_data_files(lake.path("stages")) == []


def test_upsert_crash_during_partition_overwrite_loses_no_data(
    spark, lake, monkeypatch
):
    lake.write_bars(bars(spark, bar("A", "2024-01-02", 1.0)))
    update = bars(spark, bar("A", "2024-01-03", 2.0))

    def corrupt_partition_and_fail(*_, **__):
        corrupt_month_file(lake, "ticker=A/year=2024/month=01")
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(layout, "write_table", corrupt_partition_and_fail)
        lake.upsert_bars(update)

    lake.upsert_bars(update)
    assert closes(lake) == [("A", 1.0), ("A", 2.0)]
    lake.write_bars(bars(spark, bar("A", "2024-01-04", 3.0)))
    lake.write_bars(bars(spark))
    assert closes(lake) == [("A", 3.0)]


def test_write_dim_overwrites_table_and_rejects_empty_input(spark, lake):
    assert (lake.read_dim().schema, lake.read_dim().count()) == (schemas.DIM, 0)
    lake.write_dim(
        table(spark, schemas.DIM, [{"ticker": "A"}, {"ticker": "B", "cik": "007"}])
    )
    lake.write_dim(lake.read_dim().where(F.col("ticker") == "B"))
    with pytest.raises(EmptyUniverseError):
        lake.write_dim(table(spark, schemas.DIM, []))
    assert rows(lake.read_dim(), "ticker", "cik") == [("B", "007")]


def test_failed_dim_write_preserves_existing_dim(spark, lake):
    lake.write_dim(table(spark, schemas.DIM, [{"ticker": "A"}]))
    with using_settings(spark, {"parquet.block.size": "no number"}), pytest.raises(
        Exception
    ):
        lake.write_dim(table(spark, schemas.DIM, [{"ticker": "B"}]))
    assert rows(lake.read_dim(), "ticker") == [("A",)]


def test_single_file_pandas_dim_can_be_read_and_overwritten(lake):
    Path(lake.dim_path).parent.mkdir(parents=True)
    legacy_dim = pd.DataFrame({"ticker": ["A", "B"], "cik": ["007", None]})
    legacy_dim.to_parquet(lake.path("dim", "tickers.parquet"), index=True)
    assert rows(lake.read_dim(), "ticker", "cik", "name") == [
        ("A", "007", None),
        ("B", None, None),
    ]
    lake.write_dim(lake.read_dim().dropna(subset="cik"))
    assert rows(lake.read_dim(), "ticker") == [("A",)]


def test_read_dim_propagates_storage_errors(spark):
    with pytest.raises(Py4JJavaError, match="No FileSystem"):
        Lake(spark, "nosuchscheme://bucket").read_dim()


def test_rejects_invalid_arguments(spark, lake):
    with pytest.raises(ValueError, match="env"):
        Lake(spark, lake.root, "staging")
    with pytest.raises(ValueError):
        lake.read_bars("January", "2024-02-01")
    with pytest.raises(TypeError):
        lake.read_bars("2024-01-01", "2024-02-01", "ZAQO")


def test_compaction_sorts_output_and_does_not_overwrite_existing_data(
    spark, lake, tmp_path
):
    lake.write_bars(
        bars(spark, *[bar(t, d) for t in "CAB" for d in ("2024-01-09", "2024-01-05")])
    )
    source_files = list_data_files(lake.bars_path)
    target = tmp_path / "compact"
    maintenance.compact(lake, str(target))

    (file,) = list_data_files(target)
    assert file.startswith("year=2024/month=01/")
    keys = [
        (r["ticker"], r["timestamp"])
        for r in pq.ParquetFile(target / file).read().to_pylist()
    ]
    assert keys == sorted(keys) and len(keys) == 6
    with pytest.raises(AnalysisException):
        maintenance.compact(lake, lake.bars_path)
    assert list_data_files(lake.bars_path) == source_files


def test_compaction_splits_large_partitions_only_at_ticker_boundaries(
    spark, lake, tmp_path
):
    single_ticker_bars = [bar("A", f"2024-01-{day:02}") for day in range(1, 31)]
    lake.write_bars(
        bars(
            spark, *single_ticker_bars, *[bar(f"T{n}", "2024-02-02") for n in range(30)]
        )
    )
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}
    ):
        maintenance.compact(lake, str(tmp_path / "compact"), file_rows=5)

    jan_files, feb_files = (
        list_data_files(tmp_path / f"compact/year=2024/month=0{n}") for n in (1, 2)
    )
    assert len(jan_files) == 1 and 1 < len(feb_files) <= 6


def test_compaction_preserves_all_bars(spark, odd_tables, empty_tables):
    summary = lake_compact(spark, odd_tables).toArrow()
    assert_tables_equal(
        summary.drop_columns("n_files"), run_sql(odd_tables, COMPACT_MONTHS_SQL)
    )
    assert all(
        1 <= month["n_files"] <= month["n_tickers"] for month in summary.to_pylist()
    )
    assert lake_compact(spark, empty_tables).isEmpty()
