"""Tests for digests, mirror sync, promotion and plain Parquet exports."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlake import cli, schemas
from barlake.lake import maintenance
from barlake.lake.digests import aggregate_bar_digest, merge_digests
from barlake.lake.export import export_parquet, summarize_exported_files
from barlake.lake.mirror import sync_mirror
from barlake.lake.promotion import promote
from barlake.lake.table import BarTable
from barlake.plans.lake import lake_sync_mirror
from barlake.plans.lake_sql import MIRROR_STATUS_SQL
from tests.support import (
    NAN,
    assert_tables_equal,
    at,
    bar,
    bars,
    list_data_files,
    day,
    rows,
    run_sql,
    table,
)


def test_digests_differ_if_and_only_if_bars_differ(spark):
    def make_bar(time: str = "2024-01-02", **overrides) -> dict:
        return {"ticker": "A", "timestamp": at(time), "open": 0.0} | overrides

    other_bar = make_bar("2024-01-03")
    equal_months = [
        [make_bar(), other_bar],
        [other_bar, make_bar()],
        [make_bar(open=-0.0, high=NAN), other_bar],
    ]
    distinct_months = [
        [make_bar()],
        [make_bar(), make_bar(), other_bar],
        [make_bar(), make_bar(), make_bar(), other_bar],
        [make_bar(open=None, high=0.0), other_bar],
        [make_bar(open=5e-324), other_bar],
        [make_bar(transactions=0), other_bar],
        [make_bar(ticker="a"), other_bar],
    ]
    records = [
        row | {"seq": n}
        for n, month in enumerate(equal_months + distinct_months)
        for row in month
    ]
    bars_df = table(
        spark, schemas.record(schemas.BAR, seq=schemas.LONG), records
    ).repartition(3)
    digests_df = bars_df.groupBy("seq").agg(aggregate_bar_digest().alias("digest"))

    digests = [digest for _, digest in rows(digests_df)]
    assert len(set(digests[:3])) == 1 and len(set(digests)) == 1 + len(distinct_months)
    assert {len(digest) for digest in digests} == {32}
    assert (
        digests_df.agg(merge_digests()).first()[0]
        == bars_df.agg(aggregate_bar_digest()).first()[0]
    )


def test_sync_copies_only_differing_months_and_is_idempotent(spark, lake, tmp_path):
    mirror = replace(lake, root=str(tmp_path / "mirror"))
    primary_bars = bars(
        spark, *[bar(ticker, "2024-01-02") for ticker in ("SAME", "CHANGED", "MISSING")]
    )
    lake.write_bars(primary_bars, fetched_on=day("2024-03-01"))
    stale_bars = [
        bar("SAME", "2024-01-02"),
        bar("CHANGED", "2024-01-02", 9.0),
        bar("OLD", "2024-01-02"),
    ]
    mirror.write_bars(bars(spark, *stale_bars))
    primary_files, (_, surplus_file, unchanged_file) = list_data_files(
        lake.root
    ), list_data_files(mirror.bars_path)

    result = sync_mirror(lake, mirror)
    assert rows(result.months, "ticker", "status") == [
        ("CHANGED", "changed"),
        ("MISSING", "missing"),
        ("OLD", "surplus"),
        ("SAME", "same"),
    ]
    assert rows(mirror.scan()) == rows(lake.scan())
    assert rows(mirror.months().where("ticker = 'MISSING'"), "fetched_on") == [
        (day("2024-03-01"),)
    ]
    assert list_data_files(
        lake.root
    ) == primary_files and unchanged_file in list_data_files(mirror.bars_path)
    ((orphan_file,),) = rows(maintenance.leftovers(mirror))
    assert orphan_file.endswith(surplus_file)

    mirror_files = list_data_files(mirror.root)
    assert (
        sync_mirror(lake, mirror).n_repaired == 0
        and list_data_files(mirror.root) == mirror_files
    )


def test_modified_missing_and_corrupt_files_are_detected_and_repaired(
    spark, lake, tmp_path
):
    mirror = replace(lake, root=str(tmp_path / "mirror"))
    lake.write_bars(
        bars(spark, *[bar(t, f"2024-01-0{n}") for t in "ABCD" for n in (2, 3)])
    )
    sync_mirror(lake, mirror)

    # Simulate corruption by changing the data files without updating the index.
    _, modified, missing, corrupt = (
        Path(mirror.bars_path, f) for f in list_data_files(mirror.bars_path)
    )
    month_table = pq.ParquetFile(modified).read()
    closes = pa.array([10.0, 10.01])
    pq.write_table(
        month_table.set_column(
            month_table.column_names.index("close"), "close", closes
        ),
        modified,
    )
    missing.unlink()
    corrupt.write_bytes(b"this is not Parquet")
    problems = rows(maintenance.audit(mirror), "ticker", "problem")
    assert problems == [("B", "changed"), ("C", "missing"), ("D", "missing")]
    with pytest.raises(SystemExit, match="months changed: 1, months missing: 2"):
        cli.main(["audit", mirror.root])

    cli.main(["mirror", lake.root, mirror.root, "--reread"])
    assert rows(mirror.scan()) == rows(lake.scan())


def test_mirror_job_status_matches_row_level_comparison(
    spark, odd_tables, empty_tables
):
    months = lake_sync_mirror(spark, odd_tables)
    expected = run_sql(odd_tables, MIRROR_STATUS_SQL)
    assert_tables_equal(months.select(*expected.column_names), expected)
    digests = rows(
        months, "status", "primary_digest", "mirror_digest", "repaired_digest"
    )
    assert {status for status, *_ in digests} == {"same", "changed", "missing"}
    for status, primary, before, after in digests:
        assert (primary == before, before is None) == (
            status == "same",
            status == "missing",
        )
        assert after == primary
    assert lake_sync_mirror(spark, empty_tables).isEmpty()


def test_promotion_isolates_readers_and_resumes_after_failure(spark, lake, monkeypatch):
    def make_month_bars(ticker: str, days: tuple[int, ...], close: float) -> list[dict]:
        return [bar(ticker, f"2024-01-0{n}", close) for n in days]

    def collect_closes(df) -> dict[str, list[float]]:
        return dict(rows(df.groupBy("ticker").agg(F.collect_list("close"))))

    dev = replace(lake, env="dev")
    prod_days = {"HOLE": (2, 3, 4), "KEPT": (2,), "REVISED": (2, 3), "SHORT": (2, 3)}
    dev_days = {"ADDED": (2,), "HOLE": (2, 4, 5), "REVISED": (2, 3, 4), "SHORT": (3,)}
    lake.write_bars(
        bars(
            spark,
            *(
                b
                for t, days in prod_days.items()
                for b in make_month_bars(t, days, 1.0)
            ),
        )
    )
    dev.write_bars(
        bars(
            spark,
            *(b for t, days in dev_days.items() for b in make_month_bars(t, days, 2.0)),
        )
    )
    prod_files = list_data_files(lake.bars_path)
    dev_files = list_data_files(dev.path())
    snapshot_df = lake.scan()
    before = {ticker: [1.0] * len(days) for ticker, days in prod_days.items()}
    after = before | {"ADDED": [2.0], "REVISED": [2.0] * 3}

    record_once = iter([BarTable.record])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(BarTable, "record", lambda *args: next(record_once)(*args))
        promote(dev, lake, wave_months=1)
    assert collect_closes(lake.scan()) == before | {"ADDED": [2.0]}

    assert rows(promote(dev, lake), "ticker", "action", "needs_copy") == [
        ("ADDED", "replaced", False),
        ("HOLE", "held", False),
        ("KEPT", "kept", False),
        ("REVISED", "replaced", True),
        ("SHORT", "held", False),
    ]
    assert (collect_closes(snapshot_df), collect_closes(lake.scan())) == (before, after)
    assert list_data_files(lake.bars_path) == prod_files

    lake.tidy()
    assert (
        collect_closes(lake.scan())
        == collect_closes(spark.read.parquet(lake.bars_path))
        == after
    )
    assert {file for file in prod_files if "REVISED" not in file} < set(
        list_data_files(lake.bars_path)
    )
    assert (
        list_data_files(lake.path("stages")) == []
        and list_data_files(dev.path()) == dev_files
    )

    final_files = list_data_files(lake.root)
    cli.main(["promote", lake.root])
    assert list_data_files(lake.root) == final_files


def test_export_writes_plain_parquet_and_overwrites_incrementally(
    spark, lake, tmp_path, remote_root
):
    escaped_tickers = {
        "X:BTC": "X:BTC",
        "a/%b\t": "a%2F%25b%09",
        "[Y:*] +é": "[Y:*] +é",
    }
    lake.write_dim(table(spark, schemas.DIM, [{"ticker": "X:BTC", "cik": "007"}]))
    lake.write_bars(
        bars(
            spark,
            *[bar(t, f"2024-01-0{n}") for t in escaped_tickers for n in (3, 2, 2)],
        )
    )
    first_write = export_parquet(lake, f"{remote_root}/plain", wave_months=2)

    path_template = "prod/bars/hourly/ticker={}/year=2024/month=01/data.parquet"
    paths = sorted(
        [
            *map(path_template.format, escaped_tickers.values()),
            "prod/dim/tickers.parquet",
        ]
    )
    assert list_data_files(tmp_path / "plain") == paths
    summary = summarize_exported_files(lake, f"{remote_root}/plain")
    assert rows(summary, "path", "n_rows") == list(zip(paths, (3, 3, 3, 1)))
    assert pq.read_schema(tmp_path / "plain" / paths[-1]).names == schemas.DIM.names
    month_file = pq.ParquetFile(tmp_path / "plain" / path_template.format("X:BTC"))
    assert month_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert month_file.schema_arrow.names == schemas.BAR.names
    assert month_file.read()["timestamp"].to_pylist() == [
        at(f"2024-01-0{n}") for n in (2, 2, 3)
    ]

    stat_before = (tmp_path / "plain" / paths[1]).stat()
    lake.write_bars(bars(spark, bar("X:BTC", "2024-01-09", 7.0)))
    cli.main(
        ["export", lake.root, f"{remote_root}/plain", "--after-write", str(first_write)]
    )
    assert list_data_files(tmp_path / "plain") == paths
    assert pq.ParquetFile(tmp_path / "plain" / paths[0]).read()[
        "close"
    ].to_pylist() == [7.0]
    assert (tmp_path / "plain" / paths[1]).stat().st_ino == stat_before.st_ino
    with pytest.raises(ValueError, match="holds a lake"):
        export_parquet(lake, lake.root)


def test_export_to_mounted_path_is_committed_by_tasks(
    spark, lake, tmp_path, remote_root, monkeypatch
):
    revised_closes = [
        ("2024-01-03", 1.0),
        ("2024-01-02", 3.0),
        ("2024-01-02", 2.0),
        ("2024-02-01", None),
    ]
    lake.write_bars(
        bars(
            spark,
            *[bar(t, *row) for t in ("X:BTC", "a/%b\t") for row in revised_closes],
        )
    )
    export_parquet(lake, f"{remote_root}/remote")
    monkeypatch.setattr("barlake.lake.export.put_in_place", None)
    for _ in range(2):
        export_parquet(lake, str(tmp_path / "mounted"))

    paths = list_data_files(tmp_path / "remote")
    assert len(paths) == 4 and list_data_files(tmp_path / "mounted") == paths
    for path in paths:
        actual, expected = (
            pq.ParquetFile(tmp_path / x / path) for x in ("mounted", "remote")
        )
        assert actual.read().equals(expected.read())
