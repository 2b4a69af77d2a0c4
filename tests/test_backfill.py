"""Tests for the backfill, through both the Python API and the CLI."""

from pathlib import Path

import pytest

from barlake import cli, schemas
from barlake.errors import EmptyUniverseError
from barlake.lake.backfill import backfill, top_up
from barlake.lake.fundamentals import Fundamentals
from barlake.lake.store import Lake
from barlake.operators.fundamentals import annual_book_to_market
from barlake.plans.strategies import MOMENTUM_VS_HOLD, backtest_report
from barlake.research.lake_backtest import backtest_lake
from barlake.sources.responses import failed_requests
from tests.fake_vendor import read_logged_calls
from tests.support import (
    assert_tables_equal,
    at,
    bar,
    bars,
    list_data_files,
    day,
    rows,
    sample_data_dir,
    table,
)

WINDOW = {"start": "2024-01-01", "end": "2024-02-01"}
LIVE_VENDOR_ARGS = [
    "--connect",
    "tests.fake_vendor:FakeTransport",
    "--parallel-calls",
    "1",
]


def test_backfill_refreshes_dim_and_loads_its_tickers(spark, vendor, lake):
    result = backfill(spark, vendor, lake.root, refresh_dim=True, **WINDOW)

    assert lake.read_dim().count() == 4
    assert rows(lake.list_tickers()) == [("A",), ("BOTH",), ("BUSY",)]
    assert (result.n_rows, result.n_tickers, result.n_partitions) == (6, 3, 6)
    assert rows(failed_requests(result.report), "ticker") == [("DOWN",)]

    before = rows(lake.scan())
    backfill(spark, vendor, lake.root, **WINDOW)
    assert rows(lake.scan()) == before


def test_explicit_tickers_need_no_dim_and_dev_is_isolated_from_prod(
    spark, vendor, lake
):
    backfill(spark, vendor, lake.root, tickers=["Z", "Z"], env="dev", **WINDOW)
    assert [path.name for path in Path(lake.root).iterdir()] == ["dev"]
    assert Lake(spark, lake.root, "dev").scan().count() == 2


@pytest.mark.parametrize(
    ("options", "error"),
    [
        ({}, EmptyUniverseError),
        ({"tickers": []}, EmptyUniverseError),
        ({"refresh_dim": True, "env": "staging"}, ValueError),
        ({"refresh_dim": True, "start": "2024-13-01"}, ValueError),
        ({"refresh_dim": True, "start": "20240101"}, ValueError),
        ({"refresh_dim": True, "start": "2024-02-01", "end": "2024-01-01"}, ValueError),
        ({"refresh_dim": True, "resumable_waves": 0}, ValueError),
    ],
)
def test_invalid_options_fail_before_any_request_or_write(
    spark, vendor, lake, tmp_path, options, error
):
    with pytest.raises(error):
        backfill(spark, vendor, lake.root, **options)
    assert list(tmp_path.iterdir()) == []


def test_resumed_backfill_loads_only_missing_tickers(
    spark, vendor, lake, tmp_path, monkeypatch
):
    options = {"tickers": list("ABCDEF"), "resumable_waves": 2, **WINDOW}
    original_write_bars, batches = Lake.write_bars, []

    def fail_on_second_batch(self, bars, **kwargs):
        batches.append({ticker for (ticker,) in rows(bars, "ticker")})
        write_stats = original_write_bars(
            self, bars if len(batches) == 1 else bars.limit(1), **kwargs
        )
        if len(batches) == 2:
            raise OSError("the machine went away")
        return write_stats

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "write_bars", fail_on_second_batch)
        backfill(spark, vendor, lake.root, **options)

    assert backfill(spark, vendor, lake.root, **options).n_tickers == len(batches[1])
    assert rows(lake.scan().groupBy("ticker").count()) == [
        (ticker, 2) for ticker in "ABCDEF"
    ]

    files = list_data_files(lake.root)
    assert backfill(spark, vendor, lake.root, **options).n_rows == 0
    assert list_data_files(lake.root) == files
    requested_tickers = sorted(call["ticker"] for call in read_logged_calls(tmp_path))
    assert requested_tickers == sorted([*batches[0], *batches[1], *batches[1]])


def test_resumed_backfill_retries_failed_tickers(spark, vendor, lake):
    options = {"tickers": ["A", "QUIET", "DOWN"], "resumable_waves": 1, **WINDOW}
    backfill(spark, vendor, lake.root, **options)
    assert rows(backfill(spark, vendor, lake.root, **options).report, "ticker") == [
        ("DOWN",)
    ]


def test_top_up_fetches_missing_months_and_latest_stored_month(
    spark, vendor, lake, tmp_path
):
    lake.write_dim(table(spark, schemas.DIM, [{"ticker": "SPILL"}, {"ticker": "NEW"}]))
    lake.write_bars(bars(spark, bar("SPILL", "2024-02-10"), bar("SPILL", "2024-03-10")))
    february_file = list_data_files(lake.bars_path)[0]
    sessions = [
        {"session_date": day(date_str)} for date_str in ("2024-01-31", "2024-04-01")
    ]
    top_up(lake, vendor, table(spark, schemas.MARKET_DAY, sessions))

    calls = sorted(
        (c["ticker"], c["from_date"], c["to_date"]) for c in read_logged_calls(tmp_path)
    )
    assert calls == [
        ("NEW", "2024-01-01", "2024-04-30"),
        ("SPILL", "2024-01-01", "2024-01-31"),
        ("SPILL", "2024-03-01", "2024-04-30"),
    ]
    assert (
        february_file in list_data_files(lake.bars_path)
        and lake.scan(["SPILL"]).count() == 5
    )


def test_bar_after_end_date_does_not_overwrite_next_month(spark, vendor, lake):
    lake.write_bars(bars(spark, bar("SPILL", "2024-02-10", 1.0)))
    backfill(
        spark,
        vendor,
        lake.root,
        tickers=["SPILL"],
        start="2024-01-01",
        end="2024-01-31",
    )
    assert rows(lake.scan(), "month", "close") == [(1, 4.0), (1, 4.0), (2, 1.0)]


@pytest.mark.parametrize("job", ["backfill", "top_up"])
def test_year_boundary_bar_is_written_once_and_only_to_fetched_months(
    spark, vendor, lake, job
):
    tickers = ["SPILL", "SPILL_ONLY", "SPILL_THEN_CRASH"]
    lake.write_dim(
        table(spark, schemas.DIM, [{"ticker": ticker} for ticker in tickers])
    )
    lake.write_bars(
        bars(spark, *[bar(ticker, "2024-01-10", 1.0) for ticker in tickers])
    )
    if job == "backfill":
        backfill(spark, vendor, lake.root, start="2023-12-01", end="2024-01-31")
    else:
        sessions = [
            {"session_date": day(date_str)} for date_str in ("2023-12-01", "2024-01-31")
        ]
        top_up(lake, vendor, table(spark, schemas.MARKET_DAY, sessions))

    fetched_times = [at("2024-01-01T15:00"), at("2024-01-31T15:00")]
    assert rows(lake.scan().where("year = 2024"), "ticker", "timestamp") == [
        *[(ticker, time) for ticker in tickers[:2] for time in fetched_times],
        ("SPILL_THEN_CRASH", at("2024-01-10")),
    ]


def test_top_up_reports_all_failures_and_matches_full_backfill(spark, vendor, lake):
    tickers = ["A", *(f"CRASH{i}" for i in range(150))]
    lake.write_dim(
        table(spark, schemas.DIM, [{"ticker": ticker} for ticker in tickers])
    )
    window = {"start": "2024-01-01", "end": "2024-01-31"}
    backfilled_lake = backfill(
        spark, vendor, lake.root, tickers=["A"], env="dev", **window
    ).lake
    calendar = table(spark, schemas.MARKET_DAY, [{"session_date": day("2024-01-15")}])
    for _ in range(2):
        assert failed_requests(top_up(lake, vendor, calendar).report).count() == 150
        assert rows(lake.scan()) == rows(backfilled_lake.scan())


def test_fundamentals_backfill_preserves_existing_rows_of_failed_tickers(
    spark, vendor, lake
):
    fundamentals = Fundamentals(lake)
    old_filing = {"timeframe": "annual", "end_date": day("2020-12-31")}
    existing_filings = [old_filing | {"ticker": ticker} for ticker in ("A", "DOWN")]
    fundamentals.filings.replace(table(spark, schemas.FILING, existing_filings))
    report = fundamentals.backfill(vendor)
    snapshot = [rows(fundamentals.filings.read()), rows(fundamentals.details.read())]

    assert rows(failed_requests(report), "endpoint", "ticker") == [("filings", "DOWN")]
    ratios = annual_book_to_market(
        lake.read_dim(), fundamentals.filings.read(), fundamentals.details.read()
    )
    ratios = ratios.where("ticker IN ('A', 'DOWN')")
    assert rows(ratios, "ticker", "end_date", "book_to_market") == [
        ("A", day("2022-12-31"), None),
        ("A", day("2023-12-31"), 0.25),
        ("DOWN", day("2020-12-31"), None),
    ]
    cli.main(["fundamentals", lake.root, *LIVE_VENDOR_ARGS])
    assert [
        rows(fundamentals.filings.read()),
        rows(fundamentals.details.read()),
    ] == snapshot


def test_cli_backfill(lake):
    command = ["backfill", lake.root, "--start", "2024-01-01", "--end", "2024-01-31"]
    with pytest.raises(SystemExit, match="no dim"):
        cli.main([*command, *LIVE_VENDOR_ARGS])
    cli.main([*command, *LIVE_VENDOR_ARGS, "--tickers", "A"])
    cli.main([*command, "--tables", sample_data_dir("sf0.001"), "--tickers", "ZAQO"])
    assert rows(lake.list_tickers()) == [("A",), ("ZAQO",)]


def test_cli_import_upsert_and_compact(spark, lake, tmp_path):
    lake.write_bars(bars(spark, bar("A", "2024-01-02")))
    updates_path = str(tmp_path / "updates")
    compacted_path = str(tmp_path / "compact")
    table(spark, schemas.LANDED_BAR, [bar("A", "2024-01-03")]).write.parquet(
        updates_path
    )

    cli.main(["import", lake.root, lake.bars_path, "--env", "dev"])
    cli.main(["upsert", lake.root, updates_path, "--env", "dev"])
    cli.main(["compact", lake.root, compacted_path, "--env", "dev"])
    assert (lake.scan().count(), spark.read.parquet(compacted_path).count()) == (1, 2)


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    cli.main(["jobs"])
    assert "dim_cik_coverage" in capsys.readouterr().out
    output_path = str(tmp_path / "coverage")
    cli.main(
        ["run", "dim_cik_coverage", sample_data_dir("sf0.001"), "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() == 1


def test_lake_backtest_matches_backtest_on_landed_tables(spark, lake, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    output_path = str(tmp_path / "report")
    cli.main(["backfill", lake.root, "--tables", data_dir, "--refresh-dim"])
    files = list_data_files(lake.root)
    expected = backtest_report(spark, data_dir)
    cli.main(["run", "backtest_report", lake.path(), "--output", output_path])

    assert rows(spark.read.parquet(output_path)) == list(
        map(pytest.approx, rows(expected))
    )
    result = backtest_lake(lake, "2000-01-01", "2030-01-01", MOMENTUM_VS_HOLD)
    assert_tables_equal(result.summary, expected)
    assert list_data_files(lake.root) == files
