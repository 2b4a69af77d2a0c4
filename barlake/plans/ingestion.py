"""Jobs that ingest vendor data into a lake."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.lake import layout, maintenance
from barlake.lake.backfill import backfill, build_incremental_requests
from barlake.operators.bars import sort_by_time
from barlake.plans import inputs
from barlake.sources import responses
from barlake.sources.tables import (
    LandedTableSource,
    RecordedResponseSource,
    read_landed_bars,
    read_table,
)
from barlake.storage import new_shared_path, write_and_read_back

# Includes a duplicate and a nonexistent symbol to mimic user input.
WATCH_LIST = ("ZAQO", "VOQE.B", "X:ZOQUSD", "00417", "ZAQO", "NOSUCH")


def refresh_ticker_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker dimension from the current listing, write it and read it back."""
    lake = inputs.create_empty_lake(spark)
    lake.write_dim(inputs.dim(spark, data_dir))
    return lake.read_dim()


def backfill_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ticker dimension, backfill its tickers into prod and list the partitions."""
    source = LandedTableSource(spark, data_dir)
    result = backfill(spark, source, new_shared_path(spark, "lake"), refresh_dim=True)
    return result.lake.months().select(
        *layout.PARTITION, "n_bars", "first_bar", "last_bar"
    )


def backfill_named_tickers(
    spark: SparkSession,
    data_dir: str,
    tickers: Collection[str] = WATCH_LIST,
    start: str = "2024-01-01",
    end: str = "2024-06-01",
) -> DataFrame:
    """Backfill ``tickers`` into a dev lake and return its bars. No dimension table is required."""
    source = LandedTableSource(spark, data_dir)
    root = new_shared_path(spark, "lake")
    result = backfill(
        spark, source, root, start=start, end=end, tickers=tickers, env="dev"
    )
    return result.lake.scan().select(*schemas.BAR.names)


def backfill_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dimension tickers from recorded responses and count requests and bars per ticker."""
    lake = inputs.create_empty_lake(spark)
    lake.write_dim(inputs.dim(spark, data_dir))
    source = RecordedResponseSource(spark, data_dir)
    result = backfill(spark, source, lake.root, start=date.min, end=date.max)
    request_counts_df = responses.aggregate_report_by_ticker(result.report).drop(
        "n_bars"
    )
    return (
        lake.read_dim()
        .join(request_counts_df, "ticker", "left")
        .join(maintenance.summarize_tickers(lake), "ticker", "left")
        .select("ticker", "n_requests", "n_failed", "n_bars", "n_months")
        .fillna(0)
    )


def backfill_gap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous month ranges an incremental load must request per universe ticker."""
    calendar_df = read_table(spark, data_dir, "market_days")
    stored_months_df = layout.with_year_month(read_landed_bars(spark, data_dir))
    return build_incremental_requests(
        inputs.universe(spark, data_dir), stored_months_df, calendar_df
    )


def fetch_bars_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all recorded responses into time-ordered bars, logging and skipping failed requests."""
    fetch_result = responses.read_bar_responses(
        read_table(spark, data_dir, "bar_responses")
    )
    failed_df = responses.failed_requests(fetch_result.report)
    responses.log_failures(
        write_and_read_back(failed_df, new_shared_path(spark, "failed-requests"))
    )
    return sort_by_time(fetch_result.rows.select(*schemas.BAR.names))


def fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status (ok, empty or failed) and attempt count of each recorded request."""
    report_df = write_and_read_back(
        _build_request_report(spark, data_dir), new_shared_path(spark, "fetch-report")
    )
    responses.log_failures(report_df)
    return report_df


def ticker_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls, returned bars and failed requests per ticker."""
    return responses.aggregate_report_by_ticker(_build_request_report(spark, data_dir))


def _build_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = read_table(spark, data_dir, "bar_responses")
    return responses.build_bar_report(
        responses.resolve_requests(responses_df, responses.BAR_REQUEST_KEY)
    )
