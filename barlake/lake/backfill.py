"""Backfill and incremental loading of price history from a source into the lake."""

import logging
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.errors import EmptyUniverseError
from barlake.functions.dates import DayRange, TimestampLike
from barlake.lake.layout import BatchSize, month_start
from barlake.lake.store import Lake
from barlake.operators.joins import Tickers, normalise_tickers, to_ticker_df
from barlake.operators.universe import US_COMMON_STOCKS, Universe, build_dim
from barlake.sources.base import MarketSource
from barlake.sources.responses import failed_requests, log_failures
from barlake.sources.vendor import Vendor
from barlake.storage import (
    checkpoint_to_storage,
    read_or_empty,
    write_and_read_back,
    write_table,
)

logger = logging.getLogger(__name__)

# By default, a backfill loads these ten years of history.
DEFAULT_START = "2016-03-30"
DEFAULT_END = "2026-03-27"

_CHECKPOINT_SCHEMA = schemas.record(ticker=schemas.STRING)


@dataclass(frozen=True, eq=False)
class BackfillResult:
    """Write statistics for one run. ``report`` holds the persisted request outcomes, if any."""

    lake: Lake
    n_rows: int
    n_tickers: int
    n_partitions: int
    report: DataFrame | None


def backfill(
    spark: SparkSession,
    source: MarketSource,
    root: str,
    *,
    start: TimestampLike = DEFAULT_START,
    end: TimestampLike = DEFAULT_END,
    tickers: Collection[str] | None = None,
    env: str = "prod",
    refresh_dim: bool = False,
    universe: Universe = US_COMMON_STOCKS,
    resumable_waves: int | None = None,
) -> BackfillResult:
    """Load UTC days ``start`` to ``end`` inclusive, overwriting each ticker-month returned.

    ``tickers`` defaults to those in the ticker dimension, which is refreshed first if
    ``refresh_dim`` is set. A failed request is reported and does not stop the others.

    With ``resumable_waves``, tickers are loaded in that many batches, and each completed batch is
    checkpointed in the lake. A resumable rerun for the same date range loads only pending tickers.
    """
    day_range = DayRange.of(start, end)
    lake = Lake(spark, root, env)
    if resumable_waves is not None and resumable_waves < 1:
        raise ValueError(f"resumable_waves must be positive, got {resumable_waves}")
    if refresh_dim:
        lake.write_dim(build_dim(source.listing(universe), universe))
    target_tickers = resolve_tickers(lake, tickers)

    checkpoint_path = lake.path(
        "backfill", "finished", f"{day_range.first}_{day_range.last}"
    )
    report_path = new_report_path(lake)
    batches = [target_tickers]
    if resumable_waves:
        batches = _iter_pending_batches(
            to_ticker_df(spark, target_tickers), checkpoint_path, resumable_waves
        )

    batch_sizes: list[BatchSize] = []
    report = None
    for batch in batches:
        fetched = source.fetch_bars(batch, day_range)
        batch_sizes.append(lake.write_bars(fetched.rows, fetched_on=fetched.day))
        if fetched.report is not None:
            report = write_and_read_back(fetched.report, report_path, mode="append")
        if resumable_waves:
            _checkpoint_completed_tickers(batch, fetched.report, checkpoint_path)

    if report is not None:
        log_failures(report)
    result = BackfillResult(
        lake,
        n_rows=sum(size.n_rows for size in batch_sizes),
        n_tickers=sum(size.n_tickers for size in batch_sizes),
        n_partitions=sum(size.n_partitions for size in batch_sizes),
        report=report,
    )
    totals = (result.n_rows, result.n_tickers, result.n_partitions)
    logger.info("backfill wrote %d rows of %d tickers in %d partitions", *totals)
    return result


def resolve_tickers(lake: Lake, tickers: Collection[str] | None) -> Tickers:
    """Return the given tickers, defaulting to the ticker dimension. Raise if there are none."""
    if tickers is not None:
        if not tickers:
            raise EmptyUniverseError("the list of tickers is empty")
        return normalise_tickers(tickers)
    dim = lake.read_dim()
    if dim.isEmpty():
        raise EmptyUniverseError(
            f"no dim at {lake.dim_path}: refresh it or name the tickers"
        )
    return dim


def _iter_pending_batches(
    tickers: DataFrame, checkpoint_path: str, n: int
) -> Iterator[DataFrame]:
    completed = read_or_empty(tickers.sparkSession, checkpoint_path, _CHECKPOINT_SCHEMA)
    pending = checkpoint_to_storage(
        tickers.join(completed, "ticker", "left_anti").withColumn(
            "wave", F.pmod(F.xxhash64("ticker"), n)
        )
    )
    for (batch_id,) in sorted(pending.select("wave").distinct().collect()):
        yield pending.where(F.col("wave") == batch_id).select("ticker")


def _checkpoint_completed_tickers(
    batch: DataFrame, report: DataFrame | None, checkpoint_path: str
) -> None:
    """Checkpoint a batch's tickers, excluding those with failed requests so a rerun retries them."""
    if report is not None:
        batch = batch.join(failed_requests(report), "ticker", "left_anti")
    write_table(batch, checkpoint_path, mode="append")


def new_report_path(lake: Lake) -> str:
    """Return a unique path for one run's request report."""
    return lake.path("backfill", "requests", uuid.uuid4().hex)


def top_up(lake: Lake, vendor: Vendor, market_days: DataFrame) -> BackfillResult:
    """Incrementally load the months each ticker in the dimension needs, based on the lake's index.

    A month is overwritten only if its request succeeded. The report lists every failed request.
    """
    tickers = to_ticker_df(lake.spark, resolve_tickers(lake, None))
    requests = build_incremental_requests(tickers, lake.months(), market_days)
    fetched = vendor.fetch_spans(requests, lake.width)
    size = lake.write_bars(fetched.rows, fetched_on=fetched.day)
    report = write_and_read_back(fetched.report, new_report_path(lake))
    log_failures(report)
    return BackfillResult(lake, size.n_rows, size.n_tickers, size.n_partitions, report)


def requested_months(report: DataFrame) -> DataFrame:
    """Explode a report's requests into the ``ticker``, ``year`` and ``month`` rows they cover."""
    months = F.explode(months_between(F.trunc("from_date", "month"), F.col("to_date")))
    month_starts = report.select("ticker", months.alias("start"))
    return month_starts.select(
        "ticker", F.year("start").alias("year"), F.month("start").alias("month")
    )


def months_between(start: Column, end: Column) -> Column:
    """Return an array of month starts from ``start`` (which must be a month start) to ``end``."""
    return F.sequence(start, end, F.make_ym_interval(months=F.lit(1)))


def build_incremental_requests(
    tickers: DataFrame, existing_months: DataFrame, market_days: DataFrame
) -> DataFrame:
    """Build the per-ticker month ranges to fetch so that the lake covers ``market_days``.

    ``existing_months`` lists the ``ticker``, ``year`` and ``month`` partitions already loaded. A
    ticker needs its missing months plus its latest existing month, which may be incomplete.
    Requests cover full months because writes overwrite full months.
    """
    min_date, max_date = market_days.agg(
        F.min("session_date"), F.max("session_date")
    ).first()
    first_month, last_month = (
        F.trunc(F.lit(day), "month") for day in (min_date, max_date)
    )
    all_months = months_between(first_month, last_month)
    complete_months = (
        existing_months.select("ticker", month_start().alias("month"))
        .where(F.col("month").between(first_month, last_month))
        .groupBy("ticker")
        .agg(
            F.array_except(F.collect_set("month"), F.array(F.max("month"))).alias(
                "complete"
            )
        )
    )
    needed_months = F.coalesce(F.array_except(all_months, "complete"), all_months)
    to_fetch = tickers.join(complete_months, "ticker", "left").select(
        "ticker", F.explode(needed_months).alias("month")
    )
    return group_consecutive_months(to_fetch)


def group_consecutive_months(months: DataFrame) -> DataFrame:
    """Group each ticker's consecutive months into one request per range (gaps and islands).

    The ``month`` column must contain month start dates.
    """
    row_num = F.row_number().over(Window.partitionBy("ticker").orderBy("month"))
    return (
        months.withColumn("run", F.add_months("month", -row_num))
        .groupBy("ticker", "run")
        .agg(
            F.min("month").alias("from_date"),
            F.last_day(F.max("month")).alias("to_date"),
            F.count("*").cast("int").alias("n_months"),
        )
        .drop("run")
    )
