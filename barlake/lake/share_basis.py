"""Keep a lake of adjusted prices on a single split-adjustment basis across runs.

The vendor adjusts for splits through the request date. After a later two-for-one split, the
boundary between stored and new months would show a spurious -50% return. The index records each
month's fetch date, so an incremental refresh can detect which months a split has made stale.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import DayRange, TimestampLike
from barlake.lake.backfill import (
    DEFAULT_START,
    BackfillResult,
    months_between,
    new_report_path,
    requested_months,
    group_consecutive_months,
    resolve_tickers,
)
from barlake.lake.layout import month_start
from barlake.lake.price_shifts import (
    invalidate_adjustment_basis,
    find_unexplained_shifts,
)
from barlake.lake.store import Lake
from barlake.operators.joins import to_ticker_df
from barlake.operators.splits import split_ratios
from barlake.sources.responses import log_failures
from barlake.sources.vendor import Vendor
from barlake.storage import checkpoint_to_storage, write_and_read_back

UNFETCHED = "unfetched"
STALE = "stale"
INCOMPLETE = "incomplete"


def find_months_to_fetch(
    lake: Lake, tickers: DataFrame, splits: DataFrame, start: TimestampLike, today: date
) -> DataFrame:
    """Return each ``ticker`` and ``month`` (its first day) that a run on ``today`` must fetch.

    The ``reason`` column is one of:

    - ``unfetched``: no fetch is recorded for the month. A fetch with no bars counts as fetched.
    - ``stale``: the ticker split after the month's fetch date and on or before today. Also applies
      to a month that was rebased to a date before that split, or to a future date.
    - ``incomplete``: the month was fetched before today, and either had not ended at the time or
      is the ticker's latest month, which a backfill may have truncated.
    """
    date_range = DayRange.of(start, today)
    calendar = months_between(
        F.lit(date_range.first.replace(day=1)), F.lit(date_range.last)
    )
    expected_months = (
        tickers.select("ticker").distinct().withColumn("month", F.explode(calendar))
    )
    month = F.col("month")
    fetched_on = F.col("fetched_on")
    rebased_on = F.col("rebased_on")
    entries = lake.table().entries()
    indexed_months = entries.select(
        "ticker", month_start().alias("month"), fetched_on, rebased_on
    )
    is_last = month == F.max(month).over(Window.partitionBy("ticker"))
    last_splits = (
        split_ratios(splits)
        .where(F.col("ex_date") <= today)
        .groupBy("ticker")
        .agg(F.max("ex_date").alias("last_split"))
    )
    may_be_partial = (fetched_on <= F.last_day(month)) | F.col("is_last")
    reason = (
        F.when(fetched_on.isNull(), UNFETCHED)
        .when(
            (F.col("last_split") > F.least(fetched_on, rebased_on))
            | (rebased_on > today),
            STALE,
        )
        .when(may_be_partial & (fetched_on < today), INCOMPLETE)
    )
    return (
        expected_months.join(
            indexed_months.withColumn("is_last", is_last), ["ticker", "month"], "left"
        )
        .join(last_splits, "ticker", "left")
        .select("ticker", "month", reason.alias("reason"))
        .dropna(subset="reason")
    )


def refresh_split_adjusted(
    lake: Lake,
    vendor: Vendor,
    splits: DataFrame,
    *,
    tickers: Collection[str] | DataFrame | None = None,
    start: TimestampLike = DEFAULT_START,
    check_prices: bool = False,
) -> BackfillResult:
    """Fetch and overwrite the months returned by :func:`find_months_to_fetch`.

    ``tickers`` defaults to those in the ticker dimension. The result matches a full backfill run
    today, and on an empty lake this performs that backfill. Bars and fetch dates are committed
    atomically. A month whose request failed keeps its existing bars and fetch date, appears in the
    report, and is retried on the next run. A second run on the same day makes no other requests.

    ``check_prices`` also detects splits that are missing from ``splits``. A ticker's latest month
    is refetched anyway. If its closes have shifted, as defined by ``detect_price_shifts``, the
    ticker's other months are refetched and committed with it. Detection requires at least three
    bars in the latest month.
    """
    if not isinstance(tickers, DataFrame):
        tickers = to_ticker_df(lake.spark, resolve_tickers(lake, tickers))
    months_to_fetch = find_months_to_fetch(lake, tickers, splits, start, vendor.today())
    fetched = vendor.fetch_spans(group_consecutive_months(months_to_fetch), lake.width)
    bars, report = fetched.rows, fetched.report
    if check_prices:
        shifted = checkpoint_to_storage(
            find_unexplained_shifts(lake, bars, splits, F.lit(fetched.day))
        )
        if not shifted.isEmpty():
            # Invalidate first so failed months are retried: the write below overwrites the bars
            # that revealed the shift.
            invalidate_adjustment_basis(lake, shifted)
            invalidated_months = find_months_to_fetch(
                lake, shifted, splits, start, fetched.day
            )
            remaining_months = invalidated_months.join(
                months_to_fetch, ["ticker", "month"], "left_anti"
            )
            refetched = vendor.fetch_spans(
                group_consecutive_months(remaining_months), lake.width
            )
            bars = bars.unionByName(refetched.rows)
            report = report.unionByName(refetched.report)
    report = write_and_read_back(report, new_report_path(lake))
    successful_months = requested_months(report.where(F.col("status") != "failed"))
    size = lake.write_bars(bars, fetched_on=fetched.day, covers=successful_months)
    log_failures(report)
    return BackfillResult(lake, size.n_rows, size.n_tickers, size.n_partitions, report)
