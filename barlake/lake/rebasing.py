"""Keep a lake on a single split-adjustment basis without calling the vendor.

Refetching a stale month is not always possible: the vendor may be down, may have dropped a
delisted ticker, or may only deliver files. The index records the date through which each month is
split-adjusted, so later splits can be applied locally.

A month's new basis date is committed atomically with its bars, so a rerun never applies a split
twice. Its fetch date is preserved, so an incremental refresh still replaces it with vendor data
when possible.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.errors import UnknownAdjustmentBasisError
from barlake.functions.dates import TimestampLike, parse_day, utc_date
from barlake.lake import layout
from barlake.lake.layout import PARTITION, SEQUENCED_BAR, WAVE_MONTHS
from barlake.lake.store import Lake
from barlake.lake.table import BarTable
from barlake.operators.bars import has_key
from barlake.operators.joins import Tickers, join_lookup, filter_tickers
from barlake.operators.splits import restate_bars, split_ratios
from barlake.storage import checkpoint_to_storage


def find_months_to_rebase(
    months: DataFrame, splits: DataFrame, as_of: date
) -> DataFrame:
    """Return the ``months`` that have a split between their adjustment basis date and ``as_of``.

    Raises ``UnknownAdjustmentBasisError`` if a ticker with any split has a month with no recorded
    basis date.
    """
    ex_dates = (
        split_ratios(splits)
        .groupBy("ticker")
        .agg(F.collect_list("ex_date").alias("days"))
    )
    candidates = months.join(ex_dates, "ticker")
    if (
        missing_basis := candidates.where(_adjustment_basis_date().isNull())
        .select(*PARTITION)
        .first()
    ):
        raise UnknownAdjustmentBasisError(
            f"no fetch day is recorded for {layout.folder_of(*missing_basis)}"
        )
    needs_rebase = F.exists(
        "days",
        lambda ex_date: (ex_date <= _adjustment_basis_date()) != (ex_date <= as_of),
    )
    return candidates.where(needs_rebase).drop("days")


def scan_split_adjusted(
    lake: Lake, splits: DataFrame, as_of: TimestampLike, tickers: Tickers | None = None
) -> DataFrame:
    """Like ``Lake.scan``, but split-adjust every bar to ``as_of``. Does not modify the lake.

    An earlier date reverses later splits, which gives point-in-time price levels.
    """
    table, as_of = lake.table(), parse_day(as_of)
    months = filter_tickers(table.months(), tickers)
    return _restate_to_basis(
        table.read(months), find_months_to_rebase(months, splits, as_of), splits, as_of
    )


def rebase_lake(
    lake: Lake, splits: DataFrame, as_of: TimestampLike, wave_months: int = WAVE_MONTHS
) -> int:
    """Rewrite the months that are not split-adjusted to ``as_of`` and return their count.

    No other month is read. Each batch of about ``wave_months`` months contains whole tickers and
    is committed atomically, so a ticker is never left partially restated, even after a crash.
    """
    as_of = parse_day(as_of)
    stale_months = checkpoint_to_storage(
        find_months_to_rebase(lake.months(), splits, as_of).select(*PARTITION)
    )
    for batch in layout.iter_ticker_batches(stale_months, wave_months):
        _rewrite_rebased_months(lake.table(), batch, splits, as_of)
        if not lake.defer_tidy:
            lake.tidy()
    return stale_months.count()


def upsert_split_adjusted(
    lake: Lake, new_bars: DataFrame, splits: DataFrame, as_of: TimestampLike
) -> int:
    """Like ``Lake.upsert_bars``, for bars that are each adjusted through their own ``fetched_at``.

    Leaves the whole lake split-adjusted to ``as_of`` and returns the number of stored months that
    were restated. Raises ``UnknownAdjustmentBasisError`` if a bar has no ``fetched_at`` and its
    ticker has any split.
    """
    as_of = parse_day(as_of)
    undated_bars = new_bars.where(has_key() & F.isnull("fetched_at"))
    if (
        missing_basis := filter_tickers(undated_bars, split_ratios(splits))
        .select("ticker")
        .first()
    ):
        raise UnknownAdjustmentBasisError(
            f"a bar of {missing_basis.ticker} has no fetched_at"
        )
    n_restated = rebase_lake(lake, splits, as_of)
    updates = restate_bars(new_bars, splits, utc_date("fetched_at"), F.lit(as_of))
    lake.upsert_bars(updates, rebased_on=as_of)
    return n_restated


def _adjustment_basis_date() -> Column:
    return F.coalesce("rebased_on", "fetched_on")


def _rewrite_rebased_months(
    table: BarTable, months: DataFrame, splits: DataFrame, as_of: date
) -> None:
    entries = table.months(months)
    bars = _restate_to_basis(table.read(entries, SEQUENCED_BAR), entries, splits, as_of)
    table.publish(
        bars, SEQUENCED_BAR, covers=entries.withColumn("rebased_on", F.lit(as_of))
    )


def _restate_to_basis(
    bars: DataFrame, entries: DataFrame, splits: DataFrame, as_of: date
) -> DataFrame:
    with_basis = join_lookup(
        bars,
        entries.select(*PARTITION, _adjustment_basis_date().alias("basis")),
        PARTITION,
    )
    return restate_bars(with_basis, splits, F.col("basis"), F.lit(as_of)).drop("basis")
