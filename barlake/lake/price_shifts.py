"""Detect changes in the vendor's split adjustment of a ticker from its prices.

Split data can be late or incomplete, but refetched bars reveal the vendor's adjustment directly:
a correction changes a few closes, while a split scales all of them by the same ratio.

Log price ratios are binned into a narrow histogram, so each month reduces to a few counts before
they are compared, regardless of how many bars it has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numbers import finite_or_null
from barlake.lake import layout
from barlake.lake.layout import PARTITION
from barlake.lake.store import Lake
from barlake.operators.bars import BAR_KEY, has_key, deduplicate_bars
from barlake.operators.joins import Tickers, join_lookup, filter_tickers
from barlake.operators.splits import restate_bars

# Histogram bin width. Ratios in a bin and its neighbors count as equal, to allow for price rounding.
LOG_RATIO_STEP = 0.005

# Minimum absolute log ratio, and minimum number of agreeing bars, required to flag a shift.
MIN_LOG_SHIFT, MIN_BARS = 0.015, 3


def detect_price_shifts(lake: Lake, incoming_bars: DataFrame) -> DataFrame:
    """Return the most common ``ratio`` of incoming to stored closes for each ticker-month.

    The latest revisions of a bar are compared if both closes are finite and positive. Months with
    no comparable bars are omitted. ``n_agreeing`` of the ``n_compared`` bars share the ratio; ties
    go to the ratio closest to 1, then to the lower one. ``is_shifted`` is true if a majority of the
    bars, and at least three, agree on a change of 1.5% or more. Only the incoming months are read.
    """
    incoming_bars = incoming_bars.where(has_key())
    stored_bars = lake.scan_months(
        layout.with_year_month(incoming_bars), values=["close"]
    )
    joined = _log_closes(stored_bars, "old").join(
        _log_closes(incoming_bars, "new"), list(BAR_KEY)
    )
    log_ratio = F.col("new") - F.col("old")
    histogram = (
        layout.with_year_month(joined)
        .groupBy(*PARTITION, F.floor(log_ratio / LOG_RATIO_STEP + 0.5).alias("step"))
        .agg(F.count("*").alias("n"), F.sum(log_ratio).alias("total"))
    )
    adjacent_bins = Window.partitionBy(*PARTITION).orderBy("step").rangeBetween(-1, 1)
    candidate = F.struct(
        F.sum("n").over(adjacent_bins).alias("n"),
        (-F.abs("step")).alias("nearness"),
        (-F.col("step")).alias("lowness"),
        F.sum("total").over(adjacent_bins).alias("total"),
    )
    month_stats = (
        histogram.withColumn("candidate", candidate)
        .groupBy(*PARTITION)
        .agg(F.sum("n").alias("n_compared"), F.max("candidate").alias("best"))
    )
    n_agreeing = F.col("best.n")
    log_shift = F.col("best.total") / n_agreeing
    has_consensus = (n_agreeing >= MIN_BARS) & (2 * n_agreeing > F.col("n_compared"))
    return month_stats.select(
        *PARTITION,
        "n_compared",
        n_agreeing.alias("n_agreeing"),
        F.exp(log_shift).alias("ratio"),
        (has_consensus & (F.abs(log_shift) >= MIN_LOG_SHIFT)).alias("is_shifted"),
    )


def find_unexplained_shifts(
    lake: Lake, incoming_bars: DataFrame, splits: DataFrame, adjusted_on: Column
) -> DataFrame:
    """Return the shifts from :func:`detect_price_shifts` that ``splits`` do not explain.

    Incoming bars are split-adjusted as of ``adjusted_on`` and are first restated to the adjustment
    basis of their stored month. Months with no recorded basis are excluded.
    """
    basis = F.coalesce("rebased_on", "fetched_on").alias("basis")
    basis_dates = lake.months().select(*PARTITION, basis).dropna()
    bars_with_basis = join_lookup(
        layout.with_year_month(incoming_bars), basis_dates, PARTITION, "inner"
    )
    restated_bars = restate_bars(bars_with_basis, splits, F.col("basis"), adjusted_on)
    return detect_price_shifts(lake, restated_bars).where("is_shifted")


def invalidate_adjustment_basis(lake: Lake, tickers: Tickers) -> None:
    """Mark the tickers' adjustment basis as unknown, so incremental loads refetch them in full.

    The stored bars are not modified.
    """
    index = lake.table().index
    null_date = F.lit(None).cast("date")
    if index.commits:
        entries = filter_tickers(index.entries, tickers)
        index.with_changes(
            entries.withColumns({"fetched_on": null_date, "rebased_on": null_date})
        )


def _log_closes(bars: DataFrame, output_col: str) -> DataFrame:
    return (
        deduplicate_bars(bars)
        .select(*BAR_KEY, F.log(finite_or_null("close")).alias(output_col))
        .dropna()
    )
