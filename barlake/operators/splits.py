"""Stock splits: adjust prices to a common share basis and detect unadjusted prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import exchange_date, utc_date
from barlake.operators.bars import daily_window, deduplicate_bars
from barlake.operators.joins import asof_join, join_lookup

_LOG_TOLERANCE = 1e-9


def split_ratios(splits: DataFrame) -> DataFrame:
    """Return the combined price adjustment ``ratio`` of the splits per ticker and ``ex_date``."""
    is_valid = (
        F.col("ex_date").isNotNull()
        & (F.col("split_from") > 0)
        & (F.col("split_to") > 0)
    )
    return (
        splits.where(is_valid)
        .select(*schemas.SPLIT.names)
        .distinct()
        .groupBy("ticker", "ex_date")
        .agg(F.product(F.col("split_from") / F.col("split_to")).alias("ratio"))
    )


def with_split_factor(
    rows: DataFrame, splits: DataFrame, *, after: Column, through: Column | None = None
) -> DataFrame:
    """Add ``factor``: the product of the ticker's split ratios dated in ``(after, through]``.

    Each ticker's splits are collected into one array, with at most one entry per date, so the join
    never fans out.
    """
    sorted_splits = F.sort_array(F.collect_list(F.struct("ex_date", "ratio")))
    splits_by_ticker = (
        split_ratios(splits).groupBy("ticker").agg(sorted_splits.alias("_splits"))
    )

    def apply_split(acc: Column, split: Column) -> Column:
        in_range = split["ex_date"] > after
        if through is not None:
            in_range &= split["ex_date"] <= through
        return F.when(in_range, acc * split["ratio"]).otherwise(acc)

    factor = F.coalesce(F.aggregate("_splits", F.lit(1.0), apply_split), F.lit(1.0))
    return (
        join_lookup(rows, splits_by_ticker, ["ticker"])
        .withColumn("factor", factor)
        .drop("_splits")
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Split-adjust unadjusted bars to the current share basis."""
    return _apply_split_factor(
        with_split_factor(bars, splits, after=exchange_date("timestamp"))
    )


def rebase_bars(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Rebase vendor bars, already adjusted up to their ``fetched_at``, to the current share basis."""
    return _apply_split_factor(
        with_split_factor(deduplicate_bars(bars), splits, after=utc_date("fetched_at"))
    )


def restate_bars(
    bars: DataFrame, splits: DataFrame, basis_date: Column, target_date: Column
) -> DataFrame:
    """Convert bars from the share basis of ``basis_date`` to an earlier or later ``target_date``.

    Bars with a null ``basis_date`` are unchanged. Other columns are preserved.
    """
    date_range = {
        "after": F.least(basis_date, target_date),
        "through": F.greatest(basis_date, target_date),
    }
    factor = F.when(
        basis_date > target_date, F.try_divide(F.lit(1.0), "factor")
    ).otherwise(F.col("factor"))
    return (
        with_split_factor(bars, splits, **date_range)
        .withColumns(_split_adjusted_columns(factor))
        .drop("factor")
    )


def _apply_split_factor(bars: DataFrame) -> DataFrame:
    return bars.withColumns(_split_adjusted_columns(F.col("factor"))).select(
        *schemas.BAR.names, "factor"
    )


def _split_adjusted_columns(factor: Column) -> dict[str, Column]:
    adjusted_prices = {
        name: F.col(name) * factor for name in (*schemas.PRICE_COLUMNS, "vwap")
    }
    return {**adjusted_prices, "volume": F.try_divide("volume", factor)}


def classify_split_jumps(closes: DataFrame, splits: DataFrame) -> DataFrame:
    """Compare the close-to-close price ratio across each split with the split ratio.

    A split is ``unadjusted`` if, on a log scale, the observed ratio is closer to the split ratio
    than to 1.
    """
    close_ratios = closes.select(
        "ticker",
        "trade_date",
        (F.lead("close").over(daily_window()) / F.col("close")).alias("observed"),
    )
    split_events = split_ratios(splits).withColumnRenamed("ratio", "expected")
    log_observed = F.log("observed")
    log_expected = F.log("expected")
    is_unadjusted = (
        F.abs(log_observed) - F.abs(log_observed - log_expected) > _LOG_TOLERANCE
    )
    return (
        asof_join(split_events, close_ratios, "ex_date", "trade_date", strict=True)
        .where(F.col("observed").isNotNull())
        .select(
            "ticker",
            "ex_date",
            "expected",
            "observed",
            is_unadjusted.alias("unadjusted"),
        )
    )
