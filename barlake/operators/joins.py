"""Skew-tolerant joins for data in which one key holds a large share of the rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.literals import create_local_df
from barlake.schemas import STRING, record

Tickers = Collection[str] | DataFrame


def join_lookup(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed fact table to a lookup table of any size that has one row per join key.

    Spark broadcasts the lookup if its runtime size allows. Otherwise adaptive query execution (AQE)
    splits the skewed partitions, unless an aggregate before or after the join shares the join's
    partitioning. Null-safe join keys are partitioned differently from plain ones, which avoids that.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return facts_df.join(
        lookup_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def normalise_tickers(tickers: Collection[str]) -> list[str]:
    """Deduplicate and sort tickers. Reject a bare string, which would be split into characters."""
    if isinstance(tickers, str):
        raise TypeError(f"expected a collection of tickers, got the string {tickers!r}")
    return sorted(set(tickers))


def to_ticker_df(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Convert a ticker list or DataFrame to a DataFrame with a single ``ticker`` column."""
    if isinstance(tickers, DataFrame):
        return tickers.select("ticker")
    return create_local_df(
        spark,
        [[ticker] for ticker in normalise_tickers(tickers)],
        record(ticker=STRING),
    )


def filter_tickers(df: DataFrame, tickers: Tickers | None) -> DataFrame:
    """Keep rows that exactly match a ticker in a list or DataFrame. ``None`` keeps every row."""
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return join_lookup(df, tickers.select("ticker"), ["ticker"], "left_semi")
    return df.where(F.col("ticker").isin(normalise_tickers(tickers)))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_date_col: str,
    right_date_col: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to its ticker's latest right row on or before its date.

    With ``strict``, the right row must have an earlier date. All values come from the matched row,
    including nulls. A left row with no match or no date gets nulls.

    Both sides are unioned and sorted by date, which avoids a many-to-many join. ``right`` must have
    one row per ticker and date, and ``left`` at most a few, so that the number of dates bounds the
    size of each ticker's window partition.
    """
    left_columns = [name for name in left.columns if name != "ticker"]
    right_columns = [name for name in right.columns if name != "ticker"]
    keyed_left_df = left.select(
        "ticker",
        F.col(left_date_col).alias("date"),
        F.struct(*left_columns).alias("left"),
    )
    keyed_right_df = right.where(F.col(right_date_col).isNotNull()).select(
        "ticker",
        F.col(right_date_col).alias("date"),
        F.struct(*right_columns).alias("right"),
    )
    sorts_last = F.col("right" if strict else "left").isNotNull()
    window = (
        Window.partitionBy("ticker")
        .orderBy("date", sorts_last)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed_left_df.unionByName(keyed_right_df, allowMissingColumns=True)
        .withColumn("match", F.last("right", ignorenulls=True).over(window))
        .where(F.col("left").isNotNull())
        .select("ticker", "left.*", "match.*")
    )
