"""Build the ticker universe and its dimension table from the vendor's ticker listing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.literals import array_literal
from barlake.functions.numbers import holds
from barlake.operators.joins import join_lookup
from barlake.operators.ranking import top_per_group


@dataclass(frozen=True)
class Universe:
    """Filter criteria for the ticker universe. Defaults to active NYSE and Nasdaq common stocks.

    ``exchanges`` is in priority order, used to deduplicate tickers listed on several exchanges.
    """

    exchanges: Sequence[str] = ("XNYS", "XNAS")
    market: str = "stocks"
    type: str = "CS"
    active: bool = True

    def admits(self) -> Column:
        """Return an exact-match predicate for listing rows. Null inputs can make it null."""
        return (
            F.col("primary_exchange").isin(list(self.exchanges))
            & (F.col("market") == self.market)
            & (F.col("type") == self.type)
            & (F.col("active") == self.active)
        )


US_COMMON_STOCKS = Universe()


def universe_tickers(
    listing_df: DataFrame, universe: Universe = US_COMMON_STOCKS
) -> DataFrame:
    return listing_df.where(universe.admits()).select("ticker").distinct()


def with_membership(df: DataFrame, members_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column flagging rows that match ``members_df``, whose rows must be distinct."""
    flagged_df = join_lookup(
        df, members_df.withColumn(flag_col, F.lit(True)), members_df.columns
    )
    return flagged_df.withColumn(flag_col, holds(F.col(flag_col)))


def build_dim(
    listing_df: DataFrame,
    universe: Universe = US_COMMON_STOCKS,
    *,
    per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per universe ticker and ``per`` group, with the available dimension columns.

    Deduplicates by exchange priority, then by earliest arrival. All values come from the selected
    row; columns are not merged across duplicates.
    """
    exchanges = array_literal(universe.exchanges, "string")
    priority = F.array_position(exchanges, F.col("primary_exchange"))
    universe_df = listing_df.where(universe.admits())
    dim_cols = [name for name in schemas.DIM.names if name in listing_df.columns]
    return top_per_group(universe_df, [*per, "ticker"], [priority, "seq"], 1).select(
        *per, *dim_cols
    )


def sample_dim(dim_df: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Sample ``n`` rows without replacement. The result depends only on the seed and tickers."""
    return dim_df.orderBy(F.xxhash64(F.lit(seed), "ticker"), "ticker").limit(n)


def cik_coverage(dim_df: DataFrame) -> DataFrame:
    """Count tickers with a CIK. The percentage is rounded half to even, to one decimal place."""
    n_tickers = F.count("*")
    n_with_cik = F.count("cik")
    per_mille = F.rint(F.try_divide(n_with_cik * 1000, n_tickers))
    return dim_df.agg(
        n_tickers.alias("n_tickers"),
        n_with_cik.alias("n_with_cik"),
        (per_mille / 10).alias("pct_with_cik"),
    )
