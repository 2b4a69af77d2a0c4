"""Jobs that profile the ticker listing and track changes to the universe over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.lake.dim_history import DimHistory
from barlake.operators import profile, pulls
from barlake.operators.lineage import ticker_families
from barlake.operators.universe import US_COMMON_STOCKS, cik_coverage, sample_dim
from barlake.plans import inputs
from barlake.sources.tables import read_table


def _scope_filters() -> dict[str, Column]:
    return {"all": F.lit(True), "universe": US_COMMON_STOCKS.admits()}


def universe_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing column's data type and null count, for all rows and for the universe."""
    return profile.profile_columns(
        read_table(spark, data_dir, "tickers_raw").drop("seq"), _scope_filters()
    )


def universe_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each categorical listing column, for all rows and for the universe."""
    return profile.category_counts(
        read_table(spark, data_dir, "tickers_raw"), _scope_filters()
    )


def dim_cik_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tickers in the dimension have a CIK, the join key to SEC filings."""
    return cik_coverage(inputs.dim(spark, data_dir))


def dim_sample(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the ticker dimension for manual spot checks."""
    return sample_dim(inputs.dim(spark, data_dir), n, seed)


def ticker_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history from earlier snapshots, merge the latest, and read it back."""
    snapshots = read_table(spark, data_dir, "listing_pulls")
    history = DimHistory(inputs.create_empty_lake(spark))
    latest_date = snapshots.agg(F.max("pulled_on")).first()[0]
    if latest_date is not None:
        history.create(snapshots.where(F.col("pulled_on") < latest_date))
        history.merge(snapshots.where(F.col("pulled_on") == latest_date), latest_date)
    return history.read()


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that entered or left the universe between snapshots, with the reason."""
    return pulls.membership_changes(read_table(spark, data_dir, "listing_pulls"))


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group historical and current tickers by company, across renames and share classes."""
    past_listings = read_table(spark, data_dir, "listing_pulls").drop("pulled_on")
    return ticker_families(
        past_listings.unionByName(read_table(spark, data_dir, "tickers_raw"))
    )
