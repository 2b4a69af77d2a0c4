"""Universe history, built from *pulls*: dated full snapshots of the ticker listings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.literals import create_local_df
from barlake.functions.numbers import holds
from barlake.operators.joins import asof_join
from barlake.operators.series import cumulative_window
from barlake.operators.universe import US_COMMON_STOCKS, Universe, build_dim
from barlake.schemas import DATE, STRING, record

_TRACKED_ATTRIBUTES_SCHEMA = record(
    name=STRING, primary_exchange=STRING, cik=STRING, currency_name=STRING
)
DIM_VERSION_SCHEMA = record(
    record(ticker=STRING, valid_from=DATE, valid_to=DATE), _TRACKED_ATTRIBUTES_SCHEMA
)

_PULL_CALENDAR_SCHEMA = record(previous_pull=DATE, pulled_on=DATE, next_pull=DATE)


def collect_pull_dates(pulls: DataFrame) -> list[date]:
    """Return the sorted distinct pull dates. At one row per date, they are safe to collect."""
    return sorted(
        row.pulled_on for row in pulls.select("pulled_on").distinct().collect()
    )


def _with_adjacent_pulls(df: DataFrame, pull_dates: Sequence[date]) -> DataFrame:
    adjacent_dates = zip(
        [None, *pull_dates], pull_dates, [*pull_dates[1:], None], strict=False
    )
    calendar = create_local_df(df.sparkSession, adjacent_dates, _PULL_CALENDAR_SCHEMA)
    return df.join(F.broadcast(calendar), "pulled_on")


def build_dim_versions(
    pulls: DataFrame, universe: Universe = US_COMMON_STOCKS
) -> DataFrame:
    """Build the SCD Type 2 history of the ticker dimension.

    Each version covers a run of consecutive pulls in which a ticker's attributes are unchanged.
    ``valid_from`` is the run's first pull, and ``valid_to`` is the first pull after the run, or
    null if there is none.
    """
    snapshots = _with_adjacent_pulls(
        build_dim(pulls, universe, per=["pulled_on"]), collect_pull_dates(pulls)
    )
    window = Window.partitionBy("ticker").orderBy("pulled_on")
    attributes = F.struct(*_TRACKED_ATTRIBUTES_SCHEMA.names)
    is_same_version = (F.lag("pulled_on").over(window) == F.col("previous_pull")) & (
        F.lag(attributes).over(window) == attributes
    )
    return (
        snapshots.withColumn(
            "started", F.when(~holds(is_same_version), F.col("pulled_on"))
        )
        .withColumn("valid_from", F.max("started").over(cumulative_window(window)))
        .groupBy("ticker", "valid_from", *_TRACKED_ATTRIBUTES_SCHEMA.names)
        .agg(F.max_by("next_pull", "pulled_on").alias("valid_to"))
        .select(*DIM_VERSION_SCHEMA.names)
    )


def merge_dim_snapshot(
    versions: DataFrame, dim: DataFrame, pulled_on: date
) -> DataFrame:
    """Merge ``dim``, the snapshot taken on ``pulled_on``, into the SCD Type 2 history."""
    is_current = F.col("valid_to").isNull()
    attributes = F.struct(*_TRACKED_ATTRIBUTES_SCHEMA.names).alias("values")
    current = versions.where(is_current).select("ticker", attributes, "valid_from")
    incoming = dim.select("ticker", attributes, F.lit(True).alias("listed"))
    merged = current.join(incoming, ["ticker", "values"], "full").select(
        "ticker",
        F.coalesce("valid_from", F.lit(pulled_on)).alias("valid_from"),
        F.when(F.col("listed").isNull(), F.lit(pulled_on)).alias("valid_to"),
        "values.*",
    )
    return versions.where(~is_current).unionByName(merged)


def get_dim_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the dimension rows that were valid on ``as_of_date``."""
    return versions.where(_is_valid_on(F.lit(as_of_date)))


def with_point_in_time_membership(
    df: DataFrame, date_col: str, versions: DataFrame
) -> DataFrame:
    """Add ``was_member``: whether the ticker was in the dimension as of each row's ``date_col``."""
    validity_ranges = versions.select("ticker", "valid_from", "valid_to")
    joined = asof_join(df, validity_ranges, date_col, "valid_from")
    return joined.select(
        *df.columns, holds(_is_valid_on(F.col(date_col))).alias("was_member")
    )


def _is_valid_on(as_of_date: Column) -> Column:
    return (F.col("valid_from") <= as_of_date) & ~holds(F.col("valid_to") <= as_of_date)


def membership_changes(
    pulls: DataFrame, universe: Universe = US_COMMON_STOCKS
) -> DataFrame:
    """Return the tickers that entered or left the universe between consecutive pulls.

    ``reason`` is the ticker's status in the pull where it is not a member: ``unlisted``,
    ``inactive``, or ``filtered`` for an active symbol of another type or exchange.
    """
    status = (
        F.when(F.bool_or(universe.admits()), "member")
        .when(F.bool_or("active"), "filtered")
        .otherwise("inactive")
    )
    statuses = pulls.groupBy("ticker", "pulled_on").agg(status.alias("standing"))
    window = Window.partitionBy("ticker").orderBy("pulled_on")

    def build_change(
        change_type: str, date_col: str, adjacent_pull_col: str, offset: int
    ) -> Column:
        is_listed = F.lead("pulled_on", offset).over(window) == F.col(adjacent_pull_col)
        reason = F.when(is_listed, F.lead("standing", offset).over(window)).when(
            F.col(adjacent_pull_col).isNotNull(), "unlisted"
        )
        return F.struct(
            F.col(date_col).alias("pulled_on"),
            F.lit(change_type).alias("change"),
            reason.alias("reason"),
        )

    changes = F.array(
        build_change("entered", "pulled_on", "previous_pull", -1),
        build_change("left", "next_pull", "next_pull", 1),
    )
    return (
        _with_adjacent_pulls(statuses, collect_pull_dates(pulls))
        .withColumn("changes", changes)
        .where(F.col("standing") == "member")
        .select("ticker", F.inline("changes"))
        .where(F.col("reason") != "member")
        .select("pulled_on", "ticker", "change", "reason")
    )
