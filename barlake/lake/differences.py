"""Row- and column-level diff between two lakes.

Digests are compared hierarchically: first the stored monthly digests, then daily digests within
mismatched months, then per-timestamp digests within mismatched days. Each lake's digests are
computed in the tasks that scan its bars, and only digests are compared. A single changed price
therefore costs one scan of its month on each side, plus a shuffle of one row per day of that month
and one row per bar of that day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import utc_date
from barlake.lake import layout
from barlake.lake.digests import aggregate_bar_digest
from barlake.lake.layout import WAVE_MONTHS
from barlake.lake.mirror import CHANGED, MISSING, SAME, SURPLUS, compare_months
from barlake.lake.store import Lake
from barlake.operators.bars import BAR_KEY
from barlake.operators.joins import join_lookup
from barlake.schemas import LONG, STRING, TIMESTAMP
from barlake.storage import (
    cached,
    checkpoint_to_storage,
    new_shared_path,
    read_or_empty,
    write_table,
)

DIFF_SCHEMA = schemas.record(
    ticker=STRING,
    timestamp=TIMESTAMP,
    status=STRING,
    n_primary=LONG,
    n_mirror=LONG,
    fields=STRING,
)

_TICKER_DAY_KEY = ("ticker", "day")


def diff_bars(primary: Lake, mirror: Lake, wave_months: int = WAVE_MONTHS) -> DataFrame:
    """Return a ``DIFF_SCHEMA`` row for each ticker and timestamp whose bars differ between lakes.

    ``status`` describes the mirror: ``missing``, ``surplus`` or ``changed``. Duplicate bars count,
    but row order does not. If both sides have the same row count, ``fields`` is a comma-separated
    list of the columns that differ; otherwise it is null. Months with equal digests are not read.
    """
    spark = primary.spark
    output_path = new_shared_path(spark, "differences")
    mismatched_months = compare_months(primary, mirror).where(F.col("status") != SAME)
    for batch in layout.iter_month_batches(mismatched_months, wave_months):
        bar_dfs = [
            lake.scan_months(batch).withColumn("day", utc_date("timestamp"))
            for lake in (primary, mirror)
        ]
        with cached(bar_dfs[0]), cached(bar_dfs[1]):
            mismatched_days = checkpoint_to_storage(
                _diff_groups(bar_dfs, _TICKER_DAY_KEY).select(*_TICKER_DAY_KEY)
            )
            candidate_dfs = [
                join_lookup(bars, mismatched_days, _TICKER_DAY_KEY, "left_semi")
                for bars in bar_dfs
            ]
            write_table(_diff_by_timestamp(candidate_dfs), output_path, mode="append")
    return read_or_empty(spark, output_path, DIFF_SCHEMA)


def _diff_groups(
    bar_dfs: Sequence[DataFrame], group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the groups whose bars differ, with ``primary`` and ``mirror`` summary structs."""
    summary = F.struct(
        F.count("*").alias("n_bars"),
        aggregate_bar_digest().alias("digest"),
        *extra_aggs,
    )
    primary_df, mirror_df = (
        bars.groupBy(*group_cols).agg(summary.alias(name))
        for bars, name in zip(bar_dfs, ("primary", "mirror"), strict=True)
    )
    return primary_df.join(mirror_df, list(group_cols), "full").where(
        ~F.col("primary").eqNullSafe(F.col("mirror"))
    )


def _diff_by_timestamp(bar_dfs: Sequence[DataFrame]) -> DataFrame:
    column_digests = [
        aggregate_bar_digest([field]).alias(field.name) for field in schemas.BAR_VALUES
    ]
    primary = F.col("primary")
    mirror = F.col("mirror")
    status = (
        F.when(mirror.isNull(), MISSING)
        .when(primary.isNull(), SURPLUS)
        .otherwise(CHANGED)
    )
    changed_fields = [
        F.when(primary[name] != mirror[name], name) for name in schemas.BAR_VALUES.names
    ]
    return _diff_groups(bar_dfs, BAR_KEY, *column_digests).select(
        *BAR_KEY,
        status.alias("status"),
        F.zeroifnull(primary["n_bars"]).alias("n_primary"),
        F.zeroifnull(mirror["n_bars"]).alias("n_mirror"),
        F.when(
            primary["n_bars"] == mirror["n_bars"], F.concat_ws(",", *changed_fields)
        ).alias("fields"),
    )
