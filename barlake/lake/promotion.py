"""Promote months from one lake to another with active readers, such as from dev to production."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.lake.layout import PARTITION, WAVE_MONTHS
from barlake.lake.store import Lake
from barlake.storage import checkpoint_to_storage

KEPT = "kept"
ADDED = "added"
REPLACED = "replaced"
HELD = "held"


def promote(
    candidate: Lake, current: Lake, wave_months: int = WAVE_MONTHS
) -> DataFrame:
    """Publish each ``candidate`` month that drops no bars from ``current``, and return the plan.

    No existing file in either lake is modified or deleted, so in-flight reads finish on the old
    data. Call ``current.tidy()`` to clean it up once they complete. Promotion is resumable and
    idempotent: a rerun finishes any interrupted work, and further runs write nothing.
    """
    plan = plan_promotion(candidate, current)
    apply_promotion_plan(plan, candidate, current, wave_months)
    return plan


def plan_promotion(candidate: Lake, current: Lake) -> DataFrame:
    """Return the ``action`` and ``needs_copy`` flag for each ticker-month in either lake.

    A month is ``kept`` if only ``current`` has it and ``added`` if only ``candidate`` does. It is
    ``replaced`` if the candidate covers every current timestamp, and ``held`` otherwise. Identical
    months and those whose time range shrinks are resolved from the indexes alone. For the rest,
    only timestamps are read.
    """
    summary = F.struct("first_bar", "last_bar", "digest")
    old, new = F.col("old"), F.col("new")
    months = checkpoint_to_storage(
        current.months()
        .select(*PARTITION, summary.alias("old"))
        .join(
            candidate.months().select(*PARTITION, summary.alias("new")),
            list(PARTITION),
            "full",
        )
    )
    is_changed = ~old["digest"].eqNullSafe(new["digest"])
    range_shrinks = (new["first_bar"] > old["first_bar"]) | (
        new["last_bar"] < old["last_bar"]
    )
    loss_flags = _flag_months_losing_bars(
        candidate, current, months.where(is_changed & ~range_shrinks)
    )
    action = (
        F.when(new.isNull(), KEPT)
        .when(old.isNull(), ADDED)
        .when(range_shrinks | F.col("loses_bars"), HELD)
        .otherwise(REPLACED)
    )
    needs_copy = (action.isin(ADDED, REPLACED) & is_changed).alias("needs_copy")
    flagged_months = months.join(loss_flags, list(PARTITION), "left")
    return checkpoint_to_storage(
        flagged_months.select(*PARTITION, action.alias("action"), needs_copy)
    )


def apply_promotion_plan(
    plan: DataFrame, candidate: Lake, current: Lake, wave_months: int = WAVE_MONTHS
) -> None:
    """Publish the months flagged ``needs_copy`` in ``plan``, which can be reviewed beforehand."""
    replace(current, defer_tidy=True).copy_months(
        candidate, plan.where("needs_copy"), wave_months
    )


def _flag_months_losing_bars(
    candidate: Lake, current: Lake, months: DataFrame
) -> DataFrame:
    old_bars, new_bars = (
        lake.scan_months(months, values=()).withColumn("is_new", F.lit(is_new))
        for lake, is_new in ((current, False), (candidate, True))
    )
    timestamps = (
        old_bars.union(new_bars)
        .groupBy(*PARTITION, "timestamp")
        .agg(F.max("is_new").alias("stays"))
    )
    return timestamps.groupBy(*PARTITION).agg((~F.min("stays")).alias("loses_bars"))
