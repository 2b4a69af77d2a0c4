"""Keep a mirror in sync with its primary lake by comparing digests instead of bar data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.errors import MismatchError
from barlake.lake.layout import PARTITION, WAVE_MONTHS
from barlake.lake.maintenance import compute_lake_digest
from barlake.lake.store import Lake
from barlake.storage import checkpoint_to_storage

logger = logging.getLogger(__name__)

SAME = "same"
CHANGED = "changed"
MISSING = "missing"
SURPLUS = "surplus"


@dataclass(frozen=True, eq=False)
class SyncResult:
    """Sync outcome. ``months`` is the pre-sync comparison plus the mirror's ``repaired_digest``."""

    months: DataFrame
    n_repaired: int
    digest: str


def compare_months(primary: Lake, mirror: Lake) -> DataFrame:
    """Return the ``status``, bar counts and digests for each ticker-month in either lake.

    ``status`` describes the mirror: ``missing``, ``surplus``, ``changed`` or ``same``. Only the two
    indexes are read, so the lakes do not need to be co-located.
    """
    primary_months, mirror_months = (
        lake.months().selectExpr(
            *PARTITION, f"n_bars AS n_{side}", f"digest AS {side}_digest"
        )
        for lake, side in ((primary, "primary"), (mirror, "mirror"))
    )
    status = (
        F.when(F.isnull("mirror_digest"), MISSING)
        .when(F.isnull("primary_digest"), SURPLUS)
        .when(F.expr("primary_digest = mirror_digest AND n_primary = n_mirror"), SAME)
        .otherwise(CHANGED)
    )
    count_cols = [F.zeroifnull(name).alias(name) for name in ("n_primary", "n_mirror")]
    return primary_months.join(mirror_months, list(PARTITION), "full").select(
        *PARTITION,
        status.alias("status"),
        *count_cols,
        "primary_digest",
        "mirror_digest",
    )


def sync_mirror(
    primary: Lake, mirror: Lake, *, reread: bool = False, wave_months: int = WAVE_MONTHS
) -> SyncResult:
    """Copy missing and changed months to ``mirror``, and empty the months that only it has.

    Digests are computed from each month's file at write time. With ``reread``, the mirror's digests
    are recomputed first, which also detects files that have since been modified, corrupted or lost.

    The primary is never modified. Raises if the lake-wide digests still differ after the sync.
    """
    if reread:
        mirror.table().reindex(skip_unreadable=True)
    comparison = checkpoint_to_storage(compare_months(primary, mirror))
    out_of_sync = comparison.where(F.col("status") != SAME)
    if n_repaired := out_of_sync.count():
        mirror.copy_months(primary, out_of_sync, wave_months)

    digest = compute_lake_digest(primary)
    if compute_lake_digest(mirror) != digest:
        raise MismatchError(
            f"{mirror.bars_path} still differs from {primary.bars_path}"
        )
    logger.info("repaired %d months; both lakes have the digest %s", n_repaired, digest)
    repaired_digests = mirror.months().select(
        *PARTITION, F.col("digest").alias("repaired_digest")
    )
    return SyncResult(
        comparison.join(repaired_digests, list(PARTITION), "left"), n_repaired, digest
    )
