"""Order-independent digests (checksums) for comparing multisets of bars.

Each bar is hashed to four 32-bit lanes, and a digest is the per-lane sum, as 32 hex digits. Sums
are independent of row order and file layout, count duplicates, and are mergeable: a lake's digest
can be computed from its monthly digests. They detect accidental corruption, not tampering.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from barlake import schemas
from barlake.functions.numbers import nan_to_null

_HASH_SEEDS = (1, 2)
_LANE_BITS, _LANE_DIGITS = 32, 8
_LANE_MASK = (1 << _LANE_BITS) - 1


def aggregate_bar_digest(fields: Iterable[StructField] = schemas.BAR) -> Column:
    """Aggregate the given bar fields into a digest, treating NaN as null and -0.0 as 0.0."""
    return aggregate_hash_digest(bar_hashes(fields))


def bar_hashes(fields: Iterable[StructField] = schemas.BAR) -> list[Column]:
    """Return the 64-bit row hashes of a bar, each of which provides two lanes."""
    hash_inputs = []
    for field in fields:
        is_double = field.dataType == schemas.DOUBLE
        value = nan_to_null(field.name) + 0.0 if is_double else F.col(field.name)
        # Spark's hash skips nulls, so without the null flag a value could shift into a null column
        # without changing the hash.
        hash_inputs += [value.isNull(), value]
    return [F.xxhash64(F.lit(seed), *hash_inputs) for seed in _HASH_SEEDS]


def aggregate_hash_digest(hashes: Iterable[Column]) -> Column:
    """Aggregate :func:`bar_hashes` into the digest of the underlying bars."""
    return _sum_lanes_to_hex(
        [
            F.shiftright(row_hash, shift)
            for row_hash in hashes
            for shift in (_LANE_BITS, 0)
        ]
    )


def merge_digests(digest_col: str = "digest") -> Column:
    """Aggregate partial digests into the digest of all their bars combined."""
    positions = range(1, 2 * len(_HASH_SEEDS) * _LANE_DIGITS, _LANE_DIGITS)
    lanes = [
        F.conv(F.substring(digest_col, pos, _LANE_DIGITS), 16, 10) for pos in positions
    ]
    return _sum_lanes_to_hex([lane.cast("long") for lane in lanes])


def _sum_lanes_to_hex(lanes: list[Column]) -> Column:
    totals = [
        F.coalesce(F.sum(lane.bitwiseAND(_LANE_MASK)), F.lit(0)) for lane in lanes
    ]
    hex_format = f"%0{_LANE_DIGITS}x" * len(lanes)
    return F.format_string(
        hex_format, *(total.bitwiseAND(_LANE_MASK) for total in totals)
    )
