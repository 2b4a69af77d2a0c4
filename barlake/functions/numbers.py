"""Predicates and arithmetic for doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratios are compared at this precision, so that 95 / 100 counts as exactly 0.95.
RATIO_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity); null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return whether a value is finite and greater than zero; null for null."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def nonzero_or_null(value: Column | str) -> Column:
    """Replace NaN and zero with null, since the vendor uses both for missing amounts."""
    return F.when(~F.isnan(value) & (as_column(value) != 0), as_column(value))


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def round_ratio(ratio: Column | str) -> Column:
    return F.round(ratio, RATIO_DECIMALS)


def exceeds(ratio: Column, threshold: float) -> Column:
    """Check ``round_ratio(ratio) > threshold``.

    The unrounded comparison comes first so that most rows skip the expensive rounding.
    """
    return (ratio > threshold) & (round_ratio(ratio) > threshold)


def falls_below(ratio: Column, threshold: float) -> Column:
    """Check ``round_ratio(ratio) < threshold``; the counterpart of :func:`exceeds`."""
    return (ratio < threshold) & (round_ratio(ratio) < threshold)
