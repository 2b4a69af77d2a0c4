"""Detect alternating swing highs and lows (zigzag pivots).

Whether a bar confirms a pivot depends on the candidate pivot carried over from all earlier bars,
so each segment of a series is scanned from a given *entry* state. A long ticker's segments are
scanned in parallel from speculative entry states. Exit states are then propagated to refine the
entries, and the scan repeats until every entry state matches the previous segment's exit state.
One full swing makes a segment's exit independent of its entry, so this nearly always converges
in two passes.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from barlake.functions.numbers import RATIO_DECIMALS
from barlake.operators.series import SEGMENT, SEGMENT_KEY, Series
from barlake.schemas import BOOLEAN, DOUBLE, LONG, STRING, record
from barlake.storage import checkpoint_to_storage

_KEY_SCHEMA = record(ticker=STRING, **{SEGMENT: LONG})
_POINT_SCHEMA = record(time=LONG, close=DOUBLE)
_CANDIDATE_SCHEMA = record(_POINT_SCHEMA, is_peak=BOOLEAN)
_ENTRY_SCHEMA = record(_KEY_SCHEMA, entry=_CANDIDATE_SCHEMA)
_SCAN_SCHEMA = record(
    _ENTRY_SCHEMA,
    exit=_CANDIDATE_SCHEMA,
    extremes=ArrayType(_POINT_SCHEMA),
    pivots=ArrayType(record(_CANDIDATE_SCHEMA, confirmed_at=LONG)),
)
_ARROW_ENTRY = to_arrow_schema(_ENTRY_SCHEMA)
_ARROW_SCAN = to_arrow_schema(_SCAN_SCHEMA)


class _Candidate(NamedTuple):
    time: int
    close: float
    is_peak: bool


def find_swing_pivots(closes: Series, threshold: float = 0.05) -> DataFrame:
    """Find peaks and troughs confirmed by a reversal of at least ``threshold`` in the close.

    Each ticker's scan starts with a peak candidate. The final, unconfirmed candidate is excluded.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, got {threshold}")
    point_cols = (F.unix_micros(closes.order).alias("time"), "close")
    scans = closes.apply(
        lambda unsegmented: _scan_segments(
            unsegmented.select("ticker", *point_cols), ["ticker"], threshold
        ),
        lambda segments: _scan_until_converged(
            segments.select(*SEGMENT_KEY, *point_cols), threshold
        ),
    )
    return scans.select("ticker", F.inline("pivots")).select(
        "ticker",
        F.timestamp_micros("time").alias(closes.order),
        "close",
        F.when(F.col("is_peak"), "peak").otherwise("trough").alias("kind"),
        F.timestamp_micros("confirmed_at").alias("confirmed_at"),
    )


def _scan_segments(
    points: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    return points.groupBy(*group_cols).applyInArrow(
        lambda segment: _scan_segment(segment.sort_by("time"), threshold), _SCAN_SCHEMA
    )


def _scan_until_converged(points: DataFrame, threshold: float) -> DataFrame:
    """Rescan until entry and exit states match. Each pass resolves at least one more segment."""
    previous_exit = F.lag("exit").over(Window.partitionBy("ticker").orderBy(SEGMENT))
    scan_input = points
    while True:
        scans = checkpoint_to_storage(
            _scan_segments(scan_input, SEGMENT_KEY, threshold)
        )
        boundary_checks = scans.select(
            previous_exit.eqNullSafe(F.col("entry")).alias("agrees")
        )
        if boundary_checks.where(~F.col("agrees")).isEmpty():
            return scans
        entry_states = (
            scans.drop("pivots")
            .groupBy("ticker")
            .applyInArrow(
                lambda table: _propagate_entry_states(
                    table.sort_by(SEGMENT), threshold
                ),
                _ENTRY_SCHEMA,
            )
        )
        scan_input = points.join(entry_states, list(SEGMENT_KEY))


def _confirmation_ratios(threshold: float) -> tuple[float, float]:
    """Return the price ratios at which a fall or a rise reaches ``threshold`` after rounding.

    A fall must be strictly below the first ratio, and a rise at or above the second.
    """
    tolerance = 0.5 * 10**-RATIO_DECIMALS
    return 1 - threshold + tolerance, 1 + threshold - tolerance


def _confirm_pivots(
    candidate: _Candidate | None, points: Iterable[tuple[int, float]], threshold: float
) -> tuple[list[tuple], _Candidate]:
    """Return the pivots confirmed by ``points`` and the remaining unconfirmed candidate."""
    fall_ratio, rise_ratio = _confirmation_ratios(threshold)
    pivots = []
    for time, close in points:
        candidate = candidate or _Candidate(time, close, True)
        _, candidate_close, is_peak = candidate
        if is_peak:
            is_new_extreme = close > candidate_close
            is_reversal = close / candidate_close < fall_ratio
        else:
            is_new_extreme = close < candidate_close
            is_reversal = close / candidate_close >= rise_ratio
        if is_new_extreme:
            candidate = _Candidate(time, close, is_peak)
        elif is_reversal:
            pivots.append((*candidate, time))
            candidate = _Candidate(time, close, not is_peak)
    return pivots, candidate


def _scan_segment(segment: pa.Table, threshold: float) -> pa.Table:
    scan = segment.slice(0, 1).to_pylist()[0]
    times = segment["time"].to_numpy()
    closes = segment["close"].to_numpy()
    points = list(zip(times.tolist(), closes.tolist(), strict=True))
    entry_state = scan.get("entry") and _Candidate(**scan["entry"])
    scan["pivots"], scan["exit"] = _confirm_pivots(entry_state, points, threshold)
    scan["extremes"] = sorted({points[closes.argmin()], points[closes.argmax()]})
    return pa.Table.from_pylist([scan], _ARROW_SCAN)


def _propagate_entry_states(scans: pa.Table, threshold: float) -> pa.Table:
    """Return the best current estimate of the entry state for each of a ticker's segments.

    If a segment's range is too narrow to contain a swing, scanning just its two extremes gives the
    same exit state for any entry. A candidate therefore propagates through any number of such
    segments in a single pass.
    """
    _, rise_ratio = _confirmation_ratios(threshold)
    entry_states, candidate = [], None
    for scan in scans.to_pylist():
        entry_states.append({**scan, "entry": candidate})
        extremes = [(point["time"], point["close"]) for point in scan["extremes"]]
        extreme_closes = [close for _, close in extremes]
        if max(extreme_closes) / min(extreme_closes) < rise_ratio:
            _, candidate = _confirm_pivots(candidate, extremes, threshold)
        else:
            candidate = _Candidate(**scan["exit"])
    return pa.Table.from_pylist(entry_states, _ARROW_ENTRY)
