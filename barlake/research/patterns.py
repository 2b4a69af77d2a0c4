"""Price pattern detection and forward-return analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.numbers import holds, round_ratio
from barlake.operators.bars import daily_window
from barlake.operators.series import Series, cumulative_window

# A peak must exceed this many daily closes on each side.
PEAK_WINDOW_RADIUS = 3

# Minimum ratio of the lower top to the higher top, and maximum ratio of the dip to the lower top.
DOUBLE_TOP_LEVEL, DOUBLE_TOP_DIP = 0.98, 0.95

# Minimum ratios of the head to either shoulder, and of the lower shoulder to the higher one.
HEAD_HEIGHT, SHOULDER_LEVEL = 1.03, 0.97

PATTERNS = ("breakout_up", "breakout_down", "gap_up", "gap_down", "inside_bar")


def _build_flag_columns(window: WindowSpec, lookback: int) -> dict[str, Column]:
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    previous_high = F.lag(high).over(window)
    previous_low = F.lag(low).over(window)
    lookback_window = window.rowsBetween(-lookback, -1)
    has_history = F.row_number().over(window) > lookback
    flags = {
        "breakout_up": has_history & (close > F.max(high).over(lookback_window)),
        "breakout_down": has_history & (close < F.min(low).over(lookback_window)),
        "gap_up": low > previous_high,
        "gap_down": high < previous_low,
        "inside_bar": (high < previous_high) & (low > previous_low),
    }
    return {name: holds(flag) for name, flag in flags.items()}


def flag_patterns(bars: Series, lookback: int = 20) -> DataFrame:
    """Flag ``lookback``-bar breakouts, gaps and inside bars; false where history is insufficient."""
    flagged = bars.rolling(
        lambda window: _build_flag_columns(window, lookback), before=lookback
    )
    return flagged.frame.select("ticker", bars.order, *PATTERNS)


def returns_after_patterns(
    bars: Series, horizons: Sequence[int] = (1, 5, 20), lookback: int = 20
) -> DataFrame:
    """Compute mean forward return and hit rate per pattern and horizon, with ``any`` as the baseline.

    All combinations are computed in a single aggregation to avoid duplicating bars for each one.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        future_closes = {n: F.lead("close", n).over(window) for n in horizons}
        forward_returns = {
            f"return_{n}": close / F.col("close") - 1
            for n, close in future_closes.items()
        }
        return {
            "any": F.lit(True),
            **_build_flag_columns(window, lookback),
            **forward_returns,
        }

    def aggregate_outcome(pattern: str, horizon: int) -> Column:
        forward_return = F.when(F.col(pattern), F.col(f"return_{horizon}"))
        return F.struct(
            F.lit(pattern).alias("pattern"),
            F.lit(horizon).alias("horizon"),
            F.count(forward_return).alias("n_events"),
            F.try_divide(F.sum(forward_return), F.count(forward_return)).alias(
                "mean_return"
            ),
            F.try_divide(F.count_if(forward_return > 0), F.count(forward_return)).alias(
                "hit_rate"
            ),
        )

    outcomes = [
        aggregate_outcome(pattern, n)
        for pattern in ("any", *PATTERNS)
        for n in horizons
    ]
    return (
        bars.rolling(build_window_columns, before=lookback, after=max(horizons))
        .frame.agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
        .where(F.col("n_events") > 0)
    )


def _find_peaks(closes: DataFrame) -> DataFrame:
    """Find daily peaks, with the confirmation date (``known_on``) and the ``dip`` before the next peak."""
    window = daily_window()
    neighbour_max = F.greatest(
        F.max("close").over(window.rowsBetween(-PEAK_WINDOW_RADIUS, -1)),
        F.max("close").over(window.rowsBetween(1, PEAK_WINDOW_RADIUS)),
    )
    known_on = F.lead("trade_date", PEAK_WINDOW_RADIUS).over(window)
    has_full_window = (
        F.row_number().over(window) > PEAK_WINDOW_RADIUS
    ) & known_on.isNotNull()
    is_peak = has_full_window & (F.col("close") > neighbour_max)
    return (
        closes.withColumns({"known_on": known_on, "is_peak": is_peak})
        .withColumn(
            "peaks_so_far", F.count_if("is_peak").over(cumulative_window(window))
        )
        .withColumn(
            "dip", F.min("close").over(Window.partitionBy("ticker", "peaks_so_far"))
        )
        .where("is_peak")
    )


def detect_chart_formations(closes: DataFrame) -> DataFrame:
    """Detect double-top and head-and-shoulders formations among consecutive daily-close peaks."""

    def lead_peak(offset: int, column: str) -> Column:
        return F.lead(column, offset).over(daily_window())

    def min_max_ratio(a: Column, b: Column) -> Column:
        return round_ratio(F.least(a / b, b / a))

    def build_formation(name: str, last_peak_offset: int, top: Column) -> Column:
        return F.struct(
            F.lit(name).alias("formation"),
            F.col("trade_date").alias("start_date"),
            lead_peak(last_peak_offset, "trade_date").alias("end_date"),
            lead_peak(last_peak_offset, "known_on").alias("known_on"),
            top.alias("top"),
        )

    first_peak = F.col("close")
    second_peak = lead_peak(1, "close")
    third_peak = lead_peak(2, "close")
    has_dip = (
        round_ratio(F.col("dip") / F.least(first_peak, second_peak)) <= DOUBLE_TOP_DIP
    )
    is_double_top = has_dip & (
        min_max_ratio(first_peak, second_peak) >= DOUBLE_TOP_LEVEL
    )
    has_head = (
        round_ratio(second_peak / F.greatest(first_peak, third_peak)) >= HEAD_HEIGHT
    )
    has_shoulders = min_max_ratio(first_peak, third_peak) >= SHOULDER_LEVEL
    formations = F.array(
        F.when(
            is_double_top,
            build_formation("double_top", 1, F.greatest(first_peak, second_peak)),
        ),
        F.when(
            has_head & has_shoulders,
            build_formation("head_and_shoulders", 2, second_peak),
        ),
    )
    candidates = _find_peaks(closes).select("ticker", formations.alias("found"))
    return candidates.select("ticker", F.inline("found")).where(
        F.col("formation").isNotNull()
    )
