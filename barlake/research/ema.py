"""Exponential averages that carry each ticker's whole history.

The recurrence has no window function, so pandas runs it within each segment of a series. It is
linear, which lets segments run side by side: each starts from its own first close, and the gap to
the true starting average is added back afterwards, fading at the average's rate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.operators.series import SEGMENT, SEGMENT_KEY, Series
from barlake.research.signals import validate_window_lengths, crossover_signal
from barlake.schemas import DOUBLE, LONG, STRING, record
from barlake.storage import checkpoint_to_storage


def ema_crossover(closes: Series, fast: int = 12, slow: int = 26) -> DataFrame:
    """Compute both EMAs and their crossover ``signal``, which is 0 until there are ``slow`` rows."""
    validate_window_lengths(fast, slow)
    raw_signal = crossover_signal(F.col("fast"), F.col("slow"))
    signal = F.when(F.col("n_rows") >= slow, raw_signal).otherwise(0)
    emas = compute_emas(closes, {"fast": fast, "slow": slow})
    return emas.select("ticker", closes.order, "fast", "slow", signal.alias("signal"))


def compute_emas(closes: Series, spans: dict[str, int]) -> DataFrame:
    """Compute one EMA of the close per named span, plus ``n_rows``, a running count per ticker."""
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    order_col = closes.order

    def compute_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        df = df.select(*group_cols, order_col, "close")
        schema = record(df.schema, n_rows=LONG, **dict.fromkeys(spans, DOUBLE))
        arrow_schema = to_arrow_schema(schema)
        return df.groupBy(*group_cols).applyInArrow(
            lambda table: _compute_segment_emas(table.sort_by(order_col), decays).cast(
                arrow_schema
            ),
            schema,
        )

    def compute_segmented(segments: DataFrame) -> DataFrame:
        local_emas = checkpoint_to_storage(compute_per_group(segments, *SEGMENT_KEY))
        return _apply_segment_offsets(
            local_emas, _compute_segment_offsets(local_emas, decays), decays
        )

    return closes.apply(
        lambda unsegmented: compute_per_group(unsegmented, "ticker"), compute_segmented
    )


def _compute_segment_emas(segment: pa.Table, decays: dict[str, float]) -> pa.Table:
    closes = segment["close"].to_pandas()
    segment = segment.append_column("n_rows", pa.array(np.arange(1, len(segment) + 1)))
    for name, decay in decays.items():
        ema = closes.ewm(alpha=1 - decay, adjust=False).mean()
        segment = segment.append_column(name, pa.array(ema))
    return segment


def _compute_segment_offsets(
    local_emas: DataFrame, decays: dict[str, float]
) -> DataFrame:
    """Compute each segment's row offset and, per EMA, its true starting value minus the first close."""
    summaries = local_emas.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("size"),
        F.min_by("close", "n_rows").alias("first_close"),
        *[F.max_by(name, "n_rows").alias(name) for name in decays],
    )
    offset_fields = {f"{name}_gap": DOUBLE for name in decays}
    return summaries.groupBy("ticker").applyInArrow(
        lambda table: _propagate_segment_offsets(table.sort_by(SEGMENT), decays),
        record(ticker=STRING, **{SEGMENT: LONG}, rows_before=LONG, **offset_fields),
    )


def _propagate_segment_offsets(
    summaries: pa.Table, decays: dict[str, float]
) -> pa.Table:
    sizes = summaries["size"].to_numpy()
    first_closes = summaries["first_close"].to_numpy()
    offsets = summaries.select(SEGMENT_KEY).append_column(
        "rows_before", [sizes.cumsum() - sizes]
    )
    for name, decay in decays.items():
        local_end_emas = summaries[name].to_numpy()
        ema_offsets = np.zeros(len(summaries))
        for i in range(len(summaries) - 1):
            true_end_ema = local_end_emas[i] + ema_offsets[i] * decay ** sizes[i]
            ema_offsets[i + 1] = true_end_ema - first_closes[i + 1]
        offsets = offsets.append_column(f"{name}_gap", [ema_offsets])
    return offsets


def _apply_segment_offsets(
    local_emas: DataFrame, offsets: DataFrame, decays: dict[str, float]
) -> DataFrame:
    corrected_cols = {
        name: F.col(name) + F.col(f"{name}_gap") * F.pow(F.lit(decay), "n_rows")
        for name, decay in decays.items()
    }
    corrected_cols["n_rows"] = F.col("n_rows") + F.col("rows_before")
    return local_emas.join(offsets, list(SEGMENT_KEY)).withColumns(corrected_cols)
