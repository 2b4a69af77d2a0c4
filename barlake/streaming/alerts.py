"""Breakout alerts for bars that close outside their ticker's recent range.

The state holds each ticker's last few accepted closes. It is stored in a table and each micro-batch
is processed with window functions, so even a batch skewed towards one ticker runs in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.operators.bars import BAR_KEY, normalise_bars, filter_priced_bars
from barlake.operators.ranking import top_per_group
from barlake.operators.series import Series
from barlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from barlake.storage import cached, read_or_empty, write_table
from barlake.streaming.state import (
    BUCKET,
    StateTable,
    collect_bucket_ids,
    with_ticker_bucket,
)

ALERT_SCHEMA = record(
    ticker=STRING, timestamp=TIMESTAMP, direction=STRING, close=DOUBLE, level=DOUBLE
)
_ACCEPTED_BAR_SCHEMA = record(
    ticker=STRING, timestamp=TIMESTAMP, close=DOUBLE, seq=LONG, batch=LONG
)


@dataclass(frozen=True)
class BreakoutAlerts:
    """Detect breakouts from the last ``lookback`` accepted closes and store them in ``folder``.

    A bar is accepted if its timestamp is later than that of every bar already received for its
    ticker, so duplicates, corrections and late bars are ignored. The state is partitioned into
    ``buckets`` buckets, a count that must not change between runs. Each batch reads and rewrites
    only the buckets that contain its tickers.
    """

    folder: str
    lookback: int = 20
    buckets: int = 16

    def writer(self, vendor_bars_df: DataFrame) -> DataStreamWriter:
        writer = vendor_bars_df.writeStream.foreachBatch(self.process_batch)
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def alerts(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.folder}/alerts", ALERT_SCHEMA)

    def process_batch(self, vendor_bars_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch's alerts and update the state. This is idempotent."""
        state = StateTable(
            vendor_bars_df.sparkSession, f"{self.folder}/state", _ACCEPTED_BAR_SCHEMA
        )
        if state.has_taken(batch_id):
            return
        incoming_df = (
            filter_priced_bars(normalise_bars(vendor_bars_df, keep=["seq"]))
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .select(*_ACCEPTED_BAR_SCHEMA.names)
        )
        bucket_ids = collect_bucket_ids(with_ticker_bucket(incoming_df, self.buckets))
        state_df = state.read(bucket_ids).drop(BUCKET)
        with cached(
            self._with_ranges(state_df.unionByName(incoming_df))
        ) as accepted_df:
            new_bars_df = accepted_df.where(F.col("batch") == batch_id)
            path = f"{self.folder}/alerts"
            write_table(
                _detect_breakouts(new_bars_df),
                path,
                mode="overwrite",
                partition_by=["batch"],
            )
            latest_df = top_per_group(
                accepted_df, ["ticker"], [F.desc("timestamp")], self.lookback
            )
            state.update(
                batch_id,
                bucket_ids,
                lambda _: with_ticker_bucket(latest_df, self.buckets),
            )

    def _with_ranges(self, bars: DataFrame) -> DataFrame:
        """Return the accepted bars with the max and min of the previous ``lookback`` closes.

        Both are null until the lookback window is full.
        """

        def build_range_columns(window: WindowSpec) -> dict[str, Column]:
            lookback_window = window.rowsBetween(-self.lookback, -1)
            is_window_full = F.row_number().over(window) > self.lookback
            return {
                "highest": F.when(is_window_full, F.max("close").over(lookback_window)),
                "lowest": F.when(is_window_full, F.min("close").over(lookback_window)),
            }

        return (
            Series.of(bars, "arrival", _deduplicate_by_first_arrival)
            .running_max("latest", F.col("timestamp"))
            .where(F.col("timestamp") == F.col("latest"))
            .rolling(build_range_columns, before=self.lookback)
            .frame
        )


def _deduplicate_by_first_arrival(bars: DataFrame) -> DataFrame:
    first_arrival = F.min(F.struct("batch", "seq", "close")).alias("arrival")
    return bars.groupBy(*BAR_KEY).agg(first_arrival).select("*", "arrival.*")


def _detect_breakouts(bars: DataFrame) -> DataFrame:
    is_up = F.col("close") > F.col("highest")
    is_down = F.col("close") < F.col("lowest")
    return bars.where(is_up | is_down).select(
        *BAR_KEY,
        F.when(is_up, "up").otherwise("down").alias("direction"),
        "close",
        F.when(is_up, F.col("highest")).otherwise(F.col("lowest")).alias("level"),
        "batch",
    )
