"""Streaming hourly bars from the live trade feed, each appended once after the allowed lateness."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake import schemas
from barlake.functions.dates import (
    HOUR_SECONDS,
    TimestampLike,
    hour_start,
    parse_utc_timestamp,
)
from barlake.functions.literals import create_local_df
from barlake.operators.resample import (
    finalise_bars,
    trade_aggregates,
    filter_valid_trades,
)
from barlake.storage import read_or_empty


def create_heartbeat(
    spark: SparkSession, reported_at: TimestampLike = "9999-01-01"
) -> DataFrame:
    """Create a non-trade row marking the feed complete up to ``reported_at`` (default: forever)."""
    heartbeat_ts = parse_utc_timestamp(reported_at)
    return create_local_df(
        spark, [(0, "", heartbeat_ts, None, None, heartbeat_ts)], schemas.TRADE
    )


@dataclass(frozen=True)
class HourlyBarStream:
    """Streaming queries for hourly bars and late trades, over a feed ordered by report time.

    Output tables and checkpoints are stored in ``folder``.

    A trade is late if it is reported ``wait_hours`` or more after the end of its hour. Lateness
    depends only on the trade itself, so the bars do not depend on micro-batch boundaries.
    """

    folder: str
    wait_hours: int = 1

    def bar_writer(self, trades: DataFrame) -> DataStreamWriter:
        """Append an hour's bars once both trade and report time are ``wait_hours`` past its end.

        Trade time closes the hour, and report time guarantees that any further trade for that
        hour is late. Spark uses the minimum of the two watermarks, so a trade timestamped ahead
        of its report time cannot cause other trades to be dropped.

        The watermarks are defined on whole hours, so an hour and all its trades expire together.
        The state store holds only the trade ids and bars of hours that are still open.
        """
        on_time_trades = self._clocked_by(
            filter_valid_trades(trades).where(~self._is_late()), "timestamp"
        )
        report_watermark_df = self._clocked_by(trades, "reported_at").where(
            F.col("hour").isNull()
        )
        bars = (
            on_time_trades.unionByName(report_watermark_df)
            .dropDuplicates(["trade_id", "hour"])
            .groupBy("ticker", "hour")
            .agg(*trade_aggregates())
        )
        return self._appender(
            finalise_bars(bars, "ticker", F.col("hour").alias("timestamp")), "bars"
        )

    def late_trade_writer(self, trades: DataFrame) -> DataStreamWriter:
        """Append valid trades that arrived too late for their bar, without deduplicating them."""
        return self._appender(
            filter_valid_trades(trades).where(self._is_late()), "late_trades"
        )

    def end_of_feed(self, trades: DataFrame) -> DataFrame:
        """Return two rows that flush every closed hour when delivered after all of ``trades``.

        One is a heartbeat. The other duplicates the latest on-time trade, because a restart resets
        both watermarks to their minimum. A live feed needs neither, as new trades advance them.
        """
        latest_trade = (
            filter_valid_trades(trades)
            .where(~self._is_late())
            .orderBy(F.desc("timestamp"))
            .limit(1)
        )
        return latest_trade.unionByName(create_heartbeat(trades.sparkSession))

    def bars(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.folder}/bars", schemas.BAR)

    def late_trades(self, spark: SparkSession) -> DataFrame:
        """Return the deduplicated late trades."""
        return read_or_empty(
            spark, f"{self.folder}/late_trades", schemas.TRADE
        ).distinct()

    def _clocked_by(self, trades: DataFrame, time_col: str) -> DataFrame:
        trades_with_hour = trades.withColumn("hour", hour_start(time_col))
        return trades_with_hour.withWatermark("hour", f"{1 + self.wait_hours} hours")

    def _is_late(self) -> Column:
        deadline = (
            F.unix_seconds(hour_start("timestamp"))
            + (1 + self.wait_hours) * HOUR_SECONDS
        )
        return F.unix_seconds("reported_at") >= deadline

    def _appender(self, df: DataFrame, table: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").options(
            path=f"{self.folder}/{table}",
            checkpointLocation=f"{self.folder}/progress/{table}",
        )
