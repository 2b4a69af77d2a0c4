"""Maintain a table of daily bars from a trade stream, including arbitrarily late trades.

Duplicates can arrive at any time, and streaming state without a watermark would grow unbounded.
Processed trade IDs are therefore stored in a table partitioned by hour, and each batch reads only
the hours it needs. Bars are stored by date as partial aggregates, into which new trades are merged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake import schemas
from barlake.functions.dates import HOUR_SECONDS, exchange_date
from barlake.functions.literals import create_local_df
from barlake.operators import resample
from barlake.storage import cached
from barlake.streaming.state import BUCKET, StateTable, collect_bucket_ids

_BAR_KEY = ("ticker", "trade_date")


@dataclass(frozen=True)
class DailyBarStream:
    """Aggregate trades in any order into bars by ticker and exchange date, stored in ``folder``."""

    folder: str

    def writer(self, trades_df: DataFrame) -> DataStreamWriter:
        writer = trades_df.writeStream.foreachBatch(self.merge_batch)
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def bars(self, spark: SparkSession) -> DataFrame:
        return resample.finalise_bars(self._bars(spark).read(), *_BAR_KEY)

    def merge_batch(self, trades_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch of trades and merge it into the stored bars.

        Trade IDs are committed last, so a retry of an interrupted batch sees the same new trades.
        """
        spark = trades_df.sparkSession
        processed_ids = StateTable(
            spark, f"{self.folder}/counted", schemas.record(trade_id=schemas.LONG)
        )
        hour_bucket = F.floor(F.unix_seconds("timestamp") / HOUR_SECONDS)
        incoming_df = resample.deduplicate_valid_trades(trades_df).withColumn(
            BUCKET, hour_bucket
        )
        unprocessed_df = incoming_df.join(
            processed_ids.read(collect_bucket_ids(incoming_df)), "trade_id", "left_anti"
        )
        with cached(unprocessed_df) as new_trades_df:
            partial_bars_df = _aggregate_partial_bars(new_trades_df).withColumn(
                BUCKET, F.unix_date("trade_date")
            )
            self._bars(spark).update(
                batch_id,
                collect_bucket_ids(partial_bars_df),
                lambda stored_df: _folded(stored_df, partial_bars_df),
            )
            processed_ids.update(
                batch_id,
                collect_bucket_ids(new_trades_df),
                new_trades_df.select("trade_id", BUCKET).union,
            )

    def _bars(self, spark: SparkSession) -> StateTable:
        schema = _aggregate_partial_bars(
            create_local_df(spark, [], schemas.TRADE)
        ).schema
        return StateTable(spark, f"{self.folder}/bars", schema)


def _aggregate_partial_bars(trades_df: DataFrame) -> DataFrame:
    return trades_df.groupBy(
        "ticker", exchange_date("timestamp").alias("trade_date")
    ).agg(
        F.min(resample.trade_order()).alias("first_trade"),
        F.max(resample.trade_order()).alias("last_trade"),
        *resample.trade_aggregates(),
    )


def _folded(stored_bars_df: DataFrame, new_bars_df: DataFrame) -> DataFrame:
    return (
        stored_bars_df.unionByName(new_bars_df)
        .groupBy(*_BAR_KEY, BUCKET)
        .agg(
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            *resample.merge_aggregates("first_trade", "last_trade"),
        )
    )
