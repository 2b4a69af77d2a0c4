"""Streaming table of the latest trade for each ticker in the universe."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.operators.resample import trade_order, filter_valid_trades
from barlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from barlake.storage import cached
from barlake.streaming.state import StateTable, collect_bucket_ids, with_ticker_bucket

PRICE_BOARD_SCHEMA = record(
    ticker=STRING,
    name=STRING,
    primary_exchange=STRING,
    trade_id=LONG,
    timestamp=TIMESTAMP,
    price=DOUBLE,
)


@dataclass(frozen=True, eq=False)
class PriceBoard:
    """The latest trade per ticker in ``dim``, stored in ``folder``. Trades may arrive out of order.

    ``dim`` is read on every micro-batch, so it should be materialized. The board is hash-bucketed
    by ticker, and a batch rewrites only the buckets of its own tickers. The number of ``buckets``
    must not change between runs.
    """

    folder: str
    dim: DataFrame
    buckets: int = 16

    def writer(self, trades: DataFrame) -> DataStreamWriter:
        writer = filter_valid_trades(trades).writeStream.foreachBatch(self.merge_batch)
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._board(spark).read().select(*PRICE_BOARD_SCHEMA.names)

    def merge_batch(self, trades: DataFrame, batch_id: int) -> None:
        latest_trades = _get_latest_trades(
            trades.select("ticker", "trade_id", "timestamp", "price")
        )
        enriched_trades = latest_trades.join(self.dim, "ticker").select(
            *PRICE_BOARD_SCHEMA.names
        )
        with cached(with_ticker_bucket(enriched_trades, self.buckets)) as updates:
            self._board(trades.sparkSession).update(
                batch_id,
                collect_bucket_ids(updates),
                lambda existing: _get_latest_trades(existing.unionByName(updates)),
            )

    def _board(self, spark: SparkSession) -> StateTable:
        return StateTable(spark, f"{self.folder}/board", PRICE_BOARD_SCHEMA)


def _get_latest_trades(trades: DataFrame) -> DataFrame:
    agg_exprs = [
        F.max_by(name, "order").alias(name) for name in trades.drop("ticker").columns
    ]
    return trades.withColumn("order", trade_order()).groupBy("ticker").agg(*agg_exprs)
