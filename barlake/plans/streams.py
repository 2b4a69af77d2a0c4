"""Streaming jobs, driven by replaying a landed table in several batches.

Each job is stopped after every batch and restarted from its checkpoint for the next one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.lake import layout, maintenance
from barlake.operators.bars import deduplicate_bars
from barlake.plans import inputs
from barlake.sources.tables import read_landed_bars, read_table
from barlake.storage import new_shared_path, write_and_read_back
from barlake.streaming.alerts import BreakoutAlerts
from barlake.streaming.daily_bars import DailyBarStream
from barlake.streaming.feeds import StreamJob, replay
from barlake.streaming.hourly_bars import HourlyBarStream
from barlake.streaming.price_board import PriceBoard
from barlake.streaming.upserts import upsert_writer


def _replay_trades(spark: SparkSession, data_dir: str, job: StreamJob) -> None:
    replay(read_table(spark, data_dir, "trades"), F.unix_seconds("reported_at"), [job])


def _replay_bars(
    spark: SparkSession, data_dir: str, table_name: str, job: StreamJob
) -> None:
    replay(read_table(spark, data_dir, table_name), F.col("seq"), [job])


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade feed and return finalised hourly bars. Late trades go to a side table."""
    stream = HourlyBarStream(new_shared_path(spark, "hourly-bars"))
    trades = read_table(spark, data_dir, "trades")
    jobs = [stream.bar_writer, stream.late_trade_writer]
    replay(
        trades, F.unix_seconds("reported_at"), jobs, ending=stream.end_of_feed(trades)
    )
    return stream.bars(spark)


def stream_trades_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade feed and return the stored daily bars, which include all late trades."""
    stream = DailyBarStream(new_shared_path(spark, "daily-bars"))
    _replay_trades(spark, data_dir, stream.writer)
    return stream.bars(spark)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade feed and return the latest trade for each ticker in the universe."""
    ticker_dim = write_and_read_back(
        inputs.dim(spark, data_dir), new_shared_path(spark, "dim")
    )
    price_board = PriceBoard(new_shared_path(spark, "price-board"), ticker_dim)
    _replay_trades(spark, data_dir, price_board.writer)
    return price_board.read(spark)


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw bars in arrival order and return the breakout alerts they trigger."""
    stream = BreakoutAlerts(new_shared_path(spark, "breakout-alerts"))
    _replay_bars(spark, data_dir, "raw_bars", stream.writer)
    return stream.alerts(spark)


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the nightly bar updates into a populated lake and summarise each monthly partition."""
    lake = inputs.create_lake_with_bars(
        deduplicate_bars(read_landed_bars(spark, data_dir))
    )
    _replay_bars(spark, data_dir, "bar_updates", partial(upsert_writer, lake))
    by_partition = lake.scan(with_seq=True, values=["close", "volume"]).groupBy(
        *layout.PARTITION
    )
    return by_partition.agg(
        F.count("*").alias("n_bars"),
        F.count("seq").alias("n_updated"),
        F.max("timestamp").alias("last_bar"),
        F.max_by("close", "timestamp").alias("last_close"),
        maintenance.total_volume(),
    )
