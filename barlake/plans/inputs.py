"""Shared input loaders for the built-in jobs.

``data_dir`` is a directory of landed tables. When loading prices or the universe, it can also be
the path of a lake environment, such as ``{root}/prod``.
"""

from pyspark.sql import DataFrame, SparkSession

from barlake.lake.store import ENVIRONMENTS, Lake
from barlake.operators import bars
from barlake.operators.series import Series
from barlake.operators.universe import build_dim, universe_tickers
from barlake.sources.tables import read_landed_bars, read_table
from barlake.storage import exists, new_shared_path


def _find_existing_lake(spark: SparkSession, data_dir: str) -> Lake | None:
    root, _, env = data_dir.rstrip("/").rpartition("/")
    lake = Lake(spark, root or ".", env) if env in ENVIRONMENTS else None
    return lake if lake and exists(spark, lake.bars_path) else None


def load_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _find_existing_lake(spark, data_dir)
    return (
        lake.scan().drop("year", "month") if lake else read_landed_bars(spark, data_dir)
    )


def load_hourly_closes(spark: SparkSession, data_dir: str) -> Series:
    return bars.close_series(load_price_bars(spark, data_dir))


def load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.daily_closes(load_price_bars(spark, data_dir))


def load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.daily_returns(load_daily_closes(spark, data_dir))


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    if lake := _find_existing_lake(spark, data_dir):
        return lake.read_dim().select("ticker")
    return universe_tickers(read_table(spark, data_dir, "tickers_raw"))


def dim(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _find_existing_lake(spark, data_dir)
    return (
        lake.read_dim()
        if lake
        else build_dim(read_table(spark, data_dir, "tickers_raw"))
    )


def create_empty_lake(spark: SparkSession, env: str = "prod") -> Lake:
    """Create an empty lake in the shared storage directory."""
    return Lake(spark, new_shared_path(spark, "lake"), env)


def create_lake_with_bars(bars_df: DataFrame) -> Lake:
    """Create a prod lake populated with the given bars."""
    lake = create_empty_lake(bars_df.sparkSession)
    lake.write_bars(bars_df)
    return lake
