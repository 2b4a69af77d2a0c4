"""Sources for vendor data that has already landed as Parquet tables in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import DayRange
from barlake.operators.bars import normalise_bars
from barlake.operators.joins import Tickers, filter_tickers
from barlake.operators.universe import Universe
from barlake.sources.base import FetchResult
from barlake.sources.responses import read_bar_responses

TABLE_SCHEMAS = {
    "trades": schemas.TRADE,
    "raw_bars": schemas.LANDED_BAR,
    "bar_updates": schemas.LANDED_BAR,
    "bar_responses": schemas.BAR_RESPONSE,
    "tickers_raw": schemas.LISTING,
    "listing_pulls": schemas.LISTING_PULL,
    "filings": schemas.FILING,
    "ticker_details": schemas.TICKER_DETAILS,
    "splits": schemas.SPLIT,
    "market_days": schemas.MARKET_DAY,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_landed_bars(
    spark: SparkSession, data_dir: str, name: str = "raw_bars"
) -> DataFrame:
    """Read vendor bars and normalise them to the bar schema, keeping ``seq`` and ``fetched_at``."""
    return normalise_bars(read_table(spark, data_dir, name), keep=("seq", "fetched_at"))


@dataclass(frozen=True)
class LandedTableSource:
    """A backfill source that reads the ``tickers_raw`` and ``raw_bars`` tables."""

    spark: SparkSession
    data_dir: str

    def listing(self, universe: Universe) -> DataFrame:
        return read_table(self.spark, self.data_dir, "tickers_raw").where(
            universe.admits()
        )

    def fetch_bars(self, tickers: Tickers | None, date_range: DayRange) -> FetchResult:
        raw_df = read_table(self.spark, self.data_dir, "raw_bars")
        filtered_df = filter_tickers(
            raw_df.where(date_range.contains_millis(F.col("timestamp"))), tickers
        )
        return FetchResult(normalise_bars(filtered_df, keep=["seq"]))


class RecordedResponseSource(LandedTableSource):
    """A backfill source that reads bars from the responses recorded in ``bar_responses``.

    Every request that overlaps the date range is returned in full, without trimming to the range.
    """

    def fetch_bars(self, tickers: Tickers | None, date_range: DayRange) -> FetchResult:
        responses_df = read_table(self.spark, self.data_dir, "bar_responses")
        request_bounds = (F.col("from_date"), F.col("to_date"))
        start, end = (
            F.lit(day.isoformat()).cast("date")
            for day in (date_range.first, date_range.last)
        )
        overlaps = (F.least(*request_bounds) <= end) & (
            F.greatest(*request_bounds) >= start
        )
        return read_bar_responses(filter_tickers(responses_df.where(overlaps), tickers))
