"""Company filings and market cap tables, and the job that backfills them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.lake.backfill import new_report_path
from barlake.lake.snapshots import SnapshotStore
from barlake.lake.store import Lake
from barlake.operators.joins import join_lookup
from barlake.operators.universe import US_COMMON_STOCKS, Universe
from barlake.sources.base import FetchResult
from barlake.sources.responses import log_failures
from barlake.sources.vendor import Vendor
from barlake.storage import write_and_read_back


@dataclass(frozen=True)
class Fundamentals:
    """The filings and ticker details tables under ``{env}/fundamentals``."""

    lake: Lake

    @property
    def filings(self) -> SnapshotStore:
        return SnapshotStore(
            self.lake.spark, self.lake.path("fundamentals", "filings"), schemas.FILING
        )

    @property
    def details(self) -> SnapshotStore:
        """Market caps by ticker and requested as-of date."""
        path = self.lake.path("fundamentals", "details")
        return SnapshotStore(self.lake.spark, path, schemas.TICKER_DETAILS)

    def backfill(
        self,
        vendor: Vendor,
        universe: Universe = US_COMMON_STOCKS,
        timeframe: str = "annual",
    ) -> DataFrame:
        """Refresh the ticker dimension, then fetch its tickers' filings and period-end market caps.

        A failed request keeps its existing rows and does not block other requests. Returns the
        persisted status report for all requests, keyed by ``endpoint``, ``ticker`` and ``as_of``.
        """
        self.lake.write_dim(vendor.dim(universe).where(F.col("ticker") != ""))
        filings = vendor.filings(self.lake.read_dim(), timeframe)
        _upsert_fetched_rows(self.filings, filings, ["ticker", "timeframe"])
        details = vendor.details(filings.rows.withColumnRenamed("end_date", "as_of"))
        _upsert_fetched_rows(self.details, details, ["ticker", "as_of"])

        requests = filings.report.withColumn("endpoint", F.lit("filings")).unionByName(
            details.report.withColumn("endpoint", F.lit("details")),
            allowMissingColumns=True,
        )
        report = write_and_read_back(requests, new_report_path(self.lake))
        log_failures(report)
        return report


def _upsert_fetched_rows(
    table: SnapshotStore, result: FetchResult, key_cols: list[str]
) -> None:
    successful_keys = result.report.where(F.col("status") != "failed").select(*key_cols)
    table.replace(
        join_lookup(table.read(), successful_keys, key_cols, "left_anti").union(
            result.rows
        )
    )
