"""SCD Type 2 history of the ticker dimension, for point-in-time universe lookups."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from barlake.functions.dates import TimestampLike, parse_day
from barlake.lake.snapshots import SnapshotStore
from barlake.lake.store import Lake
from barlake.operators import pulls
from barlake.operators.universe import US_COMMON_STOCKS, Universe, build_dim


@dataclass(frozen=True)
class DimHistory:
    """All versions of each ticker's dimension row, stored under ``{env}/dim/history``.

    Merges are atomic: each writes a new snapshot and then marks it complete, so an interrupted
    merge leaves the history unchanged.
    """

    lake: Lake
    universe: Universe = US_COMMON_STOCKS

    def latest_pull(self) -> date | None:
        """Return the date of the latest listing pull, or None if there is no history."""
        snapshot = self._snapshots.latest()
        return parse_day(snapshot.partition("_")[0]) if snapshot else None

    def read(self) -> DataFrame:
        """Return all versions, or an empty DataFrame if nothing has been written yet."""
        return self._snapshots.read()

    def on(self, as_of: TimestampLike) -> DataFrame:
        """Return the ticker dimension as of the given date."""
        return pulls.get_dim_as_of(self.read(), parse_day(as_of))

    def create(self, listing_pulls: DataFrame) -> None:
        """Initialise the history from any number of past listing pulls in one batch."""
        if self.latest_pull() is not None:
            raise ValueError(f"there is already a history at {self._path()}")
        pull_dates = pulls.collect_pull_dates(listing_pulls)
        if pull_dates:
            versions = pulls.build_dim_versions(listing_pulls, self.universe)
            self._snapshots.replace(versions, str(pull_dates[-1]))

    def merge(self, listing: DataFrame, pulled_on: TimestampLike) -> None:
        """Merge the next listing pull into the history. Re-merging the latest pull is a no-op."""
        pull_date = parse_day(pulled_on)
        latest_date = self.latest_pull()
        if latest_date is not None and pull_date < latest_date:
            raise ValueError(
                f"the pull of {pull_date} is older than the history, which ends {latest_date}"
            )
        if pull_date != latest_date:
            dim = build_dim(listing, self.universe)
            self._snapshots.replace(
                pulls.merge_dim_snapshot(self.read(), dim, pull_date), str(pull_date)
            )

    @property
    def _snapshots(self) -> SnapshotStore:
        return SnapshotStore(
            self.lake.spark, self.lake.path("dim", "history"), pulls.DIM_VERSION_SCHEMA
        )
