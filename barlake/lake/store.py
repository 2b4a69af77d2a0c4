"""Read and write one environment's ticker dimension and bars under a root directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.errors import EmptyUniverseError
from barlake.functions.dates import TimestampLike, parse_utc_timestamp
from barlake.functions.widths import HOURLY, BarInterval
from barlake.lake import layout
from barlake.lake.layout import PARTITION, SEQUENCED_BAR, WAVE_MONTHS, BatchSize
from barlake.lake.snapshots import SnapshotStore
from barlake.lake.table import BarTable
from barlake.operators.bars import (
    BAR_KEY,
    REVISION,
    has_key,
    sort_by_time,
    deduplicate_bars,
)
from barlake.operators.joins import Tickers, filter_tickers
from barlake.storage import (
    checkpoint_to_storage,
    read_or_empty,
    read_partitions,
    write_table,
)

ENVIRONMENTS = ("prod", "dev")

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Lake:
    """A Parquet data lake under ``root``, which may be any path or URI that Spark can access::

        {root}/{env}/dim/tickers/
        {root}/{env}/bars/hourly/ticker=T/year=YYYY/month=MM/
        {root}/{env}/bars/calendar/timespan=S/
        {root}/{env}/index/hourly/
        {root}/{env}/stages/hourly/

    Each environment supports one writer at a time. Writes are idempotent and atomic per month:
    after an interrupted write, readers see either the old or the new version of each month.

    Writes end with :meth:`tidy`, which causes in-progress reads of the old files to fail. With
    ``defer_tidy``, old files are retained until you call it, so writes never affect readers.
    """

    spark: SparkSession
    root: str
    env: str = "prod"
    width: BarInterval = HOURLY
    defer_tidy: bool = False

    def __post_init__(self) -> None:
        if self.env not in ENVIRONMENTS:
            raise ValueError(f"env must be one of {ENVIRONMENTS}, got {self.env!r}")

    def path(self, *parts: str) -> str:
        """Build a path under this environment's directory."""
        return "/".join((self.root.rstrip("/"), self.env, *parts))

    @property
    def dim_path(self) -> str:
        return self.path("dim", "tickers")

    @property
    def bars_path(self) -> str:
        return self.path("bars", self.width.folder)

    @property
    def dims(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.dim_path, schemas.DIM)

    def write_dim(self, dim: DataFrame) -> None:
        """Atomically overwrite the ticker dimension."""
        version = self.dims.prepare(dim)
        if self.dims.read(version).isEmpty():
            raise EmptyUniverseError(
                f"refusing to replace {self.dim_path} with an empty dim"
            )
        self.dims.publish(version)

    def read_dim(self) -> DataFrame:
        """The stored dim, or else the single ``tickers.parquet`` of an older lake, or no rows."""
        if version := self.dims.latest():
            return self.dims.read(version)
        return read_or_empty(self.spark, f"{self.dim_path}.parquet", schemas.DIM)

    def table(self) -> BarTable:
        """Return the bar table pinned to the current index version, for consistent reads."""
        index_path, stages_path = (
            self.path(kind, self.width.folder) for kind in ("index", "stages")
        )
        return BarTable(self.spark, self.bars_path, index_path, stages_path)

    def months(self) -> DataFrame:
        """Return an ``index.ENTRY`` row for each non-empty ticker-month, without reading bars."""
        return self.table().months()

    def write_bars(
        self,
        bars: DataFrame,
        *,
        fetched_on: date | None = None,
        covers: DataFrame | None = None,
    ) -> BatchSize:
        """Overwrite every ticker-month partition present in ``bars``, which is evaluated once.

        Duplicate bars are preserved, ordered by ``seq`` or ``revision``. To add to a month without
        overwriting its other rows, use :meth:`upsert_bars`.

        ``fetched_on`` records the date through which the vendor has applied splits. Any month in
        ``covers`` with no bars in the batch is recorded as empty.
        """
        if covers is not None:
            fetch_date = F.lit(fetched_on).cast("date").alias("fetched_on")
            covers = covers.select(*PARTITION, fetch_date).distinct()
        table = self.table()
        n_rows, n_rejected = table.publish(bars, fetched_on=fetched_on, covers=covers)
        size = BatchSize(0, 0, 0, n_rejected)
        if n_rows:
            size = BatchSize.of(table.index.last_changes(), n_rejected)
        self._finish_write()
        return size

    def upsert_bars(
        self,
        updates: DataFrame,
        *,
        remember_seq: bool = False,
        rebased_on: date | None = None,
    ) -> None:
        """Upsert bars, leaving one row per ticker and timestamp in the affected months.

        An update replaces the entire stored row, and among updates the highest ``seq`` wins. With
        ``remember_seq``, ``seq`` is persisted and only a higher value replaces the bar, so batches
        may arrive out of order. An upsert without it preserves the stored ``seq`` values.

        Values are stored without adjustment. ``rebasing.upsert_split_adjusted`` first adjusts both
        sides to a common date and passes that date as ``rebased_on`` to be recorded.
        """
        seq = F.col("seq") if remember_seq else F.lit(None)
        incoming = (
            deduplicate_bars(updates.where(has_key()))
            .withColumn("seq", seq)
            .to(SEQUENCED_BAR)
        )
        incoming = checkpoint_to_storage(layout.with_year_month(incoming))
        table = self.table()
        merged = incoming
        affected_months = checkpoint_to_storage(table.months(incoming))
        if not affected_months.isEmpty():
            existing = table.read(affected_months, SEQUENCED_BAR)
            merged = _deduplicate_bars(
                existing.unionByName(incoming, allowMissingColumns=True), remember_seq
            )
        if rebased_on is not None:
            months = (
                incoming.select(*PARTITION)
                .distinct()
                .join(affected_months, list(PARTITION), "left")
            )
            affected_months = months.withColumn("rebased_on", F.lit(rebased_on))
        table.publish(merged, SEQUENCED_BAR, covers=affected_months)
        self._finish_write()

    def copy_months(
        self, source: "Lake", months: DataFrame, wave_months: int = WAVE_MONTHS
    ) -> None:
        """Overwrite the given distinct months from ``source``. Months missing there become empty.

        Each batch of ``wave_months`` months is committed separately, so an interruption loses at
        most one batch.
        """
        source_table = source.table()
        for batch in layout.iter_month_batches(months.select(*PARTITION), wave_months):
            entries = checkpoint_to_storage(source_table.months(batch))
            covers = batch.join(entries, list(PARTITION), "left")
            self.table().publish(
                source_table.read(entries, SEQUENCED_BAR), SEQUENCED_BAR, covers=covers
            )
            self._finish_write()

    def tidy(self) -> None:
        """Promote staged months to their partition directories, replacing the superseded files.

        Then delete this run's staging directories, including abandoned ones. Query results do not
        change. Files left by other runs are never deleted; ``maintenance.leftovers`` lists them.
        """
        self.table().tidy()

    def scan(
        self,
        tickers: Tickers | None = None,
        *,
        with_seq: bool = False,
        values: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return stored bars, unordered, with their ``year``, ``month`` and ``revision``.

        ``tickers=None`` reads all tickers. ``values`` selects the value columns to read in addition
        to ticker and timestamp, by default all. Small files are read directly by tasks, so a later
        ``select`` does not prune their columns.
        """
        table = self.table()
        schema = layout.bar_schema(values)
        if with_seq:
            schema = schemas.record(schema, seq=schemas.LONG)
        return table.read(filter_tickers(table.months(), tickers), schema)

    def scan_months(
        self, months: DataFrame, *, values: Sequence[str] | None = None
    ) -> DataFrame:
        """Like :meth:`scan`, for the ticker-months in ``months``, which is evaluated once."""
        table = self.table()
        return table.read(
            checkpoint_to_storage(table.months(months)), layout.bar_schema(values)
        )

    def read_bars(
        self,
        start: TimestampLike,
        end: TimestampLike,
        tickers: Tickers | None = None,
        *,
        end_of_day: bool = False,
        ordered: bool = True,
        values: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read bars from ``start`` to ``end`` inclusive, sorted by timestamp and then ticker.

        A date is interpreted as midnight UTC, so pass ``end_of_day`` to include all of the last
        day. File paths come from the index, so no partition directory is listed. Among duplicate
        bars, the latest has the highest ``revision``, which all operators use for precedence.
        No operator requires sorted input, so pass ``ordered=False`` to avoid a shuffle.
        See :meth:`scan` for ``values``.
        """
        start_ts = parse_utc_timestamp(start)
        end_ts = parse_utc_timestamp(end)
        if end_of_day:
            end_ts = datetime.combine(end_ts.date(), time.max, end_ts.tzinfo)
        table = self.table()
        overlaps = layout.month_start().between(
            start_ts.date().replace(day=1), end_ts.date()
        )
        overlaps &= (F.col("first_bar") <= end_ts) & (F.col("last_bar") >= start_ts)
        entries = filter_tickers(table.months().where(overlaps), tickers)
        partition_bars = table.read(entries, layout.bar_schema(values))
        bars = partition_bars.where(F.col("timestamp").between(start_ts, end_ts)).drop(
            "year", "month"
        )
        return sort_by_time(bars) if ordered else bars

    def read_ticker(
        self,
        ticker: str,
        start: TimestampLike,
        end: TimestampLike,
        *,
        end_of_day: bool = False,
    ) -> DataFrame:
        """Like :meth:`read_bars`, for a single ticker."""
        return self.read_bars(start, end, [ticker], end_of_day=end_of_day)

    def list_tickers(self) -> DataFrame:
        """Return the sorted list of stored tickers from the index."""
        return self.months().select("ticker").distinct().orderBy("ticker")

    def write_calendar_bars(self, bars: DataFrame) -> None:
        """Overwrite each ``timespan`` partition present in ``bars``.

        A ticker-month has few daily or coarser bars, so these are partitioned by timespan only.
        """
        rows = bars.select("timespan", *schemas.BAR.names)
        path = self.path("bars", "calendar")
        write_table(rows, path, mode="overwrite", partition_by=["timespan"])

    def read_calendar_bars(
        self, timespans: Sequence[str], tickers: Tickers | None = None
    ) -> DataFrame:
        """Read the bars written by :meth:`write_calendar_bars` for the given timespans."""
        schema = schemas.record(schemas.record(timespan=schemas.STRING), schemas.BAR)
        partition_dirs = [
            f"timespan={BarInterval(timespan).timespan}" for timespan in timespans
        ]
        bars = read_partitions(
            self.spark, self.path("bars", "calendar"), partition_dirs, schema
        )
        return filter_tickers(bars, tickers)

    def _finish_write(self) -> None:
        if not self.defer_tidy:
            self.tidy()


def _deduplicate_bars(combined: DataFrame, remember_seq: bool) -> DataFrame:
    """Deduplicate stored bars and updates by ticker and timestamp. Updates have a null ``revision``."""
    if remember_seq:
        precedence = F.struct("seq", REVISION)
    else:
        # A numeric ordering key allows hash aggregation. A struct key would sort all rows twice.
        stored_precedence = F.least(REVISION, F.lit(_MAX_LONG - 1))
        precedence = F.when(F.isnull(REVISION), _MAX_LONG).otherwise(stored_precedence)
    latest_values = [
        F.max_by(name, precedence).alias(name) for name in schemas.BAR_VALUES.names
    ]
    return combined.groupBy(*BAR_KEY).agg(*latest_values, F.max("seq").alias("seq"))
