"""An incrementally maintained table of daily closes, returns and momentum.

A corrected close affects the features of the next ``lookback`` closes, regardless of date gaps. A
refresh recomputes closes for the affected dates from their monthly bar partitions, reads all other
closes from this table, and overwrites only the ticker-year partitions in which a row changed.
The calendar bounds the row count per ticker, so all of this runs after a single shuffle by ticker.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import exchange_date
from barlake.lake import history, layout
from barlake.lake.journal import Journal
from barlake.lake.store import Lake
from barlake.operators.bars import daily_window, daily_closes, has_key, lagged_return
from barlake.operators.ranking import top_per_group
from barlake.operators.series import repartition_by_ticker
from barlake.schemas import DATE, DOUBLE, INT, STRING, record
from barlake.storage import checkpoint_to_storage, write_table

_DAY = ["ticker", "trade_date"]
_VALUES = ["close", "daily_return", "momentum"]
_PARTITION = list(layout.YEAR_PARTITION)

# A deleted close is kept as a tombstone row with a null close, so no partition has to be dropped.
_STORED_DAY = record(
    ticker=STRING,
    trade_date=DATE,
    close=DOUBLE,
    daily_return=DOUBLE,
    momentum=DOUBLE,
    year=INT,
)


@dataclass(frozen=True)
class DailyTable:
    """The daily feature table for one lake and ``lookback``, partitioned by ticker and year."""

    lake: Lake
    lookback: int = 20

    @property
    def path(self) -> str:
        return self.lake.path("features", f"daily_{self.lookback}")

    def read(self) -> DataFrame:
        """Read ``ticker``, ``trade_date``, ``close``, ``daily_return`` and ``momentum``."""
        return self._read().dropna(subset="close").drop("year")

    def build(self) -> None:
        """Run the initial build of the table from a full scan of the lake."""
        closes = daily_closes(self.lake.scan(values=["close"]))
        self._write(self._with_features(repartition_by_ticker(closes)), mode="error")

    def refresh(self, updates: DataFrame) -> None:
        """Upsert ``updates`` into the lake and update the table to match.

        Idempotent: rerunning with the same updates is safe after success or a failure at any point.
        """
        self.lake.upsert_bars(updates)
        trade_date = exchange_date("timestamp").alias("trade_date")
        self._update(updates.where(has_key()).select("ticker", trade_date))

    def catch_up(self, after_write: int) -> int:
        """Apply all lake changes since ``after_write`` and return the latest write ID.

        Changed months come from the lake's change log, which covers incremental loads, promotions,
        restatements and rollbacks; no other months are read. Pass the returned ID to the next
        call. Passing a lower ID is also safe.
        """
        last_write_id = history.last_write(self.lake)
        changes = history.change_log(self.lake, after_write).where(
            F.col("change") != history.SAME
        )
        month_start = layout.month_start()
        # Start at -1 because a UTC month begins on the evening of the previous exchange date.
        offsets = F.sequence(F.lit(-1), F.day(F.last_day(month_start)) - 1)
        days = F.explode(
            F.transform(offsets, lambda offset: F.date_add(month_start, offset))
        )
        self._update(changes.select("ticker", days.alias("trade_date")))
        return last_write_id

    def _update(self, affected_keys: DataFrame) -> None:
        """Recompute the closes for these tickers and dates, and the features that depend on them."""
        journal = Journal(self.lake.spark, f"{self.path}_journal", self._replace_years)
        journal.recover()
        new_closes = checkpoint_to_storage(self._closes_of(affected_keys.distinct()))
        start_dates = checkpoint_to_storage(
            new_closes.groupBy("ticker").agg(F.min("trade_date").alias("since"))
        )
        journal.commit(self._changed_years(self._history(start_dates), new_closes))

    def _changed_years(self, stored: DataFrame, new_closes: DataFrame) -> DataFrame:
        """Return all rows of the ticker-years in which ``new_closes`` updates or inserts a row."""
        old_values = F.col("old")
        is_affected = F.col("is_touched")
        combined = stored.select(*_DAY, F.struct(*_VALUES).alias("old")).unionByName(
            new_closes.withColumn("is_touched", F.lit(True)), allowMissingColumns=True
        )
        closes = (
            repartition_by_ticker(combined)
            .groupBy(*_DAY)
            .agg(*(F.max(name).alias(name) for name in ("old", "close", "is_touched")))
            .withColumn(
                "close",
                F.when(is_affected, F.col("close")).otherwise(old_values["close"]),
            )
            .withColumn("is_reached", F.max(is_affected).over(daily_window()))
            .where(old_values.isNotNull() | F.col("close").isNotNull())
        )
        # Rows before the first affected date keep their stored features, because the closes in
        # their lookback window may not have been read.
        new_values = F.when(F.col("is_reached"), F.struct(*_VALUES)).otherwise(
            old_values
        )
        year_changed = F.max(~new_values.eqNullSafe(old_values)).over(
            Window.partitionBy(*_PARTITION)
        )
        days = self._with_features(closes).withColumns(
            {"new": new_values, "year_differs": year_changed}
        )
        return days.where("year_differs").select(*_DAY, "new.*", "year")

    def _closes_of(self, keys: DataFrame) -> DataFrame:
        """Look up the lake's close for each ticker and date, or null if there is none."""
        # An exchange date ends on the next UTC day.
        utc_days = keys.withColumn(
            "day", F.explode(F.expr("array(trade_date, trade_date + 1)"))
        )
        months = utc_days.withColumns({"year": F.year("day"), "month": F.month("day")})
        closes = daily_closes(self.lake.scan_months(months, values=["close"]))
        # Force a sort-merge join: Spark estimates the size of this side from the file names rather
        # than their rows, and would otherwise broadcast it.
        return keys.join(closes.hint("merge"), _DAY, "left")

    def _history(self, start_dates: DataFrame) -> DataFrame:
        """Read each ticker's rows starting from the year before its ``since`` date.

        Falls back to the ticker's full history if those rows do not cover the lookback window.
        """
        partitions = layout.list_year_partitions(
            self.lake.spark, self.path, start_dates
        ).join(start_dates, "ticker")
        is_recent = F.col("year") >= F.year("since") - 1
        recent_rows = checkpoint_to_storage(self._read(partitions.where(is_recent)))
        valid_closes = recent_rows.dropna(subset="close")
        earliest_closes = top_per_group(
            valid_closes, ["ticker"], ["trade_date"], self.lookback
        )
        lookback_ends = earliest_closes.where(F.col("position") == self.lookback)
        covered_tickers = lookback_ends.join(start_dates, "ticker").where(
            F.col("trade_date") < F.col("since")
        )
        older_partitions = partitions.where(~is_recent).join(
            covered_tickers, "ticker", "left_anti"
        )
        return recent_rows.unionByName(
            checkpoint_to_storage(self._read(older_partitions))
        )

    def _read(self, partitions: DataFrame | None = None) -> DataFrame:
        return layout.scan_years(self.lake.spark, self.path, _STORED_DAY, partitions)

    def _with_features(self, closes: DataFrame) -> DataFrame:
        # Sort null closes last so that they never fall in a valid row's lookback window.
        nulls_last_window = daily_window().orderBy(F.isnull("close"), "trade_date")
        features = {
            "daily_return": lagged_return(nulls_last_window),
            "momentum": lagged_return(nulls_last_window, self.lookback),
        }
        return closes.withColumns(features).withColumn("year", F.year("trade_date"))

    def _replace_years(self, days: DataFrame) -> None:
        self._write(repartition_by_ticker(days), mode="overwrite")

    def _write(self, days: DataFrame, mode: str) -> None:
        """Write rows that are already repartitioned by ticker."""
        sorted_days = days.sortWithinPartitions(*_PARTITION, "trade_date")
        write_table(
            sorted_days, self.path, mode=mode, partition_by=_PARTITION, grouped=True
        )
