"""Change log, time travel and rollback for a lake.

The index is a commit log, so it can list the months of any earlier snapshot without reading bar
data. Those bars stay readable until ``tidy`` replaces them. A promotion, or any write with
``defer_tidy``, can therefore be inspected in production and rolled back by pointing the index at
the old files again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.errors import SnapshotExpiredError
from barlake.lake import layout
from barlake.lake.layout import PARTITION
from barlake.lake.store import Lake
from barlake.lake.table import BarTable
from barlake.operators.joins import Tickers, filter_tickers
from barlake.storage import checkpoint_to_storage

ADDED = "added"
CHANGED = "changed"
EMPTIED = "emptied"
SAME = "same"


def last_write(lake: Lake) -> int:
    """Return the lake's latest write number, or 0 if it has never been written."""
    return lake.table().index.head.write


def change_log(lake: Lake, after_write: int = 0) -> DataFrame:
    """Return one row per ``write`` and ticker-month written after ``after_write``.

    ``n_before`` and ``n_after`` are bar counts. ``change`` is ``added``, ``emptied``, ``changed``,
    or ``same`` if no value differs. Incremental jobs can pass the last write number they processed
    to find the months to reprocess.
    """
    index = lake.table().index
    entry_history = index.as_of(after_write).entries.unionByName(
        index.written_after(after_write)
    )
    history_window = Window.partitionBy(*PARTITION).orderBy("last_write")
    changes = entry_history.select(
        F.col("last_write").alias("write"),
        *PARTITION,
        F.zeroifnull(F.lag("n_bars").over(history_window)).alias("n_before"),
        F.col("n_bars").alias("n_after"),
        F.lag("digest")
        .over(history_window)
        .eqNullSafe(F.col("digest"))
        .alias("is_same"),
    )
    change_type = (
        F.when(F.col("is_same"), SAME)
        .when(F.col("n_before") == 0, ADDED)
        .when(F.col("n_after") == 0, EMPTIED)
        .otherwise(CHANGED)
    )
    new_changes = changes.where(F.col("write") > after_write)
    return new_changes.select(
        "write", *PARTITION, change_type.alias("change"), "n_before", "n_after"
    )


def scan_as_of(lake: Lake, write: int, tickers: Tickers | None = None) -> DataFrame:
    """Like ``Lake.scan``, but as of the given write. Raises if that snapshot has expired."""
    table = lake.table()
    superseded = filter_tickers(_get_superseded_entries(table, write), tickers)
    _require_data_files(table, superseded, write)
    unchanged = filter_tickers(table.months(), tickers).join(
        superseded, list(PARTITION), "left_anti"
    )
    return table.read(unchanged.unionByName(superseded))


def roll_back(lake: Lake, to_write: int) -> int:
    """Restore the lake to its state as of ``to_write`` and return the number of months changed.

    This is an atomic, metadata-only operation: no bars are copied and no files deleted. Months
    added since become empty and unfetched. Raises without changing anything if a required file is
    missing. The rollback is itself a write, so it appears in the log and can be rolled back too.
    """
    table = lake.table()
    superseded = checkpoint_to_storage(_get_superseded_entries(table, to_write))
    _require_data_files(table, superseded, to_write)
    if n_months := superseded.count():
        table.record(superseded, f"back-to-{to_write}")
    return n_months


def _get_superseded_entries(table: BarTable, write: int) -> DataFrame:
    """Return the index entries as of ``write`` for months whose bars have changed since."""
    newer_entries = table.index.entries.where(F.col("last_write") > write)
    current_digests = newer_entries.select(
        *PARTITION, F.col("digest").alias("new_digest")
    )
    joined = current_digests.join(
        table.index.as_of(write).entries, list(PARTITION), "left"
    )
    is_changed = ~F.col("digest").eqNullSafe(F.col("new_digest"))
    return joined.where(is_changed).drop("new_digest").fillna({"n_bars": 0})


def _require_data_files(table: BarTable, entries: DataFrame, write: int) -> None:
    """Raise if any data file referenced by ``entries`` is missing.

    Writes never reuse a file name, so an existence check is sufficient.
    """
    for batch in layout.iter_month_batches(entries):
        if missing_paths := table.lost_paths(batch):
            raise SnapshotExpiredError(
                f"bars of write {write} were tidied away, such as {missing_paths[0]}"
            )
