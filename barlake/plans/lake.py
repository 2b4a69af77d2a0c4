"""Jobs that write, read and maintain a lake built from the landed bars."""

from collections.abc import Collection
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import DayRange
from barlake.functions.literals import create_local_df
from barlake.functions.widths import BarInterval
from barlake.lake import (
    differences,
    export,
    history,
    layout,
    maintenance,
    mirror,
    rebasing,
)
from barlake.lake.daily_table import DailyTable
from barlake.lake.price_shifts import detect_price_shifts
from barlake.lake.store import Lake
from barlake.operators.bars import BAR_KEY, REVISION, has_key, deduplicate_bars
from barlake.operators.joins import join_lookup, filter_tickers
from barlake.operators.ranking import with_global_row_number
from barlake.operators.resample import build_bars
from barlake.operators.universe import with_membership
from barlake.plans import inputs
from barlake.plans.ingestion import WATCH_LIST
from barlake.sources.tables import LandedTableSource, read_landed_bars, read_table
from barlake.storage import checkpoint_to_storage, new_shared_path


def lake_write_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bars to a new lake and count the rows, tickers, partitions and rejected rows."""
    counts = asdict(
        inputs.create_empty_lake(spark).write_bars(read_landed_bars(spark, data_dir))
    )
    schema = schemas.record(**dict.fromkeys(counts, schemas.LONG))
    return create_local_df(spark, [counts.values()], schema)


def lake_overwrite_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite ticker-month partitions with the updates and report row counts before and after."""
    lake = inputs.create_lake_with_bars(read_landed_bars(spark, data_dir))
    before_df = checkpoint_to_storage(lake.scan().groupBy(*layout.PARTITION).count())
    updates_df = read_landed_bars(spark, data_dir, "bar_updates")
    lake.write_bars(updates_df)
    updated_partitions_df = (
        layout.with_year_month(updates_df).select(*layout.PARTITION).distinct()
    )
    after_df = maintenance.summarize_bars(lake.scan(), layout.PARTITION)
    partition_stats_df = after_df.join(before_df, list(layout.PARTITION), "left")
    return with_membership(
        partition_stats_df, updated_partitions_df, "replaced"
    ).select(
        *layout.PARTITION,
        "replaced",
        F.zeroifnull("count").alias("n_before"),
        F.col("n_bars").alias("n_after"),
        "first_bar",
        "last_bar",
    )


def lake_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into a populated lake and return all resulting bars."""
    lake = inputs.create_lake_with_bars(
        deduplicate_bars(read_landed_bars(spark, data_dir))
    )
    lake.upsert_bars(read_landed_bars(spark, data_dir, "bar_updates"))
    return lake.scan().select(*schemas.BAR.names)


def lake_read_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-02-01",
) -> DataFrame:
    """Read all tickers' bars from midnight UTC on ``start`` to midnight on ``end``, inclusive."""
    return (
        inputs.create_lake_with_bars(read_landed_bars(spark, data_dir))
        .read_bars(start, end)
        .drop(REVISION)
    )


def lake_read_tickers(
    spark: SparkSession,
    data_dir: str,
    tickers: Collection[str] = (*WATCH_LIST, "qevu"),
    start: str = "2023-11-15",
    end: str = "2024-02-29",
) -> DataFrame:
    """Read bars that exactly match ``tickers``, including the whole of the ``end`` date."""
    lake = inputs.create_lake_with_bars(read_landed_bars(spark, data_dir))
    return lake.read_bars(start, end, tickers, end_of_day=True).drop(REVISION)


def lake_list_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers in a populated lake, numbered in sort order."""
    return with_global_row_number(
        inputs.create_lake_with_bars(read_landed_bars(spark, data_dir)).list_tickers(),
        ["ticker"],
    )


def lake_round_trip_check(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-02-01",
) -> DataFrame:
    """Fetch bars, write them to dev, read back the same date range and reconcile the row counts.

    The fetch includes the whole ``end`` date, while the read stops at 00:00 on that date, so its
    later bars appear as a count mismatch.
    """
    fetched_df = (
        LandedTableSource(spark, data_dir)
        .fetch_bars(None, DayRange.of(start, end))
        .rows
    )
    lake = inputs.create_empty_lake(spark, "dev")
    lake.write_bars(fetched_df)
    read_back_df = lake.read_bars(start, end, ordered=False)
    return maintenance.compare_counts(fetched_df.where(has_key()), read_back_df)


def lake_load_trade_bars(
    spark: SparkSession, data_dir: str, timespan: str = "minute", multiplier: int = 1
) -> DataFrame:
    """Build universe bars from trades, write them under their interval and count them by ticker."""
    trades_df = filter_tickers(
        read_table(spark, data_dir, "trades"), inputs.universe(spark, data_dir)
    )
    lake = replace(
        inputs.create_empty_lake(spark), width=BarInterval(timespan, multiplier)
    )
    lake.write_bars(build_bars(trades_df, lake.width))
    return maintenance.summarize_tickers(lake)


def lake_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of a populated lake and return its monthly statistics."""
    lake = inputs.create_lake_with_bars(read_landed_bars(spark, data_dir))
    compacted_df = maintenance.compact(lake, lake.path("compact", lake.width.folder))
    monthly_stats_df = maintenance.summarize_bars(
        compacted_df.withColumn("file", F.input_file_name()),
        ["year", "month"],
        F.count_distinct("ticker").alias("n_tickers"),
        maintenance.total_volume(),
        F.count_distinct("file").alias("n_files"),
    )
    return monthly_stats_df.select(*monthly_stats_df.drop("n_files").columns, "n_files")


def lake_compare_envs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what promoting dev (the updates) to prod (the history) would add, change or drop."""
    prod_lake = inputs.create_lake_with_bars(
        deduplicate_bars(read_landed_bars(spark, data_dir))
    )
    dev_lake = replace(prod_lake, env="dev")
    dev_lake.write_bars(
        deduplicate_bars(read_landed_bars(spark, data_dir, "bar_updates"))
    )
    return maintenance.preview_promotion(dev_lake, prod_lake)


def lake_sync_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare digests to find a mirror's stale partitions, then resync them."""
    return mirror.sync_mirror(*_create_lake_and_stale_mirror(spark, data_dir)).months


def lake_locate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a lake against a stale mirror, drilling down from months to days, bars and columns."""
    return differences.diff_bars(*_create_lake_and_stale_mirror(spark, data_dir))


def _create_lake_and_stale_mirror(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, Lake]:
    original_df = read_landed_bars(spark, data_dir)
    updates_df = deduplicate_bars(read_landed_bars(spark, data_dir, "bar_updates"))
    unchanged_df = join_lookup(
        original_df, updates_df.select(*BAR_KEY), BAR_KEY, "left_anti"
    )
    return inputs.create_lake_with_bars(
        unchanged_df.unionByName(updates_df)
    ), inputs.create_lake_with_bars(original_df)


def lake_merge_across_splits(
    spark: SparkSession,
    data_dir: str,
    loaded_on: str = "2024-02-15",
    merged_on: str = "2024-07-08",
) -> DataFrame:
    """Load the history, upsert the updates on a later share basis and return all bars.

    The history is split-adjusted as of ``loaded_on`` and the updates as of ``merged_on``.
    Partitions of tickers that split in between are restated in the lake without a vendor call.
    """
    lake = inputs.create_empty_lake(spark)
    splits_df = read_table(spark, data_dir, "splits")
    for table_name, basis_date in (("raw_bars", loaded_on), ("bar_updates", merged_on)):
        rebasing.upsert_split_adjusted(
            lake, read_landed_bars(spark, data_dir, table_name), splits_df, basis_date
        )
    return lake.scan().select(*schemas.BAR.names)


def lake_price_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stored partitions whose share basis differs from the updates, using prices only."""
    lake = inputs.create_lake_with_bars(read_landed_bars(spark, data_dir))
    return detect_price_shifts(lake, read_landed_bars(spark, data_dir, "bar_updates"))


def lake_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a lake, upsert the updates and read each write's partition changes from its index."""
    lake = inputs.create_lake_with_bars(
        deduplicate_bars(read_landed_bars(spark, data_dir))
    )
    lake.upsert_bars(read_landed_bars(spark, data_dir, "bar_updates"))
    return history.change_log(lake)


def lake_roll_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite whole partitions with partial updates, roll back and count the bars in each state.

    Both counts use the normal read path. The restored count is taken after ``Lake.tidy`` cleanup.
    """
    lake = replace(
        inputs.create_lake_with_bars(read_landed_bars(spark, data_dir)), defer_tidy=True
    )
    last_good_write = history.last_write(lake)
    lake.write_bars(read_landed_bars(spark, data_dir, "bar_updates"))
    overwritten_df = checkpoint_to_storage(
        lake.scan().groupBy(*layout.PARTITION).count()
    )
    history.roll_back(lake, last_good_write)
    lake.tidy()
    restored_df = maintenance.summarize_bars(
        lake.scan(), layout.PARTITION, maintenance.total_volume()
    )
    return overwritten_df.join(restored_df, list(layout.PARTITION), "full").select(
        *layout.PARTITION,
        F.zeroifnull("count").alias("n_overwritten"),
        F.zeroifnull("n_bars").alias("n_restored"),
        F.zeroifnull("volume").alias("volume_restored"),
    )


def lake_export_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension and bars as single Parquet files at fixed paths and summarise each."""
    lake = inputs.create_lake_with_bars(read_landed_bars(spark, data_dir))
    dim_df = inputs.dim(spark, data_dir)
    if not dim_df.isEmpty():
        lake.write_dim(dim_df)
    export_root = new_shared_path(spark, "export")
    export.export_parquet(lake, export_root)
    return export.summarize_exported_files(lake, export_root)


def refresh_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily feature table with the nightly updates and add each pre-refresh close."""
    table = DailyTable(
        inputs.create_lake_with_bars(
            deduplicate_bars(read_landed_bars(spark, data_dir))
        )
    )
    table.build()
    old_close = F.col("close").alias("old_close")
    old_closes_df = checkpoint_to_storage(
        table.read().select("ticker", "trade_date", old_close)
    )
    table.refresh(read_landed_bars(spark, data_dir, "bar_updates"))
    # Force a sort-merge join: Spark estimates size from the file names rather than the rows in
    # those files, and would otherwise broadcast the data.
    return table.read().join(
        old_closes_df.hint("merge"), ["ticker", "trade_date"], "left"
    )


def catch_up_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite lake partitions, then update the daily feature table from the lake's change log."""
    table = DailyTable(
        inputs.create_lake_with_bars(
            deduplicate_bars(read_landed_bars(spark, data_dir))
        )
    )
    last_processed_write = history.last_write(table.lake)
    table.build()
    table.lake.write_bars(
        deduplicate_bars(read_landed_bars(spark, data_dir, "bar_updates"))
    )
    table.catch_up(last_processed_write)
    return table.read()
