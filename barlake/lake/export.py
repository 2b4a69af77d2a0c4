"""Export a lake to fixed paths that any Parquet reader can open without an index or a listing::

    {root}/{env}/dim/tickers.parquet
    {root}/{env}/bars/hourly/ticker=T/year=YYYY/month=MM/data.parquet

Spark cannot control output file names, so tasks write to a hidden staging directory on the same
storage and each finished file is renamed to its final path. On a mounted file system, executors
write and rename the files themselves, so no paths are collected to the driver.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.lake import layout, maintenance
from barlake.lake.layout import PARTITION, WAVE_MONTHS
from barlake.lake.store import Lake
from barlake.operators.bars import REVISION
from barlake.small_files import write_files
from barlake.sources.legacy import read_legacy_bars
from barlake.storage import (
    hidden_folder,
    resolve_local_path,
    put_in_place,
    read_or_empty,
    write_table,
)

# Only percent signs, slashes and control characters in a ticker are percent-encoded in paths.
_PATH_ESCAPES = {code: f"%{code:02X}" for code in [*range(32), *b"%/\x7f"]}


def export_parquet(
    lake: Lake,
    root: str,
    *,
    after_write: int | None = None,
    wave_months: int = WAVE_MONTHS,
) -> int:
    """Export the ticker dimension, if non-empty, and one time-sorted Snappy file per ticker-month.

    Overwrites previously exported files and leaves everything else under ``root`` untouched.
    Returns the lake's latest write number. Pass it as ``after_write`` on the next run to export
    only the months written since.
    """
    spark = lake.spark
    table = lake.table()
    target = replace(lake, root=root)
    if target.table().index.commits:
        raise ValueError(f"{root} holds a lake; export to a folder of its own")
    months = table.months()
    if after_write is not None:
        months = months.where(F.col("last_write") > after_write)

    local_path = resolve_local_path(spark, target.bars_path)
    with hidden_folder(spark, target.path()) as staging_dir:
        if not (dim := lake.read_dim()).isEmpty():
            write_table(
                dim.repartition(1).sortWithinPartitions("ticker"), f"{staging_dir}/dim"
            )
            put_in_place(spark, {f"{staging_dir}/dim": f"{target.dim_path}.parquet"})
        for batch_id, batch in enumerate(
            layout.iter_month_batches(months, wave_months)
        ):
            if local_path is None:
                _export_months(
                    table.read(batch),
                    batch,
                    f"{staging_dir}/{batch_id}",
                    target.bars_path,
                )
            else:
                _export_on_executors(table.read(batch), local_path)
    return table.index.head.write


def summarize_exported_files(lake: Lake, root: str) -> DataFrame:
    """Return each exported file's relative ``path``, ``n_rows``, time range and ``volume``."""
    spark = lake.spark
    target = replace(lake, root=root)
    bars = read_legacy_bars(spark, target.bars_path)
    file_stats = maintenance.summarize_bars(bars, ["path"], maintenance.total_volume())
    path_depth = len(("env", "bars", "width", *PARTITION, "file"))
    bars_summary = file_stats.select(
        F.substring_index("path", "/", -path_depth).alias("path"),
        F.col("n_bars").alias("n_rows"),
        "first_bar",
        "last_bar",
        "volume",
    )
    dim_file = f"{target.dim_path}.parquet"
    dim_path_col = F.lit(dim_file.removeprefix(f"{root.rstrip('/')}/")).alias("path")
    dim = read_or_empty(spark, dim_file, schemas.DIM).select(dim_path_col)
    dim_summary = dim.groupBy("path").agg(F.count("*").alias("n_rows"))
    return bars_summary.unionByName(dim_summary, allowMissingColumns=True)


def _export_on_executors(bars: DataFrame, output_dir: str) -> None:
    def build_output_path(*partition_values) -> str:
        return f"{output_dir}/{_export_file_path(*partition_values)}"

    sorted_bars = layout.repartition_by_month(bars).sortWithinPartitions(
        *PARTITION, "timestamp", REVISION
    )
    write_files(sorted_bars, PARTITION, schemas.BAR.names, build_output_path)


def _export_months(
    bars: DataFrame, months: DataFrame, staging_dir: str, bars_path: str
) -> None:
    """Stage one file per ticker-month, then move each to its final path.

    Partitioning by a surrogate key, ``slot``, keeps the ticker column in the data files.
    """
    partition_hash = F.md5(F.concat_ws("/", *PARTITION))
    sorted_bars = (
        layout.repartition_by_month(bars)
        .withColumn("slot", partition_hash)
        .sortWithinPartitions("slot", "timestamp", REVISION)
    )
    write_table(
        sorted_bars.select(*schemas.BAR.names, "slot"),
        staging_dir,
        partition_by=["slot"],
    )
    target_paths = {
        f"{staging_dir}/slot={slot}": f"{bars_path}/{_export_file_path(*partition_values)}"
        for slot, *partition_values in months.select(
            partition_hash, *PARTITION
        ).collect()
    }
    put_in_place(bars.sparkSession, target_paths)


def _export_file_path(ticker: str, year: int, month: int) -> str:
    return f"ticker={ticker.translate(_PATH_ESCAPES)}/year={year:04}/month={month:02}/data.parquet"
