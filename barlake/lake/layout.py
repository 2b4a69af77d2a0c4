"""Storage layout for bars: ``ticker=T/year=YYYY/month=MM``, partitioned by UTC month.

Each ticker-month is one file and is the unit of overwrite. Duplicate bars are stored in arrival
order, so the row index within a file, which reads expose as ``revision``, identifies the latest.
"""

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas, small_files
from barlake.functions.dates import utc_date
from barlake.functions.literals import create_local_df
from barlake.operators.bars import BAR_KEY, REVISION, has_key
from barlake.operators.ranking import with_global_row_number
from barlake.session import get_shuffle_partitions
from barlake.storage import (
    checkpoint_to_storage,
    list_dir,
    list_dirs,
    exists,
    resolve_local_path,
    percent_decode,
    read_exact_paths,
    read_or_empty,
    read_partitions,
    write_table,
)

PARTITION = ("ticker", "year", "month")
YEAR_PARTITION = PARTITION[:2]
MONTH_COLUMNS = schemas.record(year=schemas.INT, month=schemas.INT)

# A bar plus the ``seq`` of its source update. ``seq`` is null if it did not come from an update.
SEQUENCED_BAR = schemas.record(schemas.BAR, seq=schemas.LONG)

# Ticker-months per batch in lake-wide jobs. Bounds the number of paths Spark holds in memory.
WAVE_MONTHS = 100_000


@dataclass(frozen=True)
class BatchSize:
    """Counts for a written batch. Rows without a ticker or timestamp are rejected."""

    n_rows: int
    n_tickers: int
    n_partitions: int
    n_rejected: int

    @classmethod
    def of(cls, months: DataFrame, n_rejected: int) -> "BatchSize":
        """Compute the counts from one row per ticker-month with an ``n_bars`` column."""
        non_empty = months.where(F.col("n_bars") > 0)
        totals = non_empty.agg(
            F.zeroifnull(F.sum("n_bars")), F.count_distinct("ticker"), F.count("*")
        )
        return cls(*totals.first(), n_rejected)


def bar_schema(values: Sequence[str] | None) -> StructType:
    """Return a schema of the bar key plus the given value columns, or all of them for ``None``."""
    if values is None:
        return schemas.BAR
    return StructType(
        [schemas.BAR[name] for name in dict.fromkeys((*BAR_KEY, *values))]
    )


def with_year_month(bars: DataFrame) -> DataFrame:
    """Add the UTC ``year`` and ``month`` (1 to 12) of each bar."""
    bar_date = utc_date("timestamp")
    return bars.withColumns({"year": F.year(bar_date), "month": F.month(bar_date)})


def month_start() -> Column:
    return F.make_date("year", "month", F.lit(1))


def zero_padded_month() -> Column:
    """Format the month for paths. Having both ``month=1`` and ``month=01`` would duplicate rows."""
    return F.lpad(F.col("month").cast("string"), 2, "0")


def iter_month_batches(
    months: DataFrame, size: int = WAVE_MONTHS
) -> Iterator[DataFrame]:
    """Yield ``months`` (one row per ticker-month) in batches of up to ``size``, in ticker order."""
    if size < 1:
        raise ValueError(f"a wave must hold at least one month, got {size}")
    numbered = with_global_row_number(months, PARTITION)
    for batch_id in range(math.ceil(numbered.count() / size)):
        yield numbered.where(F.floor((F.col("position") - 1) / size) == batch_id).drop(
            "position"
        )


def iter_ticker_batches(
    months: DataFrame, size: int = WAVE_MONTHS
) -> Iterator[DataFrame]:
    """Like :func:`iter_month_batches`, but keep each ticker in the batch of its first month."""
    first_month = F.min(F.struct("year", "month")).alias("first")
    first_months = months.groupBy("ticker").agg(first_month).select("ticker", "first.*")
    for batch in iter_month_batches(months, size):
        batch_tickers = batch.join(first_months, list(PARTITION), "left_semi").select(
            "ticker"
        )
        if not batch_tickers.isEmpty():
            yield months.join(batch_tickers, "ticker", "left_semi")


def repartition_by_month(rows: DataFrame) -> DataFrame:
    """Repartition by ticker-month, salting rows without a key to avoid skew."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.repartition(
        n_partitions, *PARTITION, F.when(~has_key(), F.col(REVISION))
    )


def write_months(rows: DataFrame, path: str) -> None:
    """Overwrite each ticker-month partition in ``rows`` with one sorted file.

    The input must already be partitioned with :func:`repartition_by_month`.
    """
    sorted_rows = (
        rows.withColumn("month", zero_padded_month())
        .sortWithinPartitions(*PARTITION, "timestamp", REVISION)
        .drop(REVISION)
    )
    # An initial load has nothing to overwrite, so skip the cost of moving partitions one by one.
    mode = "overwrite" if exists(rows.sparkSession, path) else "error"
    write_table(sorted_rows, path, mode=mode, partition_by=PARTITION, grouped=True)


def list_ticker_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the ticker partition directory names, using a non-recursive listing."""
    root = resolve_local_path(spark, path)
    names = (
        sorted(os.listdir(root))
        if root and os.path.isdir(root)
        else list_dir(spark, path)
    )
    return [name for name in names if name.startswith("ticker=")]


def list_year_partitions(
    spark: SparkSession, path: str, tickers: DataFrame
) -> DataFrame:
    """Return the table's existing ``(ticker, year)`` partitions for the given distinct tickers."""
    if root := resolve_local_path(spark, path):
        partition_dirs = tickers.select(partition_dir_column("ticker"))
        files = small_files.list_files(partition_dirs, root, YEAR_PARTITION)
        return checkpoint_to_storage(
            files.select("ticker", F.col("year").cast("int")).distinct()
        )
    ticker_names = [row.ticker for row in tickers.select("ticker").collect()]
    listings = list_dirs(spark, [f"{path}/{folder_of(name)}" for name in ticker_names])
    years = [
        (ticker, int(name.removeprefix("year=")))
        for ticker, names in zip(ticker_names, listings, strict=True)
        for name in names
        if name.startswith("year=")
    ]
    return create_local_df(
        spark, years, schemas.record(ticker=schemas.STRING, year=schemas.INT)
    )


def scan_years(
    spark: SparkSession, path: str, schema: StructType, years: DataFrame | None = None
) -> DataFrame:
    """Read a table partitioned by ticker and year, optionally pruned to the distinct ``years``.

    The files are small, so on a mounted file system the executors list and read them directly.
    In all cases, files are listed eagerly rather than when the DataFrame is evaluated.
    """
    root = resolve_local_path(spark, path)
    if root is None and years is None:
        return read_or_empty(spark, path, schema)
    if root is None:
        dir_names = [
            folder_of(*year) for year in years.select(*YEAR_PARTITION).collect()
        ]
        return read_partitions(spark, path, dir_names, schema)
    if years is None:
        partition_dirs = create_partition_dirs_df(spark, list_ticker_dirs(spark, path))
    else:
        partition_dirs = years.select(partition_dir_column(*YEAR_PARTITION))
    files = checkpoint_to_storage(
        small_files.list_files(partition_dirs, root, YEAR_PARTITION)
    )
    return small_files.read_files(files, schema).drop("row_index")


def folder_of(ticker: str, year: int | None = None, month: int | None = None) -> str:
    """Return the partition path with Spark's escaping, e.g. ``X:BTC`` becomes ``X%3ABTC``."""
    values = [ticker, year, None if month is None else f"{month:02}"]
    return small_files.build_partition_path(
        PARTITION, [x for x in values if x is not None]
    )


def partition_dir_column(*key: str) -> Column:
    """Apply :func:`folder_of` to the ticker column and, if given, the year and month columns."""
    return F.udf(folder_of, schemas.STRING, useArrow=False)(*key).alias("folder")


def create_partition_dirs_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return create_local_df(
        spark, [[name] for name in names], schemas.record(folder=schemas.STRING)
    )


def scan_files(
    spark: SparkSession, path: str, files: Sequence[str], schema: StructType
) -> DataFrame:
    """Read bars from the given files, adding ``year``, ``month`` and ``revision``.

    No directories are listed. The explicit schema keeps a ticker such as ``00417`` a string.
    """
    paths = [f"{path}/{file}" for file in files]
    schema = schemas.record(schema, MONTH_COLUMNS)
    return read_exact_paths(
        spark, paths, schema, metadata={REVISION: "row_index"}, basePath=path
    )


def scan_small_files(root: str, months: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`scan_files`, for the ``files`` of ``months`` on a mounted file system.

    Paths go directly to the tasks that read them, without being collected to the driver.
    """
    file_names = months.select(*PARTITION, F.explode("files").alias("file"))
    path = F.concat_ws(
        "/", F.lit(root), partition_dir_column(*PARTITION), "file"
    ).alias("path")
    files = small_files.distribute_names(file_names.select(*PARTITION, path), "path")
    bars = small_files.read_files(files, schemas.record(schema, MONTH_COLUMNS))
    return bars.withColumnRenamed("row_index", REVISION)


def scan_partition_dirs(
    spark: SparkSession, path: str, months: DataFrame | None, skip_unreadable: bool
) -> DataFrame:
    """Read bars by listing all partition directories, or those of ``months``, which must exist.

    Adds ``year``, ``month``, and the source file's name (``file``) and size (``n_bytes``).
    """
    root = resolve_local_path(spark, path)
    schema = schemas.record(schemas.BAR, MONTH_COLUMNS)
    if months is None:
        dir_names = list_ticker_dirs(spark, path)
    else:
        keys = months.select(*PARTITION)
        key_rows = keys.take(small_files.FEW_PATHS + 1) if root else keys.collect()
        dir_names = [folder_of(*month) for month in key_rows]

    if root and len(dir_names) > small_files.FEW_PATHS:
        if months is None:
            partition_dirs = create_partition_dirs_df(spark, dir_names)
        else:
            partition_dirs = months.select(partition_dir_column(*PARTITION))
        files = small_files.list_files(partition_dirs, root, PARTITION)
        named_files = files.withColumn("file", F.substring_index("path", "/", -1))
        output_schema = schemas.record(
            schema, file=schemas.STRING, n_bytes=schemas.LONG
        )
        return small_files.read_files(named_files, output_schema, skip_unreadable).drop(
            "row_index"
        )
    bars = read_exact_paths(
        spark,
        [f"{path}/{name}" for name in dir_names],
        schema,
        metadata={"file": "file_name", "n_bytes": "file_size"},
        basePath=path,
        ignoreCorruptFiles=str(skip_unreadable),
    )
    return bars.withColumn("file", percent_decode(F.col("file")))
