"""Reader for a legacy lake whose files were written individually, each with an inferred schema.

The files differ in timestamp unit and in whether a column holds integers or doubles, but Spark's
Parquet scan accepts only one physical type per column. Files are therefore grouped by their footer
schema, and each of the few resulting groups is read with one native scan.

Any path supported for a lake works. On a mounted file system with many tickers, small files are
listed, inspected and read on the executors.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from barlake import schemas, small_files
from barlake.functions.literals import create_local_df
from barlake.lake.layout import create_partition_dirs_df, list_ticker_dirs
from barlake.operators.bars import REVISION, cast_bar_values
from barlake.session import using_settings
from barlake.storage import (
    checkpoint_to_storage,
    scan_literal_paths,
    resolve_local_path,
    percent_decode,
    read_exact_paths,
)

# The binaryFile source loads whole files, so Spark infers the schemas of larger ones individually.
SMALL_FILE_MAX_BYTES = 64 << 20

_LEGACY_BAR_SCHEMA = schemas.record(
    schemas.BAR, **{REVISION: schemas.LONG}, path=schemas.STRING
)
_BINARY_FILE_SCHEMA = schemas.record(
    path=schemas.STRING,
    modificationTime=schemas.TIMESTAMP,
    length=schemas.LONG,
    content=BinaryType(),
)
_NANOS_AS_LONG_CONF = {"spark.sql.legacy.parquet.nanosAsLong": "true"}


def read_legacy_bars(
    spark: SparkSession, bars_path: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read the bars under ``ticker=T/year=Y/month=M``, adding ``revision`` and the file ``path``.

    ``folders`` restricts the read to those ticker directories. Unless the lake is mounted, all
    their file paths are collected to the driver, so read a large lake in batches. A missing or
    empty lake returns no rows.

    The ticker in a file takes precedence over the one in its path, and missing columns are null.
    Numeric columns are cast as for vendor data, so fractional counts are truncated.
    """
    folders = list_ticker_dirs(spark, bars_path) if folders is None else folders
    root = resolve_local_path(spark, bars_path)
    if root is not None and len(folders) > small_files.FEW_PATHS:
        scans, paths = _scan_small_files(spark, root, folders)
    else:
        scans = []
        paths = [f"{bars_path}/{folder}" for folder in folders]
    options = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}
    paths_by_schema = _group_paths_by_schema(
        read_exact_paths(spark, paths, _BINARY_FILE_SCHEMA, "binaryFile", **options)
    )
    scans += [
        _scan_files(spark, StructType.fromDDL(ddl), files)
        for ddl, files in paths_by_schema.items()
    ]
    return reduce(
        DataFrame.unionByName, scans, create_local_df(spark, [], _LEGACY_BAR_SCHEMA)
    )


def _scan_small_files(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> tuple[list[DataFrame], list[str]]:
    """Return one bars DataFrame per small-file schema, and the paths that need a native scan."""
    all_files = small_files.list_files(create_partition_dirs_df(spark, folders), root)
    file_schema = F.udf(_read_small_file_schema, schemas.STRING, useArrow=False)(
        "path", "n_bytes"
    )
    parquet_files = all_files.where(F.col("path").endswith(".parquet"))
    files = checkpoint_to_storage(
        parquet_files.select("path", file_schema.alias("types"))
    )
    fallback_paths_agg = F.collect_list(
        F.when(F.col("types").isNull(), F.concat(F.lit("file:"), "path"))
    )
    schema_ddls, fallback_paths = files.agg(
        F.collect_set("types"), fallback_paths_agg
    ).first()

    def scan_group(ddl: str) -> DataFrame:
        group_files = small_files.distribute_names(
            files.where(F.col("types") == ddl).select("path"), "path"
        )
        schema = schemas.record(StructType.fromDDL(ddl), path=schemas.STRING)
        df = small_files.read_files(group_files, schema).withColumnRenamed(
            "row_index", REVISION
        )
        return _normalise_legacy_bars(df, F.concat(F.lit("file:"), "path"))

    return [scan_group(ddl) for ddl in sorted(schema_ddls)], fallback_paths


def _read_small_file_schema(path: str, n_bytes: int) -> str | None:
    """Return the file's scan schema as DDL, or ``None`` if it needs Spark's native scan.

    That applies to large files and to files with uppercase letters in a column name, because only
    Spark resolves names case-insensitively.
    """
    if n_bytes >= small_files.LARGE_FILE_BYTES:
        return None
    with small_files.opened(path) as file:
        file_schema = file.schema_arrow
    return (
        _to_scan_schema(file_schema)
        if all(name == name.lower() for name in file_schema.names)
        else None
    )


def _group_paths_by_schema(files: DataFrame) -> dict[str, list[str]]:
    spark = files.sparkSession
    paths_by_schema = defaultdict(list)
    is_small = F.col("length") <= SMALL_FILE_MAX_BYTES
    footer_schema = F.arrow_udf(_parse_footer_schemas, schemas.STRING)(
        _extract_parquet_footer(F.col("content"))
    )
    small_df = files.where(is_small).select("path", footer_schema)
    large_df = files.where(~is_small).select("path", F.lit(None))
    for path, ddl in small_df.union(large_df).collect():
        paths_by_schema[ddl or _infer_scan_schema(spark, path)].append(path)
    return paths_by_schema


def _extract_parquet_footer(content: Column) -> Column:
    """Extract a Parquet file's footer, including its 4-byte length and 4-byte magic number."""
    size_bytes = [F.hex(F.substring(content, offset, 1)) for offset in (-5, -6, -7, -8)]
    size = F.least(
        F.conv(F.concat(*size_bytes), 16, 10).cast("long") + 8, F.length(content)
    )
    return F.substring(content, -size.cast("int"), size.cast("int"))


def _parse_footer_schemas(footers: pa.Array) -> pa.Array:
    files = (
        pq.ParquetFile(pa.BufferReader(footer), coerce_int96_timestamp_unit="us")
        for footer in footers.to_pylist()
    )
    return pa.array([_to_scan_schema(file.schema_arrow) for file in files], pa.string())


def _infer_scan_schema(spark: SparkSession, path: str) -> str:
    with using_settings(spark, _NANOS_AS_LONG_CONF):
        (df,) = scan_literal_paths(spark, [path], "parquet")
    return _to_scan_schema(to_arrow_schema(df.schema))


def _to_scan_schema(file_schema: pa.Schema) -> str:
    """Return DDL for the bar columns, using types that Spark can read from this file."""
    column_types = {field.name: field.dataType.simpleString() for field in schemas.BAR}
    for field in file_schema:
        if field.name not in column_types:
            continue
        if pa.types.is_floating(field.type):
            column_types[field.name] = "double"
        elif pa.types.is_uint64(field.type) or field.type == pa.decimal128(20, 0):
            column_types[field.name] = "decimal(20,0)"
        elif (
            pa.types.is_integer(field.type) or getattr(field.type, "unit", None) == "ns"
        ):
            column_types[field.name] = "bigint"
    return ", ".join(map(" ".join, column_types.items()))


def _scan_files(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    df = read_exact_paths(
        spark, paths, schema, metadata={REVISION: "row_index", "uri": "file_path"}
    )
    return _normalise_legacy_bars(df, percent_decode(F.col("uri")))


def _normalise_legacy_bars(df: DataFrame, path: Column) -> DataFrame:
    is_nanos = df.schema["timestamp"].dataType == schemas.LONG
    timestamp_expr = "timestamp_micros(timestamp DIV 1000)" if is_nanos else "timestamp"
    ticker_from_path = percent_decode(
        F.regexp_extract(path, "(?s).*/ticker=([^/]*)/", 1)
    )
    return df.select(
        F.coalesce("ticker", ticker_from_path).alias("ticker"),
        F.expr(timestamp_expr).alias("timestamp"),
        *cast_bar_values(),
        REVISION,
        path.alias("path"),
    )
