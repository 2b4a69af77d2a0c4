"""Parquet tables, marker files and temporary directories on any file system Spark supports."""

import os
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.literals import create_local_df
from barlake.session import is_local, get_shuffle_partitions, using_settings
from barlake.small_files import write_new_partitions

_PARQUET_OPTIONS = {
    "compression": "snappy",
    # In the default static mode, an overwrite drops every partition of the table.
    "partitionOverwriteMode": "dynamic",
    # Only affects file: paths, where Hadoop would write a .crc checksum file next to every file.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark's default, INT96, has no statistics, so timestamp filters could not skip row groups.
STANDARD_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_GLOB_PATHS = "__globPaths__"
_HOST = re.compile("^[^/:]+:(//[^/]*)?")
_LOOKUP_THREADS = 16
_GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\{}[]*?"})

# The fields of Spark's _metadata column that reads can return, with their types.
_METADATA_TYPES = {
    "row_index": "long",
    "file_size": "long",
    "file_name": "string",
    "file_path": "string",
}

# Temporary directories allocated by this run, which are the only ones it may delete.
_own_folders: set[str] = set()

# Likewise, the names of the files written by this run's tasks, per table on a mounted file system.
_run_temp_paths: defaultdict[str, set[str]] = defaultdict(set)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="barlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/barlake/{purpose}-{uuid.uuid4().hex}"


def new_temp_path(parent: str) -> str:
    """Return a unique path in ``parent``, registered for cleanup by :func:`remove_temp_paths`."""
    temp_path = f"{parent}/{uuid.uuid4().hex}"
    _own_folders.add(temp_path)
    return temp_path


def remove_temp_paths(spark: SparkSession, parent: str) -> None:
    """Delete only the paths in ``parent`` that :func:`new_temp_path` allocated during this run."""
    for temp_path in _own_folders.copy():
        if temp_path.rpartition("/")[0] == parent:
            fs, hadoop_path = get_fs_and_path(spark, temp_path)
            fs.delete(hadoop_path, True)
            _own_folders.discard(temp_path)


@contextmanager
def hidden_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path in ``parent`` that Parquet readers ignore, and delete it on exit."""
    hidden_path = f"{parent}/_{uuid.uuid4().hex}"
    try:
        yield hidden_path
    finally:
        fs, hadoop_path = get_fs_and_path(spark, hidden_path)
        fs.delete(hadoop_path, True)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_table(
    rows: DataFrame,
    path: str,
    *,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    grouped: bool = False,
) -> None:
    """Write Snappy-compressed Parquet, using dynamic partition overwrite for partitioned tables.

    Set ``grouped`` only if each partition's rows are contiguous within one task. On a mounted file
    system, this enables a fast path with far less per-file overhead than Spark's writer. It covers
    new partitions and those written earlier in this run. Spark overwrites files from other runs.
    """
    spark = rows.sparkSession
    local_root = resolve_local_path(spark, path) if grouped else None
    if local_root is None:
        _write_parquet(rows, path, mode, partition_by)
    elif os.path.exists(local_root):
        run_file_names = _run_temp_paths[local_root] if mode == "overwrite" else None
        remaining_df = write_new_partitions(
            rows, local_root, partition_by, run_file_names
        )
        _write_parquet(remaining_df, path, mode, partition_by)
    else:
        # Write a new table to a staging directory and rename it, so that it appears atomically.
        with hidden_folder(
            spark, f"file://{os.path.dirname(local_root)}"
        ) as staging_uri:
            staging_dir = resolve_local_path(spark, staging_uri)
            remaining_df = write_new_partitions(
                rows, staging_dir, partition_by, _run_temp_paths[local_root]
            )
            _write_parquet(remaining_df, staging_uri, "error", partition_by)
            os.rename(staging_dir, local_root)


def _write_parquet(
    rows: DataFrame, path: str, mode: str, partition_by: Sequence[str]
) -> None:
    with using_settings(rows.sparkSession, STANDARD_TIMESTAMPS):
        writer = rows.write.options(**_PARQUET_OPTIONS).option(
            _SUCCESS_FILE, not partition_by
        )
        writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return no rows if it is missing. Other storage errors propagate."""
    return read_exact_paths(spark, _filter_existing_paths(spark, [path]), schema)


def read_partitions(
    spark: SparkSession, path: str, partitions: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partitions without listing the whole table. Missing ones are skipped."""
    partition_paths = [f"{path}/{partition}" for partition in partitions]
    return read_exact_paths(
        spark, _filter_existing_paths(spark, partition_paths), schema, basePath=path
    )


def read_exact_paths(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    source: str = "parquet",
    metadata: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read exactly these files or directories, which must exist. Empty ``paths`` returns no rows.

    ``metadata`` maps extra column names to ``_metadata`` fields such as ``row_index``. File names
    and paths in those columns are percent-encoded.
    """

    def select_with_metadata(rows: DataFrame, expr_template: str) -> DataFrame:
        metadata_columns = [
            F.expr(expr_template.format(field)).cast(_METADATA_TYPES[field]).alias(name)
            for name, field in (metadata or {}).items()
        ]
        return rows.select(*schema.names, *metadata_columns)

    if not paths:
        return select_with_metadata(create_local_df(spark, [], schema), "NULL")
    scans = scan_literal_paths(spark, paths, source, schema, **options)
    return reduce(
        DataFrame.union, (select_with_metadata(scan, "_metadata.{}") for scan in scans)
    )


def scan_literal_paths(
    spark: SparkSession,
    paths: Sequence[str],
    source: str,
    schema: StructType | None = None,
    **options: str,
) -> list[DataFrame]:
    """Load ``paths`` without glob expansion and return the DataFrames, usually just one.

    Hadoop cannot match a glob that contains a colon, even when escaped. Each such path is loaded
    with globbing disabled, and on its own, since Spark would then read any other path twice.
    """
    no_glob_paths = {
        path
        for path in paths
        if escape_glob_path(path) != path and ":" in _HOST.sub("", path)
    }
    read_specs = [([path], {_GLOB_PATHS: "false"}) for path in sorted(no_glob_paths)]
    if escaped_paths := [
        escape_glob_path(path) for path in paths if path not in no_glob_paths
    ]:
        read_specs.append((escaped_paths, {}))
    # By default Spark lists each directory in a separate task, which is mostly start-up overhead.
    with using_settings(spark, {_LISTING_TASKS: str(get_shuffle_partitions(spark))}):
        return [
            spark.read.load(read_paths, source, schema, **options, **extra_options)
            for read_paths, extra_options in read_specs
        ]


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return path.translate(_GLOB_ESCAPES)


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in ``text``, or return it unchanged if the encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def write_and_read_back(
    rows: DataFrame, path: str, *, mode: str = "error", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` and return the table as read back from storage."""
    write_table(rows, path, mode=mode, partition_by=partition_by)
    return read_or_empty(rows.sparkSession, path, rows.schema)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or ``None`` if it is not a ``file:`` path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_filter_existing_paths(spark, [path]))


def missing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    return sorted(set(paths) - set(_filter_existing_paths(spark, paths)))


def _look_up(spark: SparkSession, paths: Sequence[str], ask: Callable) -> list:
    """Call ``ask(fs, hadoop_path)`` concurrently for each path. All must be on one file system.

    This hides object store latency, in the same way that Spark checks the input paths of a read.
    """
    if not paths:
        return []
    fs, first_path = get_fs_and_path(spark, paths[0])
    if len(paths) == 1:
        return [ask(fs, first_path)]
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    with ThreadPoolExecutor(_LOOKUP_THREADS) as pool:
        return list(pool.map(lambda path: ask(fs, path_cls(path)), paths))


def _filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    exists_flags = _look_up(
        spark, paths, lambda fs, hadoop_path: fs.exists(hadoop_path)
    )
    return [
        path
        for path, path_exists in zip(paths, exists_flags, strict=True)
        if path_exists
    ]


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names (non-recursive), or ``[]`` if it is missing."""
    return list_dirs(spark, [folder])[0]


def list_dirs(spark: SparkSession, folders: Sequence[str]) -> list[list[str]]:
    def list_names(fs, hadoop_path) -> list[str]:
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    return _look_up(spark, folders, list_names)


def put_in_place(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each directory's single Parquet file to its target path, replacing any existing file.

    A rename never exposes a partial file. On POSIX and HDFS, the replacement is also atomic.
    """
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    path_cls = hadoop_fs.Path
    rename_enum = getattr(hadoop_fs, "Options$Rename")
    overwrite_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    overwrite_options[0] = rename_enum.OVERWRITE

    def move_file(fs, folder: str) -> None:
        output_paths = [entry.getPath() for entry in fs.listStatus(path_cls(folder))]
        (source,) = [
            path for path in output_paths if path.getName().endswith(".parquet")
        ]
        target = path_cls(targets[folder])
        if fs.isDirectory(target):
            raise IsADirectoryError(targets[folder])
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            hadoop_fs.FileUtil.rename(fs, source, target, overwrite_options)

    if targets:
        fs, _ = get_fs_and_path(spark, next(iter(targets)))
        with ThreadPoolExecutor(_LOOKUP_THREADS) as pool:
            list(pool.map(partial(move_file, fs), targets))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    write_text(spark, path, "")
