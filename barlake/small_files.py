"""List, read and write large numbers of small Parquet files on a mounted file system.

Spark's file source keeps every path on the driver and adds many milliseconds of overhead per file,
regardless of row count. This module instead distributes the paths as DataFrame rows, and each task
opens its files with Arrow. The files are standard Parquet in Hive-style partition directories.
"""

import contextlib
import itertools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from barlake.schemas import LONG, STRING, record
from barlake.session import get_shuffle_partitions

# Prefer Spark's native scan for up to this many paths, and for files large enough to split.
FEW_PATHS = 32
LARGE_FILE_BYTES = 4 << 20

_BATCH_ROWS = 100_000
_BATCH_PIECES = 1_000

# Characters that are percent-encoded in Hive-style partition directory names.
_ESCAPES = {code: f"%{code:02X}" for code in [*range(1, 32), *b"\"#%'*/:=?[\\]^{\x7f"]}


def build_partition_path(column_names: Sequence[str], values: Sequence) -> str:
    """Return the directory Spark's writer uses for ``values`` of the leading partition columns."""
    return "/".join(
        f"{name}={str(x).translate(_ESCAPES)}" for name, x in zip(column_names, values)
    )


def list_files(
    folders: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Recursively list the ``path`` and ``n_bytes`` of data files in each ``folder`` of ``root``.

    If ``partition_by`` is set, each file must be partitioned by exactly those columns, and their
    values are returned as strings. Missing directories produce no rows.
    """
    schema = record(path=STRING, n_bytes=LONG, **dict.fromkeys(partition_by, STRING))
    arrow_schema = to_arrow_schema(schema)

    def build_file_row(path: str, n_bytes: int) -> dict:
        levels = [
            level.partition("=") for level in path[len(root) + 1 :].split("/")[:-1]
        ]
        if partition_by and [name for name, _, _ in levels] != list(partition_by):
            raise ValueError(f"{path} is not partitioned by {', '.join(partition_by)}")
        values = {name: unquote(value, "latin-1") for name, _, value in levels}
        return values | {"path": path, "n_bytes": n_bytes}

    def walk_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dir_names = (name for batch in batches for name in batch["folder"].to_pylist())
        files = (
            build_file_row(*file)
            for name in dir_names
            for file in _iter_data_files(f"{root}/{name}")
        )
        while chunk := list(itertools.islice(files, _BATCH_PIECES)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return distribute_names(folders, "folder").mapInArrow(walk_dirs, schema)


def distribute_names(paths_df: DataFrame, column: str) -> DataFrame:
    """Repartition paths across all tasks. Based on their size alone, Spark would use just one."""
    return paths_df.repartition(get_shuffle_partitions(paths_df.sparkSession), column)


def read_files(
    files: DataFrame, schema: StructType, skip_unreadable: bool = False
) -> DataFrame:
    """Read each ``path`` in ``files`` using ``schema``, adding the ``row_index`` within the file.

    Columns present in the ``files`` DataFrame take their values from it. Other columns are null
    if missing from a file.
    """
    metadata_fields = [field for field in schema if field.name in files.columns]
    file_schema = to_arrow_schema(
        StructType([field for field in schema if field not in metadata_fields])
    )
    output_schema = record(schema, row_index=LONG)
    arrow_schema = to_arrow_schema(output_schema)

    def iter_file_batches(
        paths: list[str],
    ) -> Iterator[tuple[pa.RecordBatch, int, int]]:
        ignored_errors = (OSError, pa.ArrowInvalid) if skip_unreadable else ()
        for file_index, path in enumerate(paths):
            with contextlib.suppress(*ignored_errors), opened(path) as file:
                start_row = 0
                for file_batch in file.iter_batches(
                    columns=file_schema.names, use_threads=False
                ):
                    yield file_batch, file_index, start_row
                    start_row += len(file_batch)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_by_row_count(
                iter_file_batches(batch["_path"].to_pylist()), lambda item: len(item[0])
            ):
                file_batches, file_indices, start_rows = zip(*chunk)
                sizes = np.array([len(file_batch) for file_batch in file_batches])
                table, row_file_indices = _conform_to_schema(
                    file_batches, file_schema
                ), np.repeat(file_indices, sizes)
                offsets = np.repeat(np.cumsum(sizes) - sizes - start_rows, sizes)
                columns = dict(zip(table.column_names, table.columns))
                columns |= {
                    field.name: batch[field.name].take(row_file_indices)
                    for field in metadata_fields
                }
                columns["row_index"] = np.arange(len(row_file_indices)) - offsets
                yield from pa.table(columns, schema=arrow_schema).to_batches(
                    _BATCH_ROWS // 10
                )

    metadata_columns = [
        F.col(field.name).cast(field.dataType) for field in metadata_fields
    ]
    return files.select(F.col("path").alias("_path"), *metadata_columns).mapInArrow(
        read_batches, output_schema
    )


@contextlib.contextmanager
def opened(path: str) -> Iterator[pq.ParquetFile]:
    """Open a Parquet file, re-raising ``ArrowInvalid`` as an ``OSError`` that includes the path."""
    try:
        with pa.OSFile(path) as source:
            yield pq.ParquetFile(
                source, pre_buffer=False, coerce_int96_timestamp_unit="us"
            )
    except pa.ArrowInvalid as error:
        raise OSError(f"cannot read {path}: {error}") from error


def write_new_partitions(
    rows: DataFrame,
    root: str,
    partition_by: Sequence[str],
    run_file_names: set[str] | None = None,
) -> DataFrame:
    """Write one file per partition missing from ``root``, and return the remaining rows in order.

    Each partition's rows must be contiguous within one task. Files are written lazily, when the
    result is evaluated, and a retried task overwrites its own output.

    ``run_file_names`` accumulates the file names written to ``root`` by calls in the current run.
    A partition containing only those files is also overwritten. No other files are modified.
    """
    file_name = f"part-{uuid.uuid4()}.snappy.parquet"
    previous_names = frozenset(run_file_names or ())
    if run_file_names is not None:
        run_file_names.add(file_name)

    def write_or_pass_through(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, key_batches in _group_batches_by_key(batches, partition_by):
            folder = f"{root}/{build_partition_path(partition_by, key)}"
            existing_names = os.listdir(folder) if os.path.isdir(folder) else []
            superseded = [name for name in existing_names if file_name not in name]
            if (
                None not in key
                and "" not in key
                and previous_names.issuperset(superseded)
            ):
                _write_file_atomically(
                    f"{folder}/{file_name}", key_batches, columns, options, superseded
                )
            else:
                yield from key_batches

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copy each slice, since buffering it would keep its entire parent batch in memory.
        copies = (
            batch.take(np.arange(len(batch)))
            for batch in write_or_pass_through(batches)
        )
        for chunk in _chunk_by_row_count(copies, len):
            yield from pa.Table.from_batches(chunk).combine_chunks().to_batches()

    columns = [column for column in rows.columns if column not in partition_by]
    options = _writer_options(rows.schema, columns)
    remaining_df = rows.mapInArrow(write_batches, rows.schema).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    return remaining_df.sortWithinPartitions(*partition_by, "_place").drop("_place")


def write_files(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    path_fn: Callable[..., str],
) -> None:
    """Write the ``columns`` of each key's rows to ``path_fn(*key)``, overwriting any existing file.

    Each key's rows must be contiguous within one task.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, key_batches in _group_batches_by_key(batches, key):
            _write_file_atomically(path_fn(*values), key_batches, columns, options)
        yield from ()

    options = _writer_options(rows.schema, columns)
    rows.mapInArrow(write_batches, rows.schema).write.format("noop").mode(
        "append"
    ).save()


def _iter_data_files(folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size of each file that Spark's file listing would include."""
    try:
        entries = list(os.scandir(folder))
    except FileNotFoundError:
        return
    for entry in entries:
        if entry.name.startswith((".", "_")) or entry.name.endswith("._COPYING_"):
            continue
        if entry.is_dir():
            yield from _iter_data_files(entry.path)
        elif n_bytes := entry.stat().st_size:
            yield entry.path, n_bytes


def _chunk_by_row_count(
    items: Iterable, count_rows: Callable[..., int]
) -> Iterator[list]:
    chunk, n_rows = [], 0
    for item in items:
        chunk.append(item)
        n_rows += count_rows(item)
        if n_rows >= _BATCH_ROWS or len(chunk) >= _BATCH_PIECES:
            yield chunk
            chunk, n_rows = [], 0
    if chunk:
        yield chunk


def _conform_to_schema(
    batches: Sequence[pa.RecordBatch], schema: pa.Schema
) -> pa.Table:
    def conform_column(rows: pa.Table, field: pa.Field) -> pa.ChunkedArray | pa.Array:
        if field.name not in rows.column_names:
            return pa.nulls(len(rows), field.type)
        # Match Spark by allowing a lossy cast from long to the nearest double.
        return rows[field.name].cast(
            field.type, safe=not pa.types.is_floating(field.type)
        )

    tables = []
    for _, same_schema_batches in itertools.groupby(
        batches, lambda batch: batch.schema
    ):
        rows = pa.Table.from_batches(list(same_schema_batches))
        tables.append(
            pa.table([conform_column(rows, field) for field in schema], schema=schema)
        )
    return pa.concat_tables(tables).combine_chunks()


def _group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by key, streaming batch slices so no group has to fit in memory."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends.to_numpy() for name in key
            ]
            ends = np.unique(np.concatenate(run_ends)).tolist()
            starts = [0, *ends[:-1]]
            keys = zip(*(batch[name].take(starts).to_pylist() for name in key))
            for values, start, end in zip(keys, starts, ends):
                yield values, batch[start:end]

    for values, group in itertools.groupby(iter_slices(), itemgetter(0)):
        yield values, map(itemgetter(1), group)


def _writer_options(schema: StructType, columns: Sequence[str]) -> dict:
    # Skip float statistics: Arrow excludes NaN from the max, but Spark's filters rank it highest.
    stats_columns = [
        x for x in columns if not isinstance(schema[x].dataType, DoubleType | FloatType)
    ]
    return {
        "compression": "snappy",
        "store_schema": False,
        "use_dictionary": False,
        "write_statistics": stats_columns,
    }


def _write_file_atomically(
    path: str,
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    options: dict,
    superseded: Sequence[str] = (),
) -> None:
    """Write a hidden temporary file and rename it to ``path``, so a partial file is never visible.

    The ``superseded`` files in the same directory are deleted after the write completes but before
    the rename, so they are never visible alongside the new file.
    """
    folder, name = os.path.split(path)
    os.makedirs(folder, exist_ok=True)
    row_groups = (
        pa.Table.from_batches(chunk).select(columns)
        for chunk in _chunk_by_row_count(batches, len)
    )
    first_group = next(row_groups)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    sink = pa.OSFile(temp_path, "wb")
    try:
        with pa.BufferedOutputStream(sink, 1 << 16) as stream:
            with pq.ParquetWriter(stream, first_group.schema, **options) as writer:
                for row_group in itertools.chain([first_group], row_groups):
                    writer.write_table(row_group)
        for old_name in superseded:
            # Another attempt of this task may have already deleted the file.
            with contextlib.suppress(FileNotFoundError):
                os.remove(f"{folder}/{old_name}")
        os.replace(temp_path, path)
    except BaseException:
        os.remove(temp_path)
        raise
