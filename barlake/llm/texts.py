"""Helpers for running Python functions over whole texts in Spark tasks with bounded memory."""

import itertools
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.ragged import slice_by_size

# Intermediate arrays use tens of bytes per byte of text.
_SLICE_BYTES = 2 << 20

# Smaller than the send buffer of a local socket.
_SOCKET_BUFFER_BYTES = 3 << 19
_SPOOL_MEMORY_BYTES = 32 << 20


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def slice_text_batch(texts: pa.Array) -> list[slice]:
    """Split a batch into slices of a few megabytes, without splitting individual texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``limit`` bytes of ``column``, which must not have nulls.

    Only a batch's last row can push it over the limit. Each value counts as one extra byte, so
    empty values also count toward the limit.
    """
    buffered, n_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        end_offsets = np.cumsum(sizes)
        first_row = 0
        start_offset = -n_bytes
        while (
            last_row := int(np.searchsorted(end_offsets, start_offset + limit))
        ) < len(end_offsets):
            yield pa.concat_batches([*buffered, batch[first_row : last_row + 1]])
            buffered = []
            first_row = last_row + 1
            start_offset = end_offsets[last_row]
        buffered.append(batch[first_row:])
        n_bytes = sizes.sum() - start_offset
    if n_bytes:
        yield pa.concat_batches(buffered)


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, texts: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``texts``, which must not be null, and ``extra_cols``."""

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[rows] for array in arrays))
            for rows in slice_text_batch(arrays[0])
        ]
        return pa.concat_arrays(results)

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(texts, *extra_cols)


def buffer_batches(
    batches: Iterable[pa.RecordBatch], limit: int = 64 << 20
) -> Iterator[pa.RecordBatch]:
    """Buffer batches, flushing when they total ``limit`` bytes or the input is exhausted.

    Spark reads a worker's output only when it cannot send more input. A fast worker with large
    output for every batch would keep the socket full in both directions, which can stall it.
    """
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= limit:
            yield from buffered
            buffered, n_bytes = [], 0
    yield from buffered


def spool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like :func:`buffer_batches`, for workers with limited memory or large output.

    Batches are yielded immediately only while they fit in the socket buffer. The rest are
    compressed and buffered until the input is exhausted, spilling to a temporary file if still
    large. This way the worker never blocks on a write while Spark is sending input.
    """
    batches, n_bytes = iter(batches), 0
    for batch in batches:
        n_bytes += batch.nbytes
        if n_bytes > _SOCKET_BUFFER_BYTES:
            break
        yield batch
    else:
        return
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with tempfile.SpooledTemporaryFile(_SPOOL_MEMORY_BYTES) as spool_file:
        with pa.ipc.new_stream(spool_file, batch.schema, options=options) as writer:
            for batch in itertools.chain([batch], batches):
                writer.write_batch(batch)
        spool_file.seek(0)
        yield from pa.ipc.open_stream(
            spool_file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Replace each span with ``replacement``, merging overlapping spans."""
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])


@dataclass(frozen=True)
class _CallOnUnpickle:
    function: Callable
    arguments: tuple

    def __reduce__(self):
        return self.function, self.arguments


def broadcast_per_worker(spark: SparkSession, factory: Callable, *args) -> Broadcast:
    """Create a broadcast whose value is ``factory(*args)``, built once per Python worker.

    The value is reused across tasks, so it can hold a cache. The inner pickle serializes
    ``factory`` by value.
    """
    payload = cloudpickle.dumps(_CallOnUnpickle(factory, args))
    return spark.sparkContext.broadcast(_CallOnUnpickle(pickle.loads, (payload,)))
