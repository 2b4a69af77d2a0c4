"""Store a tokenised corpus as a single Huffman-coded stream of token ids with random access.

A token directory contains three Parquet tables. Parquet is only used as a container, which provides
Spark's commit protocol and support for every file system that Spark can access.

- ``segments``: the stream, with about a million ids per row. ``bits`` holds their code words, and
  ``checkpoints`` the bit offset of every block of ``block_tokens`` ids. ``doc_ids`` and ``sizes``
  list the documents. ``offset`` is the segment's token offset within its ``part`` (one file).
- ``parts``: the ``start`` offset of each part in the stream.
- ``code``: the code word ``length`` for each ``id``, which fully defines a canonical Huffman code.
  This table is written last, so its presence marks the directory as complete.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.huffman import HuffmanCode, code_lengths
from barlake.llm.ragged import RaggedArray, slice_by_size
from barlake.llm.staging import scratch
from barlake.llm.texts import apply_text_udf, broadcast_per_worker, sanitize_text
from barlake.llm.token_ids import IdEncoder
from barlake.llm.tokenizing import ID_COLUMNS, build_id_columns, load_tokenizer
from barlake.session import get_shuffle_partitions
from barlake.storage import write_table

_SEGMENT_TOKENS = 1 << 20
_SEGMENT_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, sizes array<long>,"
    " block_tokens int, checkpoints array<long>, bits binary"
)
_PART_SCHEMA = "part int, start long"
_CODE_SCHEMA = "id long, length int"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    file_tokens: int = 32_000_000,
) -> None:
    """Tokenise every text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    The Huffman code is built from token frequencies over the whole corpus. ``path`` must not
    already contain token files. Each file holds at most roughly ``file_tokens`` ids.

    A null or empty text is encoded as just ``end_id``, and long texts are never truncated. Null
    ``doc_id`` values sort first. Rows with a duplicate ``doc_id`` are all written, ordered by a
    checksum of their token ids. Other columns are not stored. Empty input produces a directory
    that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
    dtype = np.min_scalar_type(vocab_size - 1)
    encoder = broadcast_per_worker(spark, IdEncoder, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder.value.ids(texts)
        terminated_ids = np.insert(ids.values.astype(dtype), ids.bounds[1:], end_id)
        return RaggedArray.of_sizes(terminated_ids, ids.sizes + 1).to_binary()

    with scratch(spark, "token-ids") as stage:
        tokens_df = stage(
            docs.select(
                F.col("doc_id").cast("long"),
                apply_text_udf(encode, "binary", sanitize_text()).alias("ids"),
            ).withColumns(
                {"checksum": F.crc32("ids"), "row": F.monotonically_increasing_id()}
            )
        )
        counts = _count_token_ids(tokens_df, dtype, vocab_size)
        lengths = code_lengths(counts, max_code_bits)
        n_files = max(
            math.ceil(counts.sum() / file_tokens), get_shuffle_partitions(spark)
        )
        # The row id is a tiebreaker that lets duplicate rows be split across range partitions.
        sort_keys = ("doc_id", "checksum", "row")
        sorted_df = tokens_df.repartitionByRange(
            n_files, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        code = broadcast_per_worker(spark, HuffmanCode, lengths)
        write_table(
            _encode_segments(sorted_df, dtype, code, block_tokens), f"{path}/segments"
        )

    _write_part_offsets(spark, path)
    used_ids = np.flatnonzero(lengths)
    code_table = pa.table(
        {"id": used_ids, "length": lengths[used_ids].astype(np.int32)}
    )
    write_table(spark.createDataFrame(code_table).coalesce(1), f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory into ``doc_id``, ``start`` (stream offset) and the ``ID_COLUMNS``."""
    segments_df, code = _load_segments_and_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            ids = _decode_segment(code.value, segment, 0, segment["n_tokens"].as_py())
            docs = RaggedArray.of_sizes(ids, segment["sizes"].values.to_numpy())
            starts = docs.bounds[:-1] + segment["start"].as_py()
            columns = {
                "doc_id": segment["doc_ids"].values,
                "start": starts,
                **build_id_columns(docs),
            }
            yield pa.record_batch(columns)

    return segments_df.mapInArrow(decode, f"doc_id long, start long, {ID_COLUMNS}")


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the stream positions ``[start, stop)`` as rows of ``start`` and ``ids``.

    Returns one row per segment that overlaps the range. Only overlapping blocks are decoded.
    """
    segments_df, code = _load_segments_and_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            base, read_start, read_stop = (
                segment[name].as_py() for name in ("start", "first", "last")
            )
            ids = _decode_segment(
                code.value, segment, read_start - base, read_stop - base
            )
            yield pa.record_batch({"start": [read_start], "ids": [ids]})

    read_start = F.greatest("start", F.lit(start))
    read_stop = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    overlapping_df = segments_df.withColumns(
        {"first": read_start, "last": read_stop}
    ).where(read_start < read_stop)
    return overlapping_df.mapInArrow(decode, "start long, ids array<int>")


def _count_token_ids(
    tokens_df: DataFrame, dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id. Each task emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(counts, RaggedArray.from_binary(batch["ids"], dtype).values, 1)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_segments(
    tokens_df: DataFrame, dtype: np.dtype, code: Broadcast, block_tokens: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for row_slice in slice_by_size(
                RaggedArray.from_binary(batch["ids"], dtype).sizes, _SEGMENT_TOKENS
            ):
                ids = RaggedArray.from_binary(batch["ids"][row_slice], dtype)
                bits, checkpoints = code.value.encode(ids.values, block_tokens)
                segment = {
                    "part": batch["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids.values)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(ids)], batch["doc_id"][row_slice]
                    ),
                    "sizes": [ids.sizes],
                    "block_tokens": pa.array([block_tokens], pa.int32()),
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                }
                yield pa.record_batch(segment)
                offset += len(ids.values)

    with_part_df = tokens_df.select(
        F.spark_partition_id().alias("part"), "doc_id", "ids"
    )
    return with_part_df.mapInArrow(encode_partition, _SEGMENT_SCHEMA)


def _write_part_offsets(spark: SparkSession, path: str) -> None:
    """Write each part's start offset, computed from the committed files. Collects one count per file."""
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    part_counts = (
        segments_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("part")
    )
    sizes = part_counts["n"].to_numpy()
    part_offsets = pa.table(
        {"part": part_counts["part"].to_numpy(), "start": np.cumsum(sizes) - sizes}
    )
    write_table(spark.createDataFrame(part_offsets).coalesce(1), f"{path}/parts")


def _load_segments_and_code(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Broadcast]:
    """Return the segments with their ``start`` offset in the stream, and the broadcast Huffman code."""
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    lengths = np.bincount(
        code_table["id"].to_numpy(), code_table["length"].to_numpy()
    ).astype(np.uint8)
    # The parts table has only one row per file, so it is small enough to broadcast.
    parts_df = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    joined_df = segments_df.join(parts_df, "part")
    start = F.col("start") + F.col("offset")
    return joined_df.withColumn("start", start), broadcast_per_worker(
        spark, HuffmanCode, lengths
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _decode_segment(
    code: HuffmanCode, segment: pa.StructScalar, start: int, stop: int
) -> np.ndarray:
    """Decode the token ids at positions ``[start, stop)`` within a segment."""
    block_size = segment["block_tokens"].as_py()
    checkpoints = segment["checkpoints"].values.to_numpy()[
        start // block_size : math.ceil(stop / block_size)
    ]
    return code.decode(segment["bits"].as_py(), checkpoints, block_size)[
        start % block_size :
    ][: stop - start]
