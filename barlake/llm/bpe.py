"""BPE encoding and decoding implemented as joins.

A corpus has far fewer distinct words than total words. Spark splits the texts, the tokenizer
encodes each distinct word once, and the token ids are joined back to the word's positions.

To keep that join small, documents are grouped into dictionary-encoded blocks. A block stores its
distinct words and, for each position, a *slot* that indexes into them, so the join has one row per
word and block. Blocks are staged in a bucketed table and never shuffled again. The most frequent
words (the hot keys) are looked up in a bounded broadcast, and the rest go through a shuffle join.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from tokenizers import Tokenizer, decoders, pre_tokenizers

from barlake.llm.ragged import RaggedArray, to_contiguous, slice_by_size
from barlake.llm.staging import stage_bucketed_table
from barlake.llm.texts import apply_text_udf, spool_batches, sanitize_text
from barlake.llm.tokenizing import (
    ID_COLUMNS,
    WORD_PATTERN,
    encode_words,
    build_id_columns,
    load_tokenizer,
)
from barlake.session import get_shuffle_partitions

_BLOCK_WORDS = 3_000_000
_OUTPUT_WORDS = 100_000
_MAX_BROADCAST_WORD_LENGTH = 32


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Tokenize each text and return the ``keep`` columns plus the token ids in ``ID_COLUMNS``.

    The ids match the tokenizer's own output without special tokens, truncation or padding.
    ``broadcast_words`` caps the broadcast part of the word table and does not affect the result.

    A null or empty text has no ids. Returns one row per input row, regardless of text length and of
    null or duplicate ids. Columns not in ``keep`` are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_partitions = min(get_shuffle_partitions(spark), max_buckets)
    n_buckets = min(max(n_partitions, len(docs.inputFiles())), max_buckets)
    blocks = stage_bucketed_table(
        _build_document_blocks(docs, keep), "word-blocks", "block", n_buckets
    )
    # Match the shuffle partition count, or every task would write a file to every bucket.
    words = stage_bucketed_table(
        _build_word_table(blocks, tokenizer, dtype), "words", "word", n_partitions
    )

    is_frequent = _frequent_word_filter(words, broadcast_words)
    frequent_words = words.where(is_frequent).select("word", "ids")
    frequent_lookup = spark.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )
    rare_ids_by_block = (
        blocks.select("block", F.posexplode("words").alias("slot", "word"))
        .join(F.broadcast(frequent_words), "word", "left_anti")
        .join(words.where(~is_frequent), "word")
        .repartition(n_buckets, "block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("slot", "ids")).alias("rare"))
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            ids_by_slot = _lookup_ids_by_slot(block, frequent_lookup.value)
            for rows, slots in _decompress_slots(
                block["slots"].as_buffer(), block["sizes"].values
            ):
                ids = RaggedArray.from_binary(
                    ids_by_slot.take(slots.values), dtype
                ).merged(slots.bounds)
                yield pa.record_batch(
                    {"kept": block["kept"].values[rows], **build_id_columns(ids)}
                )

    id_fields = StructType.fromDDL(ID_COLUMNS)
    schema = StructType().add("kept", blocks.schema["kept"].dataType.elementType)
    joined = blocks.drop("counts").join(
        rare_ids_by_block.hint("merge"), "block", "left"
    )
    encoded = joined.mapInArrow(
        _with_memory_release(encode_blocks), StructType([*schema, *id_fields])
    )
    passthrough_cols = [
        F.col("kept")[name].alias(name) for name in keep if name not in id_fields.names
    ]
    return encoded.select(*passthrough_cols, *id_fields.names)


def with_decoded_text(
    tokens: DataFrame, tokenizer_path: str, *, keep_ids: bool = True
) -> DataFrame:
    """Add ``decoded``, the text of the ``ids`` array decoded with a byte-level tokenizer.

    Each row is followed by its exploded distinct ids, which are broadcast joined to the piece
    table, whose size is bounded by the vocabulary. The rows therefore stay in the same task, where
    the pieces are reassembled in token order without a shuffle.

    Special tokens are included. Null ids, unknown ids and null arrays decode to an empty string.
    Invalid UTF-8 becomes U+FFFD. Returns one row per input row, regardless of the number of ids.

    If ``keep_ids`` is false, ``ids`` is omitted from the result. Unlike a later ``drop``, this
    saves tasks from buffering the ids until their input is exhausted.
    """
    spark, tokens = tokens.sparkSession, tokens.drop("decoded")
    pieces = _build_piece_table(spark, load_tokenizer(tokenizer_path))

    def mask_on_exploded_rows(field: StructField) -> Column:
        # Spark takes quadratic time to send consecutive null arrays to Python.
        placeholder = F.array() if isinstance(field.dataType, ArrayType) else None
        return (
            F.when(F.col("is_row"), F.col(field.name))
            .otherwise(placeholder)
            .alias(field.name)
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that encodes and decodes runs two Python workers, so each must use little memory.
        decoded_batches = _decode_batches(col_names, ids_col, batches)
        return spool_batches(
            batch.select([*output_names, "decoded"]) for batch in decoded_batches
        )

    col_names = [f"column_{i}" for i in range(len(tokens.columns))]
    renamed = tokens.toDF(*col_names)
    ids_col = col_names[tokens.columns.index("ids")]
    output_names = {
        name: original
        for name, original in zip(col_names, tokens.columns)
        if keep_ids or name != ids_col
    }
    distinct_ids = F.when(~F.col("is_row"), F.array_distinct(ids_col)).alias(
        "distinct_ids"
    )
    with_pieces = (
        renamed.withColumn("is_row", F.explode(F.lit([True, False])))
        .select(*map(mask_on_exploded_rows, renamed.schema), "is_row", distinct_ids)
        .select(*col_names, "is_row", F.explode_outer("distinct_ids").alias("id"))
        .join(F.broadcast(pieces), "id", "left")
    )
    schema = StructType([with_pieces.schema[name] for name in output_names]).add(
        "decoded", StringType()
    )
    return with_pieces.mapInArrow(_with_memory_release(decode), schema).toDF(
        *output_names.values(), "decoded"
    )


def _build_document_blocks(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Group documents into blocks with their distinct ``words`` and per-position ``slots``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["words"].value_lengths().to_numpy()
            for rows in slice_by_size(sizes, _BLOCK_WORDS):
                encoded = batch["words"][rows].flatten().dictionary_encode()
                counts = np.bincount(encoded.indices)
                order = np.argsort(-counts, kind="stable")
                list_columns = {
                    "words": encoded.dictionary.take(order),
                    "counts": counts[order],
                    "sizes": sizes[rows],
                    "kept": batch["kept"][rows],
                }
                block = {
                    "slots": [
                        _compress_slots(
                            np.argsort(order).astype("<u4")[encoded.indices]
                        )
                    ]
                }
                for name, values in list_columns.items():
                    block[name] = pa.ListArray.from_arrays([0, len(values)], values)
                yield pa.record_batch(block)
                _release_unused_memory()

    words = F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN), 0)
    pretokenized = docs.select(F.struct(*keep).alias("kept"), words.alias("words"))
    schema = StructType.fromDDL(
        "slots binary, words array<string>, counts array<long>, sizes array<int>"
    ).add("kept", ArrayType(pretokenized.schema["kept"].dataType))
    blocks = pretokenized.mapInArrow(_with_memory_release(build_blocks), schema)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _with_memory_release(func: Callable) -> Callable:
    """Wrap ``func`` to release memory, as a reused worker would otherwise retain its peak usage."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        yield from func(batches)
        _release_unused_memory()

    return wrapper


def _release_unused_memory() -> None:
    """Return freed memory to the OS from Arrow's pool and the C heap (NumPy and the tokenizer)."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _lookup_ids_by_slot(block: pa.StructScalar, frequent_words: pa.Table) -> pa.Array:
    """Look up a block's words in ``frequent_words`` and fill misses from its ``rare`` field."""
    ids = to_contiguous(
        frequent_words["ids"].take(
            pc.index_in(block["words"].values, frequent_words["word"])
        )
    )
    if block["rare"].is_valid:
        rare_ids = block["rare"].values.sort(by="slot").field("ids")
        ids = pc.replace_with_mask(ids, ids.is_null(), rare_ids)
    _release_unused_memory()
    return ids


def _compress_slots(slots: np.ndarray) -> bytes:
    """Compress slots by byte plane, which works well because frequent words have low slots."""
    return zstandard.compress(slots.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_slots(
    compressed: pa.Buffer, sizes: pa.Array
) -> Iterator[tuple[slice, RaggedArray]]:
    """Yield slices of a block's documents with their slots, reassembled one slice at a time."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    n_words, end = sizes.to_numpy(), 0
    for rows in slice_by_size(n_words, _OUTPUT_WORDS):
        start, end = end, end + int(n_words[rows].sum())
        yield rows, RaggedArray.of_sizes(
            planes[:, start:end].T.ravel().view("<u4"), n_words[rows]
        )


def _build_word_table(
    blocks: DataFrame, tokenizer: Tokenizer, dtype: np.dtype
) -> DataFrame:
    """Return each distinct ``word`` with its packed ``ids`` and log-scale frequency ``level``."""
    broadcast_tokenizer = blocks.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(words: pa.Array) -> pa.Array:
        tokens = encode_words(broadcast_tokenizer.value, words)
        return RaggedArray(tokens.values["id"].astype(dtype), tokens.bounds).to_binary()

    block_counts = blocks.select(
        F.inline(F.arrays_zip("words", "counts")).alias("word", "n")
    )
    word_levels = block_counts.groupBy("word").agg(
        F.floor(8 * F.log2(F.sum("n"))).alias("level")
    )
    return word_levels.withColumn(
        "ids", apply_text_udf(encode, "binary", F.col("word"))
    )


def _frequent_word_filter(words: DataFrame, limit: int) -> Column:
    """Return a filter that selects at most ``limit`` of the most frequent short words."""
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    level_counts = words.where(is_short).groupBy("level").count().collect()
    for level, n_words in sorted(level_counts, reverse=True):
        limit -= n_words
        if limit < 0:
            return is_short & (F.col("level") > level)
    return is_short


def _build_piece_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Build a lookup table from each token ``id`` to its raw bytes."""
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError("only a byte-level tokenizer's text is the sum of its pieces")
    # Printable bytes map to themselves, and the rest map in order to U+0100 and above.
    alphabet = {ord(character) for character in pre_tokenizers.ByteLevel.alphabet()}
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - alphabet), start=256))

    def piece_to_bytes(piece: str) -> bytes:
        is_byte_level = alphabet.issuperset(map(ord, piece))
        return (
            piece.translate(codepoint_to_byte).encode("latin-1")
            if is_byte_level
            else piece.encode()
        )

    vocabulary = tokenizer.get_vocab()
    ids = pa.array(vocabulary.values(), pa.int32())
    return spark.createDataFrame(
        pa.table({"id": ids, "piece": list(map(piece_to_bytes, vocabulary))})
    )


def _decode_batches(
    col_names: list[str], ids_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each row's ``ids_col`` using the piece rows after it, which may span batches."""

    def decode_batch(joined: pa.RecordBatch) -> pa.RecordBatch:
        rows = joined.select(col_names).filter(joined["is_row"])
        pieces = joined["piece"].take(
            pc.index_in(rows[ids_col].flatten(), joined["id"])
        )
        bounds = np.cumsum([0, *rows[ids_col].value_lengths().fill_null(0).to_pylist()])
        texts = RaggedArray.from_binary(pieces).merged(bounds)
        decoded = [text.tobytes().decode(errors="replace") for text in texts]
        return rows.append_column("decoded", pa.array(decoded, pa.string()))

    pending = []
    for batch in batches:
        if len(starts := np.flatnonzero(batch["is_row"])):
            yield decode_batch(pa.concat_batches([*pending, batch[: starts[-1]]]))
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield decode_batch(pa.concat_batches(pending))
