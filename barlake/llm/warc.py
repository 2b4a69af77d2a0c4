"""Read and write web pages as gzipped WARC 1.1 files.

The writer deduplicates identical payloads, and the reader splits files of any size across tasks.
"""

import base64
import hashlib
import logging
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from barlake.llm.staging import scratch
from barlake.llm.texts import buffer_batches, rebatch_by_bytes, sanitize_text
from barlake.llm.warc_records import (
    ArchiveReader,
    WarcRecord,
    empty_gzip_member,
    compress_record,
    format_header,
    parse_header_fields,
)
from barlake.operators.joins import join_lookup
from barlake.schemas import INT, LONG, STRING, record
from barlake.storage import get_fs_and_path, escape_glob_path

logger = logging.getLogger(__name__)

# Opens a file for range reads, given its URI as listed by Spark. Called on the executors.
FileOpener = Callable[[str], pa.NativeFile]

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

RECORD_SCHEMA = record(
    file=STRING,
    offset=LONG,
    length=LONG,
    record_type=STRING,
    record_id=STRING,
    date=STRING,
    url=STRING,
    page_id=LONG,
    refers_to_record=STRING,
    refers_to=LONG,
    http_status=INT,
    content_type=STRING,
    payload_bytes=LONG,
    payload_digest=STRING,
    payload=BinaryType(),
)

_WARC_SUFFIX = ".warc.gz"

# The standard WARC profile for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})\b")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20

# URI schemes for which Arrow supports range reads, mapped to Arrow's scheme names.
_ARROW_SCHEMES = {"file": "file", "s3": "s3", "s3a": "s3", "gs": "gs", "hdfs": "hdfs"}
_OPEN_ERRORS = (OSError, pa.ArrowException)


def write_warc(
    pages_df: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the full html encoded as UTF-8, with null treated as empty. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a
    response, and the others as revisits of it. Null ids sort last, and ties are broken by url.
    Duplicate rows each produce an identical record. A null url becomes ``about:blank``, and spaces
    and control characters in a url are percent-encoded. Other columns are not stored. An empty
    input produces a directory that reads back as zero rows.

    The input is scanned twice, first only to compute digests. Each task writes one file.
    """
    spark = pages_df.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.when(F.isnull("url"), "about:blank")
        .otherwise(sanitize_text("url"))
        .alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    hashed_df = payloads_df.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    sort_key = F.struct(F.isnull("page_id"), "page_id", "url")
    duplicates_df = (
        hashed_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .selectExpr("sha256", "first.page_id AS first_id", "first.url AS first_url")
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "payload", _BATCH_BYTES):
            members = [
                _build_gzip_member(date, level, **page) for page in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"line": [_strip_trailing_zero(member) for member in members]}
            )

    with scratch(spark, "repeated-payloads") as stage:
        joined_df = join_lookup(hashed_df, stage(duplicates_df), ["sha256"])
        lines_df = joined_df.mapInArrow(
            lambda batches: buffer_batches(compress_batches(batches)), "line binary"
        )
        lines_df.select(F.col("line").cast("string")).write.text(
            path, "none", lineSep="\0"
        )
    _rename_part_files(spark, path)


def open_with_arrow(path: str) -> pa.NativeFile:
    """Open a file with Arrow. This is the default :data:`FileOpener`.

    Arrow resolves its own credentials and does not use the Spark session's.
    """
    scheme, _, rest = path.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise OSError(f"Arrow has no file system for {scheme}")
    file_system, location = FileSystem.from_uri(
        f"{_ARROW_SCHEMES[scheme]}:{quote(rest, ':/@')}"
    )
    return file_system.open_input_file(location)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    range_bytes: int | None = None,
    strict: bool = True,
    opener: FileOpener = open_with_arrow,
) -> DataFrame:
    """Recursively read a directory's ``.warc.gz`` files into one ``RECORD_SCHEMA`` row per record.

    Files are split into ranges of ``range_bytes`` (Spark's split size by default), and each task
    reads the records that start in its ranges. Tasks open the files with ``opener``, so any
    seekable storage is splittable. A single task tests the opener first. If that fails, e.g. due to
    a missing client or credentials, the reason is logged as a warning and Spark falls back to
    whole-file reads, which limits files to 2 GB.

    The payload of an HTTP message is its body as transferred. ``payload_bytes`` and
    ``payload_digest`` (a base32 SHA-1) are computed from it. A revisit has no payload and reports
    both values for the original payload. ``page_id`` and ``refers_to`` are null in files from other
    writers. Corrupt bytes fail the read if ``strict``, and otherwise produce a ``damaged`` row. An
    empty directory returns no rows.
    """
    options = {"pathGlobFilter": f"*{_WARC_SUFFIX}", "recursiveFileLookup": True}
    files_df = spark.read.load(escape_glob_path(path), "binaryFile", **options)
    if range_bytes is None:
        range_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
    if range_bytes < 1:
        raise ValueError(f"range_bytes must be positive, got {range_bytes}")
    if read_error := _find_range_read_error(files_df, opener):
        logger.warning("the archives in %s are read whole: %s", path, read_error)
        splits_df = files_df.selectExpr(
            "path", "0 AS start", "length AS end", "content"
        )
    else:
        splits_df = _plan_byte_ranges(files_df, range_bytes)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_struct_array())
        return buffer_batches(
            _to_record_batches(
                row for split in splits for row in _rows(split, opener, strict)
            )
        )

    return splits_df.mapInArrow(read_splits, RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the response it references, or null if that is missing.

    ``records_df`` is scanned more than once. Only the referenced payloads are aggregated.
    """
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits_df = records_df.where(is_revisit).drop("payload")
    responses_df = records_df.where(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    referenced_ids_df = revisits_df.select("refers_to_record").distinct()
    originals_df = responses_df.join(
        referenced_ids_df, "refers_to_record"
    ).dropDuplicates(["refers_to_record"])
    resolved_df = join_lookup(revisits_df, originals_df, ["refers_to_record"])
    return records_df.where(~is_revisit).unionByName(resolved_df)


def _build_gzip_member(
    date: str,
    level: int,
    page_id: int | None,
    url: str,
    payload: bytes,
    sha256: bytes,
    first_id: int | None,
    first_url: str | None,
) -> bytes:
    """Build a page's WARC record as a gzip member.

    Record ids are derived from the page, so a revisit can reference its original without a lookup.
    """

    def make_record_id(target_page_id: int | None, target_url: str) -> str:
        digest = hashlib.sha1(
            sha256 + f"{date} {target_page_id} {target_url}".encode()
        ).digest()
        return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"

    is_revisit = first_url is not None and (first_id, first_url) != (page_id, url)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(first_id, first_url),
            "WARC-Refers-To-Target-URI": _escape_uri(first_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": first_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    return compress_record(fields, block, level)


def _escape_uri(url: str) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero, which Spark's text writer restores as a line separator.

    Using the text writer provides Spark's commit protocol and all its file systems. A member ends
    with the most significant byte of its uncompressed size, which is zero below 16 MB. For larger
    members, an empty member is appended first.
    """
    return (member + empty_gzip_member() if member[-1] else member)[:-1]


def _rename_part_files(spark: SparkSession, path: str) -> None:
    file_system, output_dir = get_fs_and_path(spark, path)
    entries = file_system.listStatusIterator(output_dir)
    while entries.hasNext():
        part_path = entries.next().getPath()
        if (name := part_path.getName()).endswith(".txt"):
            warc_path = output_dir.suffix(f"/{name.removesuffix('.txt')}{_WARC_SUFFIX}")
            if not file_system.rename(part_path, warc_path):
                raise OSError(f"could not rename {name} in {path}")


def _plan_byte_ranges(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split files into ``path``, ``start`` and ``end`` ranges, distributed evenly across tasks."""
    sizes_df = files_df.select("path", "length").where("length > 0")
    n_ranges = math.ceil((sizes_df.agg(F.sum("length")).first()[0] or 0) / range_bytes)
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    end = F.least(F.col("start") + range_bytes, "length")
    ranges_df = sizes_df.withColumn("start", F.explode(starts)).select(
        "path", "start", end.alias("end")
    )
    return ranges_df.repartition(
        max(n_ranges, files_df.sparkSession.sparkContext.defaultParallelism)
    )


def _find_range_read_error(files_df: DataFrame, opener: FileOpener) -> str | None:
    """Try a range read on one file and return the error, if any.

    The check runs in a task, because access from the driver does not imply access from executors.
    """

    def probe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                with opener(path) as file:
                    file.read_at(1, 0)
            except _OPEN_ERRORS as error:
                yield pa.record_batch({"obstacle": [repr(error)]})

    sample_file_df = files_df.where("length > 0").select("path").limit(1)
    failure = sample_file_df.mapInArrow(probe_files, "obstacle string").first()
    return failure and failure.obstacle


def _rows(split: pa.StructScalar, opener: FileOpener, strict: bool) -> Iterator[dict]:
    path, start, end = (split[name].as_py() for name in ("path", "start", "end"))
    content = split.get("content")
    with (
        opener(path) if content is None else pa.BufferReader(content.as_buffer())
    ) as file:
        for warc_record in ArchiveReader(file).records(start, end):
            location = {
                "file": path,
                "offset": warc_record.offset,
                "length": warc_record.end - warc_record.offset,
            }
            if warc_record.block is not None:
                yield location | _record_to_row(warc_record)
            elif strict:
                raise ValueError(
                    f"{path} holds no record from byte {warc_record.offset} to {warc_record.end}"
                )
            else:
                yield location | {"record_type": DAMAGED}


def _record_to_row(warc_record: WarcRecord) -> dict:
    fields = warc_record.fields
    payload = warc_record.block
    payload_headers = warc_record.fields
    status_match = None
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload = [
            *_HEADER_END_PATTERN.split(warc_record.block, maxsplit=1),
            b"",
        ][:2]
        payload_headers = parse_header_fields(http_header)
        status_match = _HTTP_STATUS_PATTERN.match(http_header)
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "http_status": status_match and int(status_match[1]),
        "content_type": payload_headers.get("content-type"),
    }
    if row["record_type"] != REVISIT:
        size, digest = len(payload), _digest(payload)
        return row | {
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
        }
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    size = status_match and _parse_long(payload_headers.get("content-length"))
    return row | {
        "payload_bytes": size,
        "payload_digest": digest if algorithm == "SHA1" else None,
    }


def _parse_long(text: str | None) -> int | None:
    is_number = text is not None and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(RECORD_SCHEMA)
    buffered_rows = []
    n_bytes = 0
    for row in rows:
        buffered_rows.append(row)
        n_bytes += row["length"] + len(row.get("payload", b""))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
