"""Tests for WARC round trips, and for split reads compared with sequential reads.

All pages and file corruption are synthetic.
"""

import gzip
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from barlake.functions.literals import create_local_df
from barlake.llm.queries import warc_round_trip
from barlake.llm.queries_sql import WARC_ROUND_TRIP_SQL
from barlake.llm.warc import read_warc, resolve_revisits, write_warc
from barlake.llm.warc_records import GZIP_MAGIC, ArchiveReader, compress_record
from barlake.schemas import LONG, STRING, record
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    run_sql,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, rows, sample_data_dir

PAGE_SCHEMA = record(page_id=LONG, url=STRING, html=STRING)


def pages(spark, records):
    return create_local_df(spark, records, PAGE_SCHEMA).coalesce(2)


def make_numbered_pages(spark, htmls):
    return pages(
        spark, [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]
    )


def resource(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_by_byte_ranges(content: bytes, range_bytes: int) -> list[tuple]:
    reader = ArchiveReader(pa.BufferReader(content))
    spans = [
        (start, min(start + range_bytes, len(content)))
        for start in range(0, len(content), range_bytes)
    ]
    return [(r.offset, r.end, r.block) for span in spans for r in reader.records(*span)]


def test_job_matches_reference_sql(spark, tmp_path):
    actual_df = warc_round_trip(spark, sample_data_dir("sf0.001"))
    assert_tables_equal(
        actual_df, run_sql(WARC_ROUND_TRIP_SQL, pages=read_sample_table("pages"))
    )

    edge_case_df = make_numbered_pages(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *["<p>hot</p>"] * 300,
            "\r\n\r\nWARC/1.1\r\n",
        ],
    )
    edge_case_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_tables_equal(
        warc_round_trip(spark, str(tmp_path)),
        run_sql(WARC_ROUND_TRIP_SQL, pages=edge_case_df),
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    large_html = "long " * 3_500_000
    path = str(tmp_path / "a [1] %20")
    input_rows = [
        (None, None, "same"),
        (-(2**63), "http://a/ b\r\nPage-ID: 9", "same"),
        (1, "http://é/", None),
        (2, "", ""),
        (3, "u", large_html),
        (4, "u", large_html),
        (5, "u", "twice"),
        (5, "u", "twice"),
        (5, "v", "twice"),
    ]
    write_warc(
        with_conflicting_columns(
            pages(spark, input_rows), "payload", "sha256", "first_id"
        ),
        path,
    )
    resolved_df = resolve_revisits(read_warc(spark, path, range_bytes=20_000))

    assert rows(
        resolved_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, "about:blank", "revisit", -(2**63), b"same"),
        (-(2**63), "http://a/%20b%0D%0APage-ID:%209", "response", None, b"same"),
        (1, "http://é/", "response", None, b""),
        (2, "", "revisit", 1, b""),
        (3, "u", "response", None, large_html.encode()),
        (4, "u", "revisit", 3, large_html.encode()),
        (5, "u", "response", None, b"twice"),
        (5, "u", "response", None, b"twice"),
        (5, "v", "revisit", 5, b"twice"),
    ]


def test_writes_standard_gzip_and_does_not_deduplicate_small_payloads(spark, tmp_path):
    pages_df = make_numbered_pages(spark, ["abc", "abc", "abcd", "abcd"])
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    write_warc(
        pages_df, str(tmp_path / "warc"), min_revisit_bytes=4, captured_at=captured_at
    )
    files = sorted(Path(tmp_path, "warc").glob("*.warc.gz"))
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)

    headers_by_id = {}
    while content:
        raw_header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        end = int(fields["Content-Length"])
        assert (version, content[end : end + 4]) == ("WARC/1.1", b"\r\n\r\n")
        headers_by_id[fields["Page-ID"]], content = fields, content[end + 4 :]
    assert [headers_by_id[n]["WARC-Type"] for n in "0123"] == ["response"] * 3 + [
        "revisit"
    ]
    assert headers_by_id["3"]["WARC-Refers-To"] == headers_by_id["2"]["WARC-Record-ID"]
    assert len({fields["WARC-Record-ID"] for fields in headers_by_id.values()}) == 4
    assert {fields["WARC-Date"] for fields in headers_by_id.values()} == {
        "2024-05-06T00:00:00Z"
    }


def test_round_trips_on_file_system_supported_only_by_spark(spark, remote_root):
    write_warc(make_numbered_pages(spark, ["a", "b", "a"]), f"{remote_root}/warc")
    actual = rows(
        read_warc(spark, f"{remote_root}/warc"), "page_id", "payload", "payload_bytes"
    )
    assert actual == [(0, b"a", 1), (1, b"b", 1), (2, None, 1)]


def test_custom_opener_enables_split_reads_on_storage_unsupported_by_arrow(
    spark, remote_root, tmp_path
):
    def opener(path: str) -> pa.NativeFile:
        return pa.PythonFile(open(path.replace(remote_root, str(tmp_path)), "rb"))

    blocks = [random_text(n, 300).encode() for n in range(100)]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(resource, blocks)))
    records_df = read_warc(spark, remote_root, range_bytes=5_000, opener=opener)
    assert [block for _, block in rows(records_df, "offset", "payload")] == blocks
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 4
    with pytest.raises(ValueError, match="range_bytes must be positive"):
        read_warc(spark, remote_root, range_bytes=0)


def test_falls_back_to_spark_reader_on_permission_error(spark, tmp_path, caplog):
    def opener(_path: str) -> pa.NativeFile:
        raise PermissionError("only the session has the credentials")

    (tmp_path / "one.warc.gz").write_bytes(resource(b"first") + resource(b"second"))
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(spark, str(tmp_path), opener=opener)
    assert rows(records_df, "payload") == [(b"first",), (b"second",)]
    assert "are read whole: PermissionError" in caplog.text


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()


def test_splits_single_file_across_partitions_and_reports_corruption(spark, tmp_path):
    third_party_header = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a/\r\n b\r\n"
    )
    http = b"HTTP/1.0 404 Gone\nContent-Type: text/plain\n\nbody\n\nmore"
    third_party_header += (
        b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n" % len(http)
    )
    members = [resource(random_text(n, 300).encode()) for n in range(200)]
    content = b"".join(
        [
            gzip.compress(third_party_header + http + b"\r\n\r\n"),
            *members,
            members[0][:-9],
        ]
    )
    (tmp_path / "cut-off.warc.gz").write_bytes(content)

    records_df = read_warc(spark, str(tmp_path), range_bytes=15_000, strict=False)
    counts_by_type = dict(rows(records_df.groupBy("record_type").count()))
    assert counts_by_type == {"response": 1, "resource": 200, "damaged": 1}
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 4
    first_record = rows(
        records_df.where("offset = 0"), "url", "http_status", "content_type", "payload"
    )
    assert first_record == [("http://a/ b", 404, "text/plain", b"body\n\nmore")]
    with pytest.raises(PythonException, match="holds no record"):
        read_warc(spark, str(tmp_path)).count()


@pytest.mark.parametrize("size", [1, 2, 3, 77, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(size):
    blocks = [
        b"",
        GZIP_MAGIC * 3,
        gzip.compress(b"no record"),
        resource(b"inner"),
        b"last",
    ]
    content = b"".join(resource(block, level=0) for block in blocks)
    assert [block for *_, block in read_by_byte_ranges(content, size)] == blocks


def test_large_nested_archive_is_not_parsed_as_top_level_records():
    nested_archive = b"".join(
        resource(random.Random(n).randbytes(900)) for n in range(200)
    )
    blocks = [b"before", nested_archive, b"after"]
    content = b"".join(resource(block, level=0) for block in blocks)
    assert content.count(GZIP_MAGIC) > 190
    assert [block for *_, block in read_by_byte_ranges(content, 30_000)] == blocks


@pytest.mark.parametrize("seed", range(4))
def test_corrupt_file_reads_identically_across_split_sizes(seed):
    rng = random.Random(seed)
    content = bytearray().join(resource(rng.randbytes(9_000)) for _ in range(60))
    for offset in rng.sample(range(len(content)), 3):
        content[offset : offset + 20] = rng.randbytes(11)
    unsplit = read_by_byte_ranges(bytes(content), len(content))

    assert [start for start, *_ in unsplit] + [len(content)] == [0] + [
        end for _, end, _ in unsplit
    ]
    assert 1 <= sum(block is None for *_, block in unsplit) <= 3 and len(unsplit) > 40
    assert (
        read_by_byte_ranges(bytes(content), 5_000)
        == read_by_byte_ranges(bytes(content), 100_001)
        == unsplit
    )
