"""Encode and parse gzipped WARC records, and locate the records that start in a byte range.

Each record is a separate gzip member, so reading can begin at any member. A task scans for the
gzip magic bytes and accepts a candidate if it decompresses to a WARC header and a complete block.

That check alone would also match records of an archive nested inside another record, since deflate
stores incompressible bytes verbatim. However, a stored block holds at most 65,535 bytes. A record
is therefore a confirmed *boundary* if contiguous records follow it for longer than that, or to the
end of the file. Splits are aligned to boundaries. In a valid file, every record is a boundary.
"""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_STORED_BLOCK_BYTES = 65_535
_BUFFER_BYTES, _STEP_BYTES = 4 << 20, 4 << 10
_HEADER_FIELD_PATTERN = re.compile(
    r"\n([^:\s]+):[ \t]*([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)"
)


@dataclass(frozen=True)
class WarcRecord:
    """A record spanning bytes ``offset`` up to ``end``. ``block`` is None for a corrupt range."""

    offset: int
    end: int
    fields: Mapping[str, str]
    block: bytes | None


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase name, joining folded lines."""
    return {
        name.lower(): " ".join(value.split()) if "\n" in value else value.rstrip(" \t")
        for name, value in _HEADER_FIELD_PATTERN.findall(
            header.decode(errors="replace")
        )
    }


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    header = format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(b"".join([header, block, BLANK_LINE]), level, _GZIP_WBITS)


def empty_gzip_member() -> bytes:
    return zlib.compress(b"", wbits=_GZIP_WBITS)


class ArchiveReader:
    """A WARC file reader that reads in large chunks and buffers the most recent one."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._origin, self._buffer = 0, b""

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records and corrupt sections of a byte range.

        Across ranges that partition the file, each is yielded exactly once.
        """
        offset = self._next_boundary(start, end) if start else 0
        stop = self._next_boundary(end, self._size) if offset < end else offset
        while offset < stop:
            record = self._record_at(offset)
            if record is None:
                record = WarcRecord(
                    offset, self._next_boundary(offset + 1, self._size), {}, None
                )
            if record.fields or record.block is None:
                yield record
            offset = record.end

    def _next_boundary(self, start: int, end: int) -> int:
        """Return the first boundary in ``[start, end)``, or ``end`` if there is none."""
        for chunk_start in range(start, min(end, self._size), _STEP_BYTES):
            chunk = self._read(chunk_start, _STEP_BYTES + len(GZIP_MAGIC) - 1)
            for match in re.finditer(GZIP_MAGIC, chunk):
                candidate = chunk_start + match.start()
                if candidate < end and self._is_boundary(candidate):
                    return candidate
        return end

    def _is_boundary(self, candidate: int) -> bool:
        offset = candidate
        while offset < min(candidate + _STORED_BLOCK_BYTES + 1, self._size):
            if (record := self._record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at ``offset``, or return None if no complete record starts there.

        An empty gzip member is returned as a record with no fields.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, _STEP_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            end += len(chunk) - len(decompressor.unused_data)
        if not content:
            return WarcRecord(offset, end, {}, b"")
        header, _, body = bytes(content).partition(BLANK_LINE)
        fields = parse_header_fields(header)
        length = fields.get("content-length", "")
        if (
            not length.isdecimal()
            or len(body) < int(length)
            or body[int(length) :].strip()
        ):
            return None
        return WarcRecord(offset, end, fields, body[: int(length)])

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < self._origin or end > self._origin + len(self._buffer):
            n_bytes = min(_BUFFER_BYTES, self._size - offset)
            self._origin, self._buffer = offset, self._file.read_at(n_bytes, offset)
        return self._buffer[offset - self._origin : end - self._origin]
