"""Reader for ARC files, the web archive format that preceded WARC.

A file starts with a ``filedesc://`` record whose body specifies the version. Each record consists of a header line,
the number of bytes declared in that line, and a line feed. The header has five fields in version 1 and ten in
version 2.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from logloom.llm.batches import flat_map_rows

# Header patterns by version. Old crawlers left spaces in URLs, so fields are matched by format, not split on spaces.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>\S+)"
)
_VERSION_2_FIELDS = rb" (?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file>\S+)"
_LENGTH_FIELD = rb" (?P<length>\d{1,12})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
FILE_DESCRIPTION_PREFIX = "filedesc://"

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_READ_CHUNK_BYTES = 1 << 24
_RECORD_SCHEMA = (
    "archive string, offset bigint, problem string, version int, url string, ip string, captured string, "
    "content_type string, http_head binary, payload binary"
)


class _Record(NamedTuple):
    archive: str | None
    offset: int
    problem: str | None
    version: int | None = None
    url: str | None = None
    ip: str | None = None
    captured: str | None = None
    content_type: str | None = None
    http_head: bytes | None = None
    payload: bytes | None = None


def read_records(archives_df: DataFrame) -> DataFrame:
    """Parse ARC records from the ``path`` and ``content`` columns produced by Spark's ``binaryFile`` source.

    Files may be plain or gzipped, and may contain several concatenated ARC files. Each record has ``archive``,
    ``offset`` (in the decompressed file), ``version``, ``url``, ``ip``, ``captured`` (an ISO 8601 timestamp),
    ``content_type``, and the binary columns ``http_head`` (empty if absent) and ``payload``.

    Corrupt data is never silently skipped: it produces a row with ``problem`` set, and parsing resumes at the next
    header line. Null or empty content produces no records.
    """
    return flat_map_rows(
        archives_df.select("path", "content"), _parse_records, _RECORD_SCHEMA
    )


def open_decompressed(content: bytes) -> BinaryIO:
    """Open file content as a stream, decompressing it if it starts with the gzip magic bytes."""
    return (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks to avoid allocating memory for data the stream does not contain."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line, headers and trailing blank line) and its body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def _parse_records(path: str | None, content: bytes | None) -> Iterator[_Record]:
    stream = open_decompressed(content or b"")
    version = None
    offset = 0
    out_of_sync = False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            if not (header := _parse_header(line, version)):
                if line.strip() and not out_of_sync:
                    out_of_sync = True
                    yield _Record(path, start, "not a header line", version)
                continue
            version, fields = header
            block, trailer = (
                read_up_to(stream, int(fields["length"])),
                stream.readline(),
            )
            offset += len(block) + len(trailer)
            url, ip, content_type = (
                _percent_encode(fields[name]) for name in ("url", "ip", "content_type")
            )
            if url.startswith(FILE_DESCRIPTION_PREFIX) and block[:2] in (b"1 ", b"2 "):
                version = int(block[:1])
            captured = _to_iso_timestamp(fields["date"].decode())
            if url.startswith(FILE_DESCRIPTION_PREFIX) and trailer.strip():
                offset, trailer = stream.seek(offset - len(trailer)), b""
            out_of_sync = len(block) < int(fields["length"]) or bool(trailer.strip())
            problem = (
                "wrong length"
                if out_of_sync
                else None if captured else "impossible date"
            )
            yield _Record(
                path,
                start,
                problem,
                version,
                url,
                ip,
                captured,
                content_type,
                *split_http_response(block),
            )
    except (EOFError, OSError, zlib.error):
        yield _Record(path, offset, "broken gzip data", version)


def _parse_header(line: bytes, version: int | None) -> tuple[int, re.Match] | None:
    """Parse a header line as ``version``. Try both versions for a file description or if the version is unknown."""
    detect_version = version is None or line.startswith(
        FILE_DESCRIPTION_PREFIX.encode()
    )
    for candidate in (2, 1) if detect_version else (version,):
        if fields := HEADER_PATTERNS[candidate].fullmatch(line):
            return candidate, fields
    return None


def _percent_encode(field: bytes) -> str:
    """Percent-encode every byte that is not visible ASCII."""
    return re.sub(rb"[^!-~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def _to_iso_timestamp(digits: str) -> str | None:
    """Convert an ARC timestamp (``yyyyMMddHHmmss`` in UTC) to ISO 8601, or return None if it is invalid.

    Some crawlers omitted the seconds, and others appended fractional seconds.
    """
    parts = [digits[:4], *(digits[i : i + 2] or 0 for i in range(4, 14, 2))]
    try:
        return datetime(*map(int, parts)).isoformat() + "Z"
    except ValueError:
        return None
