"""Writing and reading WARC 1.1 files (ISO 28500)."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.llm import arc
from logloom.llm.batches import flat_map_rows, map_batches
from logloom.operators.skew import lookup_join

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_LEVEL = 3

# Maps WARC header fields to the reader's output columns.
FIELD_COLUMNS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-date": "captured",
    "warc-target-uri": "url",
    "warc-ip-address": "ip",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
    "warc-block-digest": "block_digest",
    "content-type": "content_type",
}


def sha256_digest(content: Column) -> Column:
    """Return the SHA-256 hex digest of a binary column, prefixed with ``sha256:``."""
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes. Null fields are omitted; the block digest and content length are added."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha256_digest(block),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines, F.lit(_LINE_END))
    return F.concat(header.cast("binary"), block, F.lit(_RECORD_END))


def write(records: DataFrame, path: str) -> None:
    """Write a column of records to a new directory, as one ``.warc.gz`` file per task with one gzip member per record.

    Uses Spark's text writer, whose commit protocol handles failed and retried tasks on any file system. That writer
    appends a separator to every row, so each member's trailing zero byte is stripped and written as the separator.
    """

    def compress(batch: pa.RecordBatch) -> list:
        return [
            [
                _compress_gzip_member(content)[:-1]
                for content in batch["record"].to_pylist()
            ]
        ]

    members_df = map_batches(records.toDF("record"), compress, "member binary")
    members_df.select(F.col("member").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    storage.change_part_suffix(records.sparkSession, path, ".txt", ".warc.gz")


def _compress_gzip_member(content: bytes) -> bytes:
    """Gzip ``content``, ensuring that the output ends with a zero byte.

    The last byte is the most significant byte of the gzip size field. If it is nonzero, an empty member is appended.
    """
    member = gzip.compress(content, _GZIP_LEVEL, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the plain or gzipped WARC files in a directory.

    Each file is loaded as a single binary value, so it must not exceed 2 GB. Each row has the source ``archive``, the
    :data:`FIELD_COLUMNS`, and the record's block split into ``http_head`` and ``payload``. If a file is corrupt, its
    last row reports the error in ``problem``.
    """
    header_schema = ", ".join(f"{name} string" for name in FIELD_COLUMNS.values())
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return flat_map_rows(
        files_df,
        _parse_records,
        f"archive string, problem string, {header_schema}, http_head binary, payload binary",
    )


def describe_captures(records: DataFrame, capture_id: Column) -> DataFrame:
    """Return storage metadata for each capture in the output of :func:`read`, keyed by the ``capture_id`` expression.

    Each row has the ``capture_id``, the size (``payload_bytes``) and SHA-256 hex digest (``payload_digest``) of the
    full payload, and the ``record_type``. A revisit record inherits its size and digest from the capture that it
    ``refers_to``. A corrupt file, or a revisit whose original is missing, raises an error to avoid silently dropping
    captures. Payloads are never shuffled.
    """
    corrupt_file_error = F.raise_error(
        F.concat_ws(" ", "archive", F.lit("is damaged:"), "problem")
    )
    metadata_df = records.select(
        capture_id.alias("capture_id"),
        F.expr(
            "struct(bigint(length(payload)) AS bytes, sha2(payload, 256) AS digest) AS own"
        ),
        F.when(F.col("problem").isNull(), F.col("record_type"))
        .otherwise(corrupt_file_error)
        .alias("record_type"),
        "record_id",
        "refers_to",
    )
    materialized_df = storage.ScratchDirectory(records.sparkSession).keep(metadata_df)
    originals_df = materialized_df.filter("record_type IN ('response', 'resource')")
    first_original = F.min(F.struct("capture_id", "own")).alias("original")
    lookup_df = originals_df.groupBy(F.col("record_id").alias("refers_to")).agg(
        first_original
    )
    revisits_df = lookup_join(
        materialized_df.filter("record_type = 'revisit'"), lookup_df, "refers_to"
    )
    matched_original = F.coalesce(
        "original",
        F.raise_error(
            F.concat_ws(" ", F.lit("no original is stored for"), "record_id")
        ),
    )
    captures_df = originals_df.selectExpr(
        "capture_id", "own", "record_type", "NULL AS refers_to"
    ).union(
        revisits_df.select(
            "capture_id",
            matched_original["own"],
            "record_type",
            matched_original["capture_id"],
        )
    )
    payload_exprs = "own.bytes AS payload_bytes", "own.digest AS payload_digest"
    return captures_df.selectExpr(
        "capture_id", *payload_exprs, "record_type", "refers_to"
    )


def _parse_records(path: str, content: bytes) -> Iterator[tuple]:
    stream = arc.open_decompressed(content)
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError("not the start of a record")
            fields = _parse_header_fields(stream)
            block = arc.read_up_to(stream, int(fields.get("content-length", "")))
            if stream.read(len(_RECORD_END)) != _RECORD_END:
                raise ValueError("wrong length")
            is_http = fields.get("content-type", "").startswith("application/http")
            yield path, None, *map(fields.get, FIELD_COLUMNS), *(
                arc.split_http_response(block) if is_http else (b"", block)
            )
    except (EOFError, OSError, ValueError, zlib.error) as error:
        yield path, str(error), *[None] * (len(FIELD_COLUMNS) + 2)


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip(_LINE_END):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name = line.partition(":")[0].lower()
            fields[name] = line.partition(":")[2].strip()
    return fields
