"""Convert legacy ARC archives to WARC, deduplicating payloads that were captured more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm import arc, corpus, warc
from logloom.storage import ScratchDirectory

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def convert_to_warc(
    archives_df: DataFrame,
    path: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Convert ARC files to WARC files in a new directory. See :func:`arc.read_records` for the input format.

    A file description becomes a ``warcinfo`` record, an HTTP capture a ``response``, and anything else a
    ``resource``. Record IDs are name-based UUIDs derived from the source location, so they are stable across runs.
    Among responses with an identical payload of at least ``min_revisit_bytes``, the one with the lowest
    ``precedence`` keeps the payload. The duplicates become ``revisit`` records that reference it and keep only their
    HTTP head. ``precedence`` is an expression over the ARC records and defaults to the capture time; ties are broken
    by the lowest record ID.

    Returns the ``archive``, ``offset`` and ``problem`` of records that could not be converted. Empty payloads are
    kept, null or empty files produce no records, and a file listed twice is converted twice. The input is read in
    two passes: the first shuffles digests but no payloads, and the second shuffles payloads only if the table of
    duplicates is too large to broadcast.
    """
    records_df = _add_record_metadata(arc.read_records(archives_df), min_revisit_bytes)
    rank = (F.col("captured") if precedence is None else precedence).alias("rank")
    candidate = F.struct(rank, "record_id", "url", "captured").alias("claim")
    candidates_df = ScratchDirectory(archives_df.sparkSession).keep(
        records_df.select("archive", "offset", "problem", "shared_digest", candidate)
    )
    by_digest = candidates_df.dropna(subset="shared_digest").groupBy("shared_digest")
    originals_df = by_digest.agg(
        F.min("claim").alias("original"), F.count("*").alias("captures")
    ).filter("captures > 1")

    valid_df = records_df.filter("problem IS NULL")
    joined_df = valid_df.join(
        corpus.prepare_join_side(originals_df.drop("captures"), store=True),
        "shared_digest",
        "left",
    )
    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    warc.write(
        joined_df.withColumn("block", block).select(
            warc.record(_build_warc_headers(is_revisit), F.col("block"))
        ),
        path,
    )
    return candidates_df.dropna(subset="problem").select("archive", "offset", "problem")


def _add_record_metadata(records_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``record_id``, ``record_type``, ``digest`` and, for payloads eligible for deduplication, ``shared_digest``."""
    is_description = F.col("url").startswith(arc.FILE_DESCRIPTION_PREFIX)
    is_http = F.length("http_head") > 0
    enriched_df = records_df.withColumns(
        {
            "record_id": _uuid5_urn(
                F.concat_ws(" ", "archive", "offset", "url", "captured")
            ),
            "record_type": F.when(is_description, "warcinfo")
            .when(is_http, "response")
            .otherwise("resource"),
            "digest": warc.sha256_digest(F.col("payload")),
        }
    )
    can_dedup = F.expr("problem IS NULL AND record_type = 'response'") & (
        F.length("payload") >= min_revisit_bytes
    )
    return enriched_df.withColumn("shared_digest", F.when(can_dedup, F.col("digest")))


def _uuid5_urn(name: Column) -> Column:
    """Build a version 5 UUID in the URL namespace (RFC 4122), formatted as a URN in angle brackets."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    groups = [
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(14, 3),
        variant,
        digest.substr(18, 3),
    ]
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *groups, digest.substr(21, 12)
    )


def _build_warc_headers(is_revisit: Column) -> dict[str, Column]:
    is_capture = F.col("record_type") != "warcinfo"
    is_http = F.col("record_type") == "response"
    return {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("captured"),
        "WARC-Target-URI": F.when(is_capture, F.col("url")),
        "WARC-IP-Address": F.when(
            is_capture & ~F.col("ip").isin("-", "0", "0.0.0.0"), F.col("ip")
        ),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original.captured")),
        "WARC-Payload-Digest": F.when(is_capture, F.col("digest")),
        "Content-Type": F.when(is_http, "application/http; msgtype=response").otherwise(
            F.col("content_type")
        ),
    }
