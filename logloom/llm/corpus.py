"""Column expressions for a corpus, and helpers for joining results back to its documents."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import skew
from logloom.shipping import ship_package

# Findings tables up to this size are broadcast. Larger ones require shuffling the corpus for the join.
MAX_BROADCAST_BYTES = 48 << 20


def clean_text(column: str = "text") -> Column:
    """Normalize a text column for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    """Return the document ID as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Build a join key from the ID and a text hash, so rows with null or duplicate IDs match only their own findings."""
    return F.concat_ws(":", doc_id(), F.xxhash64("text")).alias("key")


def held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout set, the one fold of ``num_folds`` that models must not train on."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 0).alias("held_out")


def is_sampled(hash_col: Column, fraction: float) -> Column:
    """Return whether a 64-bit hash is in the lowest ``fraction`` of the hash range. Tasks need no coordination."""
    return hash_col <= min(int(fraction * 2**64), 2**64 - 1) - 2**63


def prepare_join_side(df: DataFrame, store: bool = False) -> DataFrame:
    """Prepare a table without hot keys for a join with a large, skewed table, broadcasting it if small enough."""
    return skew.broadcast_if_small(df, MAX_BROADCAST_BYTES, store)


def join_findings(
    documents_df: DataFrame, findings_df: DataFrame, join_key: Column
) -> DataFrame:
    """Pack each document into a ``document`` struct and left join the findings whose ``key`` matches ``join_key``."""
    packed_df = documents_df.select(
        join_key.alias("key"), F.struct("*").alias("document")
    )
    return packed_df.join(prepare_join_side(findings_df), "key", "left")


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _apply_edits(text: str, edits: list[dict]) -> str:
    parts, cursor = [], 0
    for edit in sorted(edits, key=lambda edit: (edit["start"], -edit["end"])):
        if edit["start"] >= cursor:
            parts += [text[cursor : edit["start"]], edit.get("replacement", "")]
        cursor = max(cursor, edit["end"])
    return "".join([*parts, text[cursor:]])


def replace_spans(text_col: str, edits: Column) -> Column:
    """Remove or replace spans in a text column. Texts without edits are unchanged and are not sent to Python.

    Each edit has a ``start``, an ``end`` and an optional ``replacement``. Overlapping edits are merged and use the
    first edit's replacement.
    """

    @F.arrow_udf("string")
    def apply_edits_udf(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), edit_lists.to_pylist())
        return pa.array(
            [text and _apply_edits(text, row_edits) for text, row_edits in pairs],
            pa.string(),
        )

    ship_package(SparkSession.active())
    return F.coalesce(
        apply_edits_udf(F.when(F.size(edits) > 0, clean_text(text_col)), edits),
        text_col,
    )
