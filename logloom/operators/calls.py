"""Parsing and reports for raw call detail records (record id, record type, caller, callee and status code)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import with_column_evaluated_once
from logloom.functions.text import integer, null_if_empty, split_literal
from logloom.operators import graphs
from logloom.operators.aggregates import count_by, with_global_aggregates
from logloom.storage import ScratchDirectory

# Record fields and the delimiter used by each feed.
FIELDS = ("record_id", "record_type", "caller", "callee", "status")
SEPARATORS = {"cdr": ",", "sms": ";"}

# Zero-based field indexes and the record type code for SMS.
TYPE_FIELD_INDEX = 1
STATUS_FIELD_INDEX = 4
SMS_RECORD_TYPE = 1


def parse_call_records(lines: DataFrame, separator: str) -> DataFrame:
    """Parse each non-empty ``line`` into five fields, or into a ``reject_reason`` and ``raw_line`` if malformed.

    Quotes are treated as literal characters, values are not trimmed, extra fields are ignored and empty fields are null.
    """
    record_type = integer(F.get("_fields", TYPE_FIELD_INDEX), "int")
    is_valid = F.col("reject_reason").isNull()
    reason = F.when(F.size("_fields") < len(FIELDS), "too_few_fields").when(
        record_type.isNull(), "bad_type"
    )
    values = {
        name: null_if_empty(F.get("_fields", index))
        for index, name in enumerate(FIELDS)
    }
    parsed_cols = [
        F.when(is_valid, value).alias(name)
        for name, value in {**values, "record_type": record_type}.items()
    ]
    split_lines = with_column_evaluated_once(
        lines.filter(F.col("line") != ""), "_fields", split_literal("line", separator)
    )
    return split_lines.withColumn("reject_reason", reason).select(
        *lines.drop("line").columns,
        *parsed_cols,
        "reject_reason",
        F.when(~is_valid, F.col("line")).alias("raw_line"),
    )


def count_record_types(lines: DataFrame) -> DataFrame:
    """Count comma-separated lines per ``record_type``, stripping leading zeros. Malformed lines count as ``UNKNOWN``."""
    record_type = F.regexp_extract("line", r"\A[^,]++,(?=\d++,)0*(\d+),", 1)
    counts = count_by(lines, record_type, "record_type", "record_count")
    return counts.withColumn(
        "record_type", F.coalesce(null_if_empty("record_type"), F.lit("UNKNOWN"))
    )


def _classify_sms_lines(lines: DataFrame) -> DataFrame:
    """Parse semicolon-separated lines into ``is_sms`` (null if the type is invalid) and the SMS ``status``."""
    is_sms = integer(F.get("fields", TYPE_FIELD_INDEX), "int") == SMS_RECORD_TYPE
    status = F.when(is_sms, null_if_empty(F.get("fields", STATUS_FIELD_INDEX)))
    return with_column_evaluated_once(
        lines, "fields", split_literal("line", ";")
    ).select(is_sms.alias("is_sms"), status.alias("status"))


def count_sms(lines: DataFrame) -> DataFrame:
    """Compute the ``sms_count`` per delivery ``status`` (batch or streaming)."""
    return count_by(_classify_sms_lines(lines), "status", "status", "sms_count")


def count_sms_and_others(lines: DataFrame) -> DataFrame:
    """Like :func:`count_sms`, but also count records of all other types as ``non_sms_count`` in the same pass."""
    counts = (
        _classify_sms_lines(lines)
        .groupBy("is_sms", "status")
        .agg(F.count("*").alias("sms_count"))
    )
    non_sms_count = F.coalesce(
        F.sum(F.when(~F.col("is_sms"), F.col("sms_count"))), F.lit(0)
    )
    with_totals = with_global_aggregates(counts, non_sms_count=non_sms_count)
    # Referencing the count prevents predicate pushdown below the aggregation, so both branches can reuse it.
    return with_totals.filter(
        F.when(F.col("status").isNotNull(), F.col("sms_count")) > 0
    ).drop("is_sms")


def build_contact_network(records: DataFrame) -> DataFrame:
    """Compute call graph metrics for each ``phone_number`` that called or was called by another number.

    ``contact_count`` is the degree, ``called_count`` the out-degree and ``mutual_count`` the number of reciprocal
    contacts. ``linked_pairs`` is the triangle count and ``linked_share`` the local clustering coefficient (null for a
    single contact). Duplicate records do not affect the result, and high-degree nodes are not capped or sampled.
    """
    scratch = ScratchDirectory(records.sparkSession)
    caller_is_low = F.col("caller") < F.col("callee")
    edges = scratch.keep(
        records.filter(F.col("caller") != F.col("callee"))
        .groupBy(
            F.least("caller", "callee").alias("low"),
            F.greatest("caller", "callee").alias("high"),
        )
        .agg(
            F.bool_or(caller_is_low).alias("low_called"),
            F.bool_or(~caller_is_low).alias("high_called"),
        )
    )
    endpoints = [
        F.struct(F.col(side).alias("node"), F.col(f"{side}_called").alias("called"))
        for side in ("low", "high")
    ]
    nodes = scratch.keep(
        edges.select(
            F.inline(F.array(*endpoints)),
            (F.col("low_called") & F.col("high_called")).alias("mutual"),
        )
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            *[F.count_if(name).alias(f"{name}_count") for name in ("called", "mutual")],
        )
    )
    triangles = graphs.count_triangles(
        edges.select("low", "high"), nodes.select("node", "degree")
    )
    triangle_count = F.coalesce("triangles", F.lit(0))
    degree = F.col("degree").cast("double")
    return nodes.join(triangles, "node", "left").select(
        F.col("node").alias("phone_number"),
        F.col("degree").alias("contact_count"),
        "called_count",
        "mutual_count",
        triangle_count.alias("linked_pairs"),
        F.try_divide(triangle_count, degree * (degree - 1) / 2).alias("linked_share"),
    )
