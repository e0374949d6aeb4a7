"""Parse RADIUS accounting logs. Each record is a date line followed by one ``Name = value`` line per attribute."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions import with_column_evaluated_once
from logloom.functions.text import null_if_empty, try_cast_field
from logloom.sources.records import RecordFilter, read_pattern_records

# The log format: the record header pattern, the column-to-attribute mapping, the missing-value placeholder,
# and the recognized statuses.
HEADER_PATTERN = r"[A-Za-z]{3},\s\d{2}\s[A-Za-z]{3}\s\d{4}\s\d{2}:\d{2}:\d{2}.*"
ATTRIBUTE_NAMES = {
    "status": "Acct-Status-Type",
    "event_epoch": "Event-Timestamp",
    "duration": "Acct-Session-Time",
    "hostname": "NAS-Identifier",
    "msisdn": "Calling-Station-Id",
    "unit": "Called-Station-Id",
    "ip": "Framed-IP-Address",
    "input_octets": "Acct-Input-Octets",
    "output_octets": "Acct-Output-Octets",
    "session_id": "Acct-Session-Id",
}
MISSING_VALUE = "NA"
STATUS_MAPPING = {"start": "START", "stop": "STOP", "interim-update": "UPDATE"}

_WHITESPACE_PATTERN = r"[ \t\x0B\f\r]"

# Matches whitespace and lines that do not assign to a single-token name. Removing the matches leaves a line feed
# followed by ``Name=value`` for each assignment.
_IGNORED_TEXT_PATTERN = rf"\n(?!{_WHITESPACE_PATTERN}*+[^=\s]++{_WHITESPACE_PATTERN}*+=)[^\n]*+|{_WHITESPACE_PATTERN}++"


def normalize_status(events_df: DataFrame) -> DataFrame:
    """Map ``status`` case-insensitively to START, STOP, UPDATE or UNKNOWN."""
    status_map = F.create_map(
        *[F.lit(text) for pair in STATUS_MAPPING.items() for text in pair]
    )
    return events_df.withColumn(
        "status",
        F.coalesce(F.try_element_at(status_map, F.lower("status")), F.lit("UNKNOWN")),
    )


def _extract_last_value(assignments: Column, attribute: str) -> Column:
    """Return the attribute's last value, or an empty string if it is absent.

    Without a match, the inner ``substring_index`` returns the entire text, whose first line is empty.
    """
    return F.substring_index(
        F.substring_index(assignments, f"\n{attribute}=", -1), "\n", 1
    )


def parse_accounting_records(records: DataFrame) -> DataFrame:
    """Replace the ``record`` column with the ten typed event columns.

    Attribute names must match exactly, the last occurrence takes precedence, and whitespace is removed from values.
    """
    assignments = F.regexp_replace(
        F.concat(F.lit("\n"), "record"), _IGNORED_TEXT_PATTERN, ""
    )
    raw_fields = F.struct(
        *[
            _extract_last_value(F.col("record"), attribute).alias(name)
            for name, attribute in ATTRIBUTE_NAMES.items()
        ]
    )
    typed_cols = {
        field.name: try_cast_field(
            F.when(~F.col(field.name).isin("", MISSING_VALUE), F.col(field.name)),
            field.dataType,
        )
        for field in schemas.ACCOUNTING_FIELDS
    }
    extracted_df = with_column_evaluated_once(
        records.withColumn("record", assignments), "record", raw_fields
    )
    return normalize_status(
        extracted_df.select("*", "record.*").drop("record").withColumns(typed_cols)
    )


def extract_attribute(record_col: str, attribute: str) -> Column:
    """Return the attribute's last value with whitespace removed, or null if absent, empty or ``MISSING_VALUE``."""
    line_pattern = rf"(?:\A|\n){_WHITESPACE_PATTERN}*+{re.escape(attribute)}{_WHITESPACE_PATTERN}*+=([^\n]*+)"
    value = F.regexp_replace(
        F.try_element_at(
            F.regexp_extract_all(record_col, F.lit(line_pattern)), F.lit(-1)
        ),
        _WHITESPACE_PATTERN,
        "",
    )
    return null_if_empty(F.regexp_replace(value, rf"\A{MISSING_VALUE}\z", ""))


def read_accounting_log(
    spark: SparkSession,
    path: str,
    event_filter: Column | None = None,
    holding: str | None = None,
) -> DataFrame:
    """Read the logs under ``path`` as one event per non-empty record. Sort by ``FILE_ORDER`` for the original order.

    ``event_filter`` is applied within the task that reads the records. If all matching events contain a known value,
    pass it as ``holding`` to skip parsing the records that do not contain it.
    """
    prefilter = F.ltrim("record", F.lit("\n")) != ""
    if holding:
        prefilter = F.col("record").rlike(
            f"{_WHITESPACE_PATTERN}*+".join(map(re.escape, holding))
        )
    return read_pattern_records(
        spark,
        path,
        HEADER_PATTERN,
        sieve=RecordFilter(prefilter, parse_accounting_records, event_filter),
    )
