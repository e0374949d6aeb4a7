"""Strict timestamp parsing and formatting. Everything uses UTC, regardless of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions import ColumnOrName, as_column
from logloom.functions.text import full_match

HOUR = 3600
DAY = 24 * HOUR

# Epoch seconds at the start of year 1 and the end of year 9999.
START_OF_CALENDAR = -62_135_596_800
END_OF_CALENDAR = 253_402_300_800

_ACCESS_TIME_PATTERN = r"(?!0000)\d{8}(?:[01]\d|2[0-3])[0-5]\d[0-5]\d"
_FORUM_TIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
)


def _parse_timestamp(text: ColumnOrName, pattern: str, fmt: str) -> Column:
    return F.when(
        full_match(text, pattern),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X")),
    )


def access_time(text: ColumnOrName) -> Column:
    """The instant written as ``yyyyMMddHHmmss``; null for any other shape and for impossible dates."""
    return _parse_timestamp(text, _ACCESS_TIME_PATTERN, "yyyyMMddHHmmss")


def parse_forum_time(text: ColumnOrName) -> Column:
    """The instant written as ``yyyy-MM-ddTHH:mm:ss.SSS``; null for any other shape and for impossible dates."""
    return _parse_timestamp(text, _FORUM_TIME_PATTERN, "yyyy-MM-dd'T'HH:mm:ss.SSS")


def extract_leading_year(text: ColumnOrName) -> Column:
    """Extract the year from text starting with four digits and a hyphen, ignoring the rest. Otherwise return null."""
    return F.regexp_extract(text, r"\A(\d{4})-", 1).try_cast("int")


def ntz_to_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    return F.concat(as_column(timestamp_ntz).cast("string"), F.lit("Z")).cast(
        "timestamp"
    )


def from_epoch(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Return null for corrupt values outside years 1 to 9999."""
    return F.when(
        as_column(epoch).between(START_OF_CALENDAR, END_OF_CALENDAR - 1),
        F.timestamp_seconds(epoch),
    )


def period_index(epoch: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``epoch``, counted from the Unix epoch."""
    return F.floor(as_column(epoch) / period_seconds)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(F.unix_seconds(instant), DAY).cast("int"))


def utc_hour(instant: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(F.unix_seconds(instant), HOUR), F.lit(24)).cast("int")


def truncate_to_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_index(F.unix_seconds(instant), HOUR) * HOUR)


def _format_timestamp(instant: ColumnOrName, date_fmt: str, time_fmt: str) -> Column:
    millis = F.pmod(F.unix_millis(instant), F.lit(DAY * 1000))
    time_parts = [
        F.floor(millis / 3_600_000),
        F.floor(millis / 60_000) % 60,
        F.floor(millis / 1000) % 60,
        millis % 1000,
    ]
    return F.concat(
        F.date_format(utc_date(instant), date_fmt),
        F.format_string(time_fmt, *time_parts),
    )


def format_access_time(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``, the inverse of :func:`access_time`."""
    return _format_timestamp(instant, "yyyyMMdd", "%02d%02d%02d")


def format_forum_time(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSS``, the inverse of :func:`parse_forum_time`."""
    return _format_timestamp(instant, "yyyy-MM-dd", "T%02d:%02d:%02d.%03d")


def format_report_time(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm:ss`` for session reports."""
    return _format_timestamp(instant, "dd/MM/yyyy", " %02d:%02d:%02d")


def parse_epoch_range(start: str, end: str) -> tuple[int, int]:
    """Validate a job's ``yyyyMMddHHmmss`` start and end arguments and return them as epoch seconds."""
    start_epoch = _parse_epoch(start)
    end_epoch = _parse_epoch(end)
    if start_epoch > end_epoch:
        raise ValueError(f"the time range starts at {start}, after its end at {end}")
    return start_epoch, end_epoch


def _parse_epoch(text: str) -> int:
    if not re.fullmatch(_ACCESS_TIME_PATTERN, text, re.ASCII):
        raise ValueError(f"{text!r} is not a time of the form yyyyMMddHHmmss")
    return int(
        datetime.strptime(text, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc).timestamp()
    )
