"""Build sessions from accounting events.

Events have the columns of ``schemas.ACCOUNTING_FIELDS``, with a normalized status. A timestamp or duration of 0 is
treated as null. The only state a session needs is its earliest START and its latest STOP, so the same aggregation
works for batch and streaming, and the state stays constant in size even for a session ID with millions of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import (
    END_OF_CALENDAR,
    format_report_time,
    from_epoch,
    utc_date,
)

# The column to filter on for each target type of a lookup request, and the wildcard target value.
TARGET_COLUMNS = {0: "msisdn", 1: "ip"}
ALL_TARGETS = "all"

# Columns copied from the STOP event to its session, in report order.
STOP_DETAIL_COLUMNS = [
    "ip",
    "unit",
    "hostname",
    "input_octets",
    "output_octets",
    "msisdn",
]


def has_session_id() -> Column:
    """Return whether an event has a session ID that is not null, empty or ``NA``."""
    return F.col("session_id").isNotNull() & ~F.col("session_id").isin("", "NA")


def has_status(*statuses: str) -> Column:
    """Return whether an event has one of the given statuses."""
    return F.col("status").isin(*statuses)


def normalize_target(target: str) -> str | None:
    """Remove whitespace from the target to match the event format. Return ``None`` for the wildcard target."""
    if not (value := "".join(target.split())):
        raise ValueError(f"the target must be a value or {ALL_TARGETS!r}")
    return None if value == ALL_TARGETS else value


def matches_request(
    target_type: int, target: str, first_epoch: int, last_epoch: int
) -> Column:
    """Return whether an event is a START or STOP for the target within an inclusive time range.

    The target is a subscriber number (type 0), an IP address (type 1) or ``all``.
    """
    if target_type not in TARGET_COLUMNS:
        raise ValueError(
            f"the target type must be 0 (subscriber number) or 1 (IP address), not {target_type!r}"
        )
    value = normalize_target(target)
    condition = (
        has_status("START", "STOP")
        & has_session_id()
        & F.col("event_epoch").between(first_epoch, last_epoch)
    )
    return (
        condition
        if value is None
        else condition & (F.col(TARGET_COLUMNS[target_type]) == value)
    )


def summarize_sessions(
    events: DataFrame, arrival_order: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return one row per session with ``starts``, ``stops``, ``updates``, ``first_start`` and ``last_stop``.

    A STOP without a timestamp has the lowest priority. Ties between STOPs are broken by earliest arrival.
    """
    event_time = F.nullif(F.col("event_epoch"), F.lit(0))
    stop_struct = F.struct(
        event_time.isNull().alias("timeless"),
        F.bitwise_not(event_time).alias("latest_first"),
        *arrival_order,
        event_time.alias("time"),
        F.nullif(F.col("duration"), F.lit(0)).alias("duration"),
        *STOP_DETAIL_COLUMNS,
    )
    return (
        events.filter(has_session_id())
        .groupBy("session_id")
        .agg(
            F.count_if(has_status("START")).alias("starts"),
            F.count_if(has_status("STOP")).alias("stops"),
            F.count_if(has_status("UPDATE")).alias("updates"),
            F.min(F.when(has_status("START"), event_time)).alias("first_start"),
            F.min(F.when(has_status("STOP"), stop_struct)).alias("last_stop"),
        )
    )


def resolve_times(summaries: DataFrame) -> DataFrame:
    """Return sessions with ``start_epoch`` and ``stop_epoch``, deriving a missing one from the duration if possible."""
    start = F.col("first_start")
    stop = F.col("last_stop.time")
    duration = F.col("last_stop.duration")
    return summaries.select(
        "session_id",
        F.coalesce(start, F.try_subtract(stop, duration)).alias("start_epoch"),
        F.coalesce(stop, F.try_add(start, duration)).alias("stop_epoch"),
        *[f"last_stop.{name}" for name in STOP_DETAIL_COLUMNS],
    )


def is_finished() -> Column:
    """Return whether a session has both a start and a stop time."""
    return F.col("start_epoch").isNotNull() & F.col("stop_epoch").isNotNull()


def pair_sessions(
    events: DataFrame, arrival_order: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return one row per finished session, from its earliest START to its latest STOP, with that STOP's details."""
    summaries = summarize_sessions(
        events.filter(has_status("START", "STOP")), arrival_order
    )
    return resolve_times(summaries).filter(is_finished())


def audit_sessions(events: DataFrame) -> DataFrame:
    """Return each session's event counts and an ``outcome`` that says how it was paired or why pairing failed."""
    has_start_time = F.col("first_start").isNotNull()
    has_stop_time = F.col("last_stop.time").isNotNull()
    has_duration = F.col("last_stop.duration").isNotNull()
    outcome = (
        F.when(F.col("stops") == 0, "no_stop")
        .when(has_start_time & has_stop_time, "paired")
        .when(has_stop_time & has_duration, "start_rebuilt")
        .when(has_start_time & has_duration, "stop_rebuilt")
        .otherwise("no_time")
    )
    without_details = events.withColumns(
        {name: F.lit(None) for name in STOP_DETAIL_COLUMNS}
    )
    return summarize_sessions(without_details).select(
        "session_id", "starts", "stops", "updates", outcome.alias("outcome")
    )


def aggregate_daily_traffic(events: DataFrame) -> DataFrame:
    """Return the number of reporting sessions and the increase in their octet counters per subscriber number and day.

    The counters are cumulative, so duplicate or out-of-order packets do not affect the result. Events are
    pre-aggregated per session and day, so each window partition holds only one row per day of a single session.
    """
    is_valid_time = F.col("event_epoch").between(1, END_OF_CALENDAR - 1)
    usage = events.filter(
        has_status("UPDATE", "STOP")
        & has_session_id()
        & F.col("msisdn").isNotNull()
        & is_valid_time
    )
    directions = ("input", "output")
    day = utc_date(from_epoch("event_epoch")).alias("usage_day")
    max_octets = [
        F.max(F.greatest(f"{d}_octets", F.lit(0))).alias(d) for d in directions
    ]
    window = (
        Window.partitionBy("msisdn", "session_id")
        .orderBy("usage_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = {
        d: F.col(d) - F.least(d, F.coalesce(F.max(d).over(window), F.lit(0)))
        for d in directions
    }
    daily_usage = (
        usage.groupBy("msisdn", "session_id", day).agg(*max_octets).withColumns(deltas)
    )
    totals = [F.try_sum(d).alias(f"{d}_used") for d in directions]
    return daily_usage.groupBy("msisdn", "usage_day").agg(
        F.count("*").alias("session_count"), *totals
    )


def format_report(sessions: DataFrame) -> DataFrame:
    """Select the report columns and format the start and stop times."""
    time_cols = [
        format_report_time(from_epoch(f"{bound}_epoch")).alias(f"{bound}_time")
        for bound in ("start", "stop")
    ]
    return sessions.select(*time_cols, *STOP_DETAIL_COLUMNS, "session_id")
