"""Jobs that process accounting logs and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.counters import Counters
from logloom.functions.times import parse_epoch_range
from logloom.jobs import Outcome, validate_paths_disjoint
from logloom.operators import access, sessions
from logloom.operators.aggregates import count_by
from logloom.sinks import write_table
from logloom.sinks.text import write_csv
from logloom.sources.accounting import read_accounting_log, normalize_status
from logloom.sources.datasets import read_access_records, read_accounting_events
from logloom.sources.files import FILE_ORDER
from logloom.storage import scratch_scope


def _events(spark: SparkSession, path: str) -> DataFrame:
    return normalize_status(read_accounting_events(spark, path))


@scratch_scope()
def report_sessions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    target_type: int,
    target: str,
    start: str,
    end: str,
) -> Outcome:
    """Build a CSV report from raw accounting logs, with one row per finished session.

    The target is a subscriber number (type 0), an IP address (type 1) or "all". Start and end are yyyyMMddHHmmss in
    UTC, inclusive. Events are filtered before they are paired, so if a session's START is filtered out, its start
    time is derived from the duration. Missing values are written as NA, and an existing report is overwritten.
    """
    validate_paths_disjoint(spark, input_path, output_path)
    request_filter = sessions.matches_request(
        target_type, target, *parse_epoch_range(start, end)
    )
    events_df = read_accounting_log(
        spark, input_path, request_filter, holding=sessions.normalize_target(target)
    )
    counters = Counters(start_events=F.sum("starts"), stop_events=F.sum("stops"))
    summaries_df = counters.watch(sessions.summarize_sessions(events_df, FILE_ORDER))
    report_df = sessions.format_report(
        sessions.resolve_times(summaries_df).filter(sessions.is_finished())
    )
    return Outcome(
        write_csv(report_df, output_path, null="NA", replace=True), counters.read()
    )


@scratch_scope()
def ingest_accounting(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Load raw accounting logs into a Parquet table of typed events, each with its position in the source files."""
    counters = Counters(
        events=F.count("*"), unknown_status=F.count_if(sessions.has_status("UNKNOWN"))
    )
    return Outcome(
        write_table(
            counters.watch(read_accounting_log(spark, input_path)), output_path
        ),
        counters.read(),
    )


def extract_events(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    target_type: int,
    target: str,
    start: str,
    end: str,
) -> Outcome:
    """Write one target's START and STOP events within a time range, as an audit trail for a session report."""
    events_df = _events(spark, events_path).filter(
        sessions.matches_request(target_type, target, *parse_epoch_range(start, end))
    )
    counters = Counters(
        start_events=F.count_if(sessions.has_status("START")),
        stop_events=F.count_if(sessions.has_status("STOP")),
    )
    return Outcome(
        write_table(counters.watch(events_df.hint("rebalance")), output_path),
        counters.read(),
    )


def pair_sessions(spark: SparkSession, events_path: str, output_path: str) -> Outcome:
    """Pair the collector's events and write one row per finished session."""
    return Outcome(
        write_table(sessions.pair_sessions(_events(spark, events_path)), output_path)
    )


def audit_sessions(spark: SparkSession, events_path: str, output_path: str) -> Outcome:
    """Classify each session as cleanly paired, needing a derived timestamp or lost, and count each outcome."""
    audit_df = write_table(
        sessions.audit_sessions(_events(spark, events_path)), output_path
    )
    return Outcome(
        audit_df, report=count_by(audit_df, "outcome", "outcome", "sessions")
    )


@scratch_scope()
def attribute_accesses(
    spark: SparkSession, access_path: str, events_path: str, output_path: str
) -> Outcome:
    """Attribute each access to the session and subscriber number that held its IP address at the time."""
    sessions_df = sessions.pair_sessions(_events(spark, events_path))
    return Outcome(
        write_table(
            access.attribute_to_sessions(
                read_access_records(spark, access_path), sessions_df
            ),
            output_path,
        )
    )


def report_online_time(
    spark: SparkSession, events_path: str, output_path: str
) -> Outcome:
    """Write each subscriber's daily online time, with sessions split at midnight and overlaps counted once."""
    sessions_df = sessions.pair_sessions(_events(spark, events_path))
    return Outcome(
        write_table(access.compute_daily_online_time(sessions_df), output_path)
    )


def report_daily_traffic(
    spark: SparkSession, events_path: str, output_path: str
) -> Outcome:
    """Write each subscriber's daily data volume, from the running totals of finished and unfinished sessions."""
    return Outcome(
        write_table(
            sessions.aggregate_daily_traffic(_events(spark, events_path)), output_path
        )
    )
