"""Queries over accounting logs and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.jobs import accounting as jobs
from logloom.jobs import files as file_jobs
from logloom.operators import access, sessions
from logloom.plans import sql_terms as sql
from logloom.plans.workspace import Workspace, with_file_id
from logloom.sources.accounting import HEADER_PATTERN, normalize_status
from logloom.sources.datasets import read_table

REPORT_RANGE = ("20240702000000", "20240713235959")
EVIDENCE_RANGE = ("20240201000000", "20240531235959")

# Lookup targets keyed by target type: 0 is an MSISDN, 1 is an IP address.
TARGETS = {0: "999000000000", 1: "198.51.100.7"}


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_status(read_table(spark, data_dir, "accounting_events"))


def _restore_logs(workspace: Workspace) -> str:
    return workspace.restore("accounting_lines", in_order=True)


def accounting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw accounting logs into multi-line records, numbered within each file."""
    workspace = Workspace(spark, data_dir)
    records = file_jobs.split_records(
        spark, _restore_logs(workspace), workspace.folder(), HEADER_PATTERN
    ).rows
    return with_file_id(records).withColumnRenamed("record", "record_text")


_HEADER = HEADER_PATTERN.replace(r"\s", "[[:space:]]")
ACCOUNTING_RECORDS_SQL = f"""
WITH marked AS (
    SELECT *, regexp_full_match(line_text, '{_HEADER}') AS is_header FROM accounting_lines
), grouped AS (
    SELECT *, sum(is_header::INT) OVER (PARTITION BY file_id ORDER BY line_no) AS headers FROM marked
), records AS (
    SELECT file_id, headers, count(*) AS line_count, string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
    FROM grouped WHERE NOT is_header GROUP BY file_id, headers
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY headers) AS record_no, line_count, record_text
FROM records WHERE record_text <> ''
"""


def accounting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw accounting logs into typed events, one per record."""
    workspace = Workspace(spark, data_dir)
    events = jobs.ingest_accounting(
        spark, _restore_logs(workspace), workspace.folder()
    ).rows
    return with_file_id(events).drop("block", "position")


_LOGGED_EVENTS = f"""(
    SELECT file_id, record_no,
        CASE lower({sql.accounting_attribute("Acct-Status-Type")})
            WHEN 'start' THEN 'START' WHEN 'stop' THEN 'STOP' WHEN 'interim-update' THEN 'UPDATE' ELSE 'UNKNOWN'
        END AS status,
        {sql.parse_integer(sql.accounting_attribute("Event-Timestamp"))} AS event_epoch,
        {sql.parse_integer(sql.accounting_attribute("Acct-Session-Time"))} AS duration,
        {sql.accounting_attribute("NAS-Identifier")} AS hostname,
        {sql.accounting_attribute("Calling-Station-Id")} AS msisdn,
        {sql.accounting_attribute("Called-Station-Id")} AS unit,
        {sql.accounting_attribute("Framed-IP-Address")} AS ip,
        {sql.parse_integer(sql.accounting_attribute("Acct-Input-Octets"))} AS input_octets,
        {sql.parse_integer(sql.accounting_attribute("Acct-Output-Octets"))} AS output_octets,
        {sql.accounting_attribute("Acct-Session-Id")} AS session_id
    FROM ({ACCOUNTING_RECORDS_SQL}) WHERE replace(record_text, chr(10), '') <> ''
)"""
ACCOUNTING_INGEST_SQL = f"SELECT * EXCLUDE (record_no) FROM {_LOGGED_EVENTS}"


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of all sessions in the raw accounting logs that ended from 2 to 13 July 2024."""
    workspace = Workspace(spark, data_dir)
    logs_dir = _restore_logs(workspace)
    return jobs.report_sessions(
        spark, logs_dir, workspace.folder(), 0, sessions.ALL_TARGETS, *REPORT_RANGE
    ).rows


def _report_sql(condition: str) -> str:
    return f"""
    WITH kept AS (
        SELECT * FROM {_LOGGED_EVENTS}
        WHERE session_id IS NOT NULL AND {condition}
          AND event_epoch BETWEEN epoch(TIMESTAMP '2024-07-02') AND epoch(TIMESTAMP '2024-07-13 23:59:59')
    ), stops AS (
        SELECT * FROM kept WHERE status = 'STOP'
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_epoch DESC, file_id, record_no) = 1
    ), starts AS (
        SELECT session_id, min(event_epoch) AS started FROM kept WHERE status = 'START' GROUP BY session_id
    )
    SELECT
        strftime(make_timestamp(coalesce(started, event_epoch - duration) * 1000000), '%d/%m/%Y %H:%M:%S')
            AS start_time,
        strftime(make_timestamp(event_epoch * 1000000), '%d/%m/%Y %H:%M:%S') AS stop_time,
        ip, unit, hostname, input_octets, output_octets, msisdn, session_id
    FROM stops LEFT JOIN starts USING (session_id) WHERE started IS NOT NULL OR duration <> 0
    """


SESSION_REPORT_SQL = _report_sql("true")


def session_report_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the session reports for two lookup requests: one by MSISDN and one by IP address."""
    workspace = Workspace(spark, data_dir)
    logs_dir = _restore_logs(workspace)
    msisdn_report, ip_report = (
        jobs.report_sessions(
            spark, logs_dir, workspace.folder(), target_type, target, *REPORT_RANGE
        ).rows.select(F.lit(target_type).alias("target_type"), "*")
        for target_type, target in TARGETS.items()
    )
    return msisdn_report.union(ip_report)


SESSION_REPORT_FOR_TARGET_SQL = f"""
SELECT 0 AS target_type, * FROM ({_report_sql("msisdn = '999000000000'")})
UNION ALL
SELECT 1, * FROM ({_report_sql("ip = '198.51.100.7'")})
"""


def accounting_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one subscriber's START and STOP events from February to May 2024."""
    workspace = Workspace(spark, data_dir)
    result = jobs.extract_events(
        spark,
        workspace.input("accounting_events"),
        workspace.folder(),
        0,
        TARGETS[0],
        *EVIDENCE_RANGE,
    )
    return result.rows.select(
        "event_id", "status", "session_id", "event_epoch", "duration", "ip", "hostname"
    )


ACCOUNTING_EVENT_FILTER_SQL = """
SELECT event_id, upper(status) AS status, session_id, event_epoch, duration, ip, hostname
FROM accounting_events
WHERE lower(status) IN ('start', 'stop') AND session_id NOT IN ('', 'NA') AND msisdn = '999000000000'
  AND event_epoch BETWEEN epoch(TIMESTAMP '2024-02-01') AND epoch(TIMESTAMP '2024-05-31 23:59:59')
"""


def session_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the collector's events into sessions, deriving a missing start or stop time from the duration."""
    return sessions.pair_sessions(_events(spark, data_dir))


_STARTS_AND_STOPS = """
events AS (
    SELECT * REPLACE (lower(status) AS status, nullif(event_epoch, 0) AS event_epoch, nullif(duration, 0) AS duration)
    FROM accounting_events WHERE session_id NOT IN ('', 'NA')
), first_starts AS (
    SELECT session_id, min(event_epoch) AS started FROM events WHERE status = 'start' GROUP BY session_id
), last_stops AS (
    SELECT * FROM events WHERE status = 'stop'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_epoch DESC NULLS LAST, event_id) = 1
)"""
SESSION_PAIRING_SQL = f"""
WITH {_STARTS_AND_STOPS}
SELECT session_id,
    coalesce(started, event_epoch - duration) AS start_epoch, coalesce(event_epoch, started + duration) AS stop_epoch,
    ip, unit, hostname, input_octets, output_octets, msisdn
FROM last_stops LEFT JOIN first_starts USING (session_id)
WHERE start_epoch IS NOT NULL AND stop_epoch IS NOT NULL
"""


def session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's event counts and whether it is paired, needs a derived timestamp or cannot be paired."""
    return sessions.audit_sessions(_events(spark, data_dir))


SESSION_AUDIT_SQL = f"""
WITH {_STARTS_AND_STOPS}, counts AS (
    SELECT session_id, count(*) FILTER (status = 'start') AS starts, count(*) FILTER (status = 'stop') AS stops,
        count(*) FILTER (status = 'interim-update') AS updates
    FROM events GROUP BY session_id
)
SELECT counts.*, CASE
    WHEN stops = 0 THEN 'no_stop'
    WHEN started IS NOT NULL AND event_epoch IS NOT NULL THEN 'paired'
    WHEN event_epoch IS NOT NULL AND duration IS NOT NULL THEN 'start_rebuilt'
    WHEN started IS NOT NULL AND duration IS NOT NULL THEN 'stop_rebuilt'
    ELSE 'no_time' END AS outcome
FROM counts LEFT JOIN first_starts USING (session_id) LEFT JOIN last_stops USING (session_id)
"""


def access_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each access record to the session and MSISDN that held its IP address at access time."""
    return access.attribute_to_sessions(
        read_table(spark, data_dir, "access_records"), session_pairing(spark, data_dir)
    )


ACCESS_ATTRIBUTION_SQL = f"""
WITH leases AS (
    SELECT * FROM ({SESSION_PAIRING_SQL})
    QUALIFY row_number() OVER (PARTITION BY ip, start_epoch ORDER BY session_id DESC) = 1
), accesses AS (
    SELECT *, epoch({sql.parse_access_time("start_time")})::BIGINT AS moment FROM access_records
)
SELECT a.session_id, client_ip, start_time,
    CASE WHEN stop_epoch >= moment THEN l.session_id END AS holder_session_id,
    CASE WHEN stop_epoch >= moment THEN msisdn END AS holder_msisdn
FROM accesses a ASOF LEFT JOIN leases l ON client_ip = ip AND moment >= start_epoch
"""


def subscriber_daily_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily online time per subscriber, splitting sessions at midnight and counting overlaps once."""
    return access.compute_daily_online_time(session_pairing(spark, data_dir))


SUBSCRIBER_DAILY_ONLINE_TIME_SQL = f"""
WITH days AS (
    SELECT msisdn, start_epoch, stop_epoch, unnest(range(start_epoch // 86400, (stop_epoch - 1) // 86400 + 1)) AS day
    FROM ({SESSION_PAIRING_SQL})
    WHERE msisdn IS NOT NULL AND stop_epoch - start_epoch BETWEEN 1 AND 366 * 86400
      AND start_epoch >= 0 AND stop_epoch - 1 <= epoch(TIMESTAMP '9999-12-31 23:59:59')
), changes AS (
    SELECT msisdn, day, greatest(start_epoch, day * 86400) AS moment, 1 AS change FROM days
    UNION ALL
    SELECT msisdn, day, least(stop_epoch, (day + 1) * 86400), -1 FROM days
), stretches AS (
    SELECT *, sum(change) OVER in_order AS open, lead(moment) OVER in_order - moment AS seconds
    FROM changes WINDOW in_order AS (PARTITION BY msisdn, day ORDER BY moment)
)
SELECT msisdn, DATE '1970-01-01' + day::INT AS usage_day, count(*) FILTER (change = 1) AS session_count,
    sum(open * seconds)::BIGINT AS session_seconds, (sum(seconds) FILTER (open > 0))::BIGINT AS online_seconds
FROM stretches GROUP BY msisdn, day
"""


def subscriber_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data volume per subscriber from the cumulative counters in UPDATE and STOP events."""
    return sessions.aggregate_daily_traffic(_events(spark, data_dir))


SUBSCRIBER_DAILY_TRAFFIC_SQL = """
WITH used AS (
    SELECT *, DATE '1970-01-01' + (event_epoch // 86400)::INT AS usage_day FROM accounting_events
    WHERE lower(status) IN ('interim-update', 'stop') AND session_id NOT IN ('', 'NA') AND msisdn IS NOT NULL
      AND event_epoch BETWEEN 1 AND 253402300799
), totals AS (
    SELECT DISTINCT msisdn, session_id, usage_day,
        max(greatest(input_octets, 0)) OVER so_far AS received, max(greatest(output_octets, 0)) OVER so_far AS sent
    FROM used WINDOW so_far AS (PARTITION BY msisdn, session_id ORDER BY usage_day)
), steps AS (
    SELECT msisdn, usage_day, received - lag(received, 1, 0) OVER own AS input_step,
        sent - lag(sent, 1, 0) OVER own AS output_step
    FROM totals WINDOW own AS (PARTITION BY msisdn, session_id ORDER BY usage_day)
)
SELECT msisdn, usage_day, count(*) AS session_count, try_cast(sum(input_step) AS BIGINT) AS input_used,
    try_cast(sum(output_step) AS BIGINT) AS output_used
FROM steps GROUP BY msisdn, usage_day
"""
