"""Queries that replay historical data through a streaming job in micro-batches and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.plans import sql_terms as sql
from logloom.plans.access import GATEWAY
from logloom.plans.accounting import SESSION_PAIRING_SQL
from logloom.plans.files import SMS_STATUS_COUNTS_SQL
from logloom.plans.workspace import Workspace
from logloom.streaming import access, accounting, calls, forum, replay
from logloom.streaming.runner import StreamConfig

BATCHES = 3


def _replay_files(ws: Workspace, landing: str) -> StreamConfig:
    return replay.build_replay_config(
        ws.spark, landing, ws.folder("checkpoint"), BATCHES
    )


def _replay_table(
    ws: Workspace, table_name: str, order: str
) -> tuple[str, StreamConfig]:
    landing = ws.folder("landing")
    replay.write_replay_files(ws.table(table_name), order, landing, BATCHES)
    return landing, _replay_files(ws, landing)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of completed sessions, updated incrementally as accounting events arrive."""
    ws = Workspace(spark, data_dir)
    landing, config = _replay_table(ws, "accounting_events", "received_at")
    return accounting.stream_sessions(spark, landing, ws.folder(), config).rows


STREAM_SESSIONS_SQL = SESSION_PAIRING_SQL


def stream_open_session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sessions with no stop event received within 24 hours of the start event."""
    ws = Workspace(spark, data_dir)
    landing, config = _replay_table(ws, "accounting_events", "received_at")
    return accounting.alert_open_sessions(spark, landing, ws.folder(), config).rows


STREAM_OPEN_SESSION_ALERTS_SQL = """
WITH opened AS (
    SELECT session_id, received_at AS opened_at, hostname, msisdn FROM accounting_events
    WHERE lower(status) = 'start' AND session_id NOT IN ('', 'NA')
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at, event_id) = 1
)
SELECT * FROM opened
WHERE opened_at + INTERVAL 24 HOURS < (SELECT max(received_at) FROM accounting_events) AND NOT EXISTS (
    FROM accounting_events e
    WHERE e.session_id = opened.session_id AND lower(status) = 'stop' AND received_at <= opened_at + INTERVAL 24 HOURS
)
"""


def stream_access_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest access files as they arrive and return the deduplicated lines, each either parsed or rejected."""
    ws = Workspace(spark, data_dir)
    landing = ws.restore("access_lines")
    result = access.stream_access_files(
        spark, landing, ws.folder(), _replay_files(ws, landing)
    )
    return result.rows.withColumnRenamed("line", "line_text")


STREAM_ACCESS_INGEST_SQL = (
    f"SELECT DISTINCT * EXCLUDE (file_id) FROM {sql.TYPED_ACCESS_LINES}"
)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate access counts and traffic by hour and access point. Some records arrive weeks late."""
    ws = Workspace(spark, data_dir)
    landing, config = _replay_table(ws, "access_records", "load_day")
    return access.stream_traffic(spark, landing, ws.folder(), config).rows


STREAM_HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', stopped) AS hour_start, coalesce(access_unit, '') AS access_unit, count(*) AS accesses,
    sum(greatest(input_bytes, 0))::BIGINT AS input_total, sum(greatest(output_bytes, 0))::BIGINT AS output_total
FROM (SELECT *, {sql.parse_access_time("stop_time")} AS stopped FROM access_records) WHERE stopped IS NOT NULL GROUP BY ALL
"""


def stream_watched_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access records from the shared gateway, enriched with subscriber details."""
    ws = Workspace(spark, data_dir)
    landing, config = _replay_table(ws, "access_records", "load_day")
    return access.monitor_ip_address(
        spark, landing, ws.input("subscribers"), ws.folder(), GATEWAY, config
    ).rows


STREAM_WATCHED_ADDRESS_SQL = f"""
SELECT * EXCLUDE (user_id) FROM access_records LEFT JOIN {sql.LATEST_SUBSCRIBERS} ON user_id = called_st_id
WHERE client_ip = '{GATEWAY}'
"""


def stream_sms_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running SMS counts and shares by delivery status, updated as call record files arrive."""
    ws = Workspace(spark, data_dir)
    (landing,) = ws.restore_feeds("call_lines", "sms")
    return calls.stream_sms_counts(
        spark, landing, ws.folder(), _replay_files(ws, landing)
    ).rows


STREAM_SMS_STATUS_SQL = f"""
SELECT status, sms_count, sms_count / sum(sms_count) OVER () AS sms_share FROM ({SMS_STATUS_COUNTS_SQL})
"""


def stream_user_comment_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each user's first and last comment time and comment count, ignoring duplicates."""
    ws = Workspace(spark, data_dir)
    landing, config = _replay_table(ws, "forum_comments", "creation_date")
    return forum.stream_comment_spans(spark, landing, ws.folder(), config).rows


STREAM_USER_COMMENT_SPAN_SQL = f"""
SELECT user_id, min(created) AS first_at, max(created) AS last_at, count(DISTINCT comment_id) AS comment_count
FROM (SELECT *, {sql.parse_forum_time("creation_date")} AS created FROM forum_comments)
WHERE user_id IS NOT NULL AND created IS NOT NULL GROUP BY user_id
"""
