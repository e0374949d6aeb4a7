"""Queries that search, count, validate and convert raw files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.jobs import files as jobs
from logloom.operators import log_merge
from logloom.operators.filters import grep
from logloom.plans import sql_terms as sql
from logloom.plans.workspace import Workspace, with_file_id
from logloom.sinks import numbered_files
from logloom.sinks.text import write_key_value_text
from logloom.sources.archive import restore_modification_times
from logloom.sources.files import FileFilter
from logloom.sources.lines import read_key_value_text, read_lines
from logloom.sources.records import read_delimited_records

LINE_TABLES = ("access_lines", "accounting_lines", "call_lines", "forum_lines")
GATEWAY_ASSIGNMENT = r"\s*Framed-IP-Address\s*=\s*198\.51\.100\.7"
GATEWAY_NETWORK_ACCESS = r"[^,]*,[^,]*,198\.51\.100\.[0-9]+,.*"
GATEWAY_STOP = r".*(= Stop\n.*= 198\.51\.100\.7|= 198\.51\.100\.7\n.*= Stop)(\n.*)?"
SOUTHERN_ACCESS_FILES = r"access/south/.*\.csv(\.gz|\.bz2)?"
SEARCH_DAY = date(2024, 8, 1)
MAX_LINE_BYTES = 1024
EMPTY_LINE = "\n\n"


def grep_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounting log lines that fully match the shared gateway's IP address assignment."""
    lines = read_lines(spark, Workspace(spark, data_dir).restore("accounting_lines"))
    return with_file_id(grep(lines, "line", GATEWAY_ASSIGNMENT)).toDF(
        "file_id", "line_text"
    )


GREP_LINES_SQL = r"""
SELECT file_id, line_text FROM accounting_lines
WHERE regexp_full_match(line_text, '[[:space:]]*Framed-IP-Address[[:space:]]*=[[:space:]]*198\.51\.100\.7')
"""


def grep_files_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct access lines from the gateway network, separately for files newer and older than a week."""
    workspace = Workspace(spark, data_dir)
    landing_dir = workspace.restore_listed(workspace.listing_by_id(), "access_lines")
    restore_modification_times(workspace.listing_by_id(), landing_dir)

    def grep_by_age(age_filter: str, **age_limit: int) -> DataFrame:
        result = jobs.grep(
            spark,
            landing_dir,
            workspace.folder(),
            GATEWAY_NETWORK_ACCESS,
            today=SEARCH_DAY,
            **age_limit,
        )
        return result.rows.select(
            F.lit(age_filter).alias("age_filter"), F.col("line").alias("line_text")
        )

    return grep_by_age("newer", newer_than_days=7).union(
        grep_by_age("older", older_than_days=7)
    )


GREP_FILES_BY_AGE_SQL = f"""
SELECT DISTINCT CASE WHEN age < 7 THEN 'newer' ELSE 'older' END AS age_filter, line_text
FROM access_lines JOIN (SELECT file_id, DATE '2024-08-01' - modified_at::DATE AS age FROM log_files) USING (file_id)
WHERE age <> 7 AND regexp_full_match(line_text, '{GATEWAY_NETWORK_ACCESS}')
"""


def files_matching_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the southern region's access files, pruning by path so that no other file is opened."""
    workspace = Workspace(spark, data_dir)
    landing_dir = workspace.restore_listed(workspace.table("log_files"), "access_lines")
    return read_lines(spark, landing_dir, FileFilter(SOUTHERN_ACCESS_FILES)).toDF(
        "file_path", "line_text"
    )


FILES_MATCHING_PATH_SQL = f"""
SELECT file_path, line_text FROM access_lines JOIN log_files USING (file_id)
WHERE regexp_full_match(file_path, '{SOUTHERN_ACCESS_FILES}')
"""


def compressed_tree_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and bytes of every plain, gzip and bzip2 file, reading the landing directory recursively."""
    workspace = Workspace(spark, data_dir)
    landing_dir = workspace.restore_listed(workspace.table("log_files"), *LINE_TABLES)
    return jobs.summarize_files(spark, landing_dir).rows.withColumnRenamed(
        "file", "file_path"
    )


COMPRESSED_TREE_READ_SQL = """
SELECT file_path, count(*) AS line_count, count(*) FILTER (line_text = '') AS empty_lines,
    sum(strlen(line_text))::BIGINT AS text_bytes, max(strlen(line_text)) AS longest_line
FROM (FROM access_lines UNION ALL FROM accounting_lines UNION ALL FROM call_lines UNION ALL FROM forum_lines)
JOIN log_files USING (file_id) GROUP BY file_path
"""


def line_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the forum exports with its starting byte offset within its file."""
    workspace = Workspace(spark, data_dir)
    offsets = jobs.list_offsets(
        spark, workspace.restore("forum_lines", in_order=True), workspace.folder()
    ).rows
    return with_file_id(offsets).withColumnRenamed("record", "line_text")


LINE_OFFSETS_SQL = """
SELECT file_id,
    (sum(strlen(line_text) + 1) OVER (PARTITION BY file_id ORDER BY line_no) - strlen(line_text) - 1)::BIGINT
        AS byte_offset,
    line_text
FROM forum_lines
"""


def file_first_last_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-empty line and the last line of each access file."""
    landing_dir = Workspace(spark, data_dir).restore("access_lines", in_order=True)
    return with_file_id(jobs.first_last_lines(spark, landing_dir).rows)


FILE_FIRST_LAST_LINE_SQL = """
SELECT file_id, arg_min(line_text, line_no) FILTER (line_text <> '') AS first_line,
    arg_max(line_text, line_no) AS last_line
FROM access_lines GROUP BY file_id
"""


def delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the accounting logs into records delimited by empty lines."""
    logs_dir = Workspace(spark, data_dir).restore("accounting_lines", in_order=True)
    records = read_delimited_records(spark, logs_dir, EMPTY_LINE)
    return with_file_id(records).select("file_id", F.col("record").alias("record_text"))


DELIMITED_RECORDS_SQL = """
WITH files AS (
    SELECT file_id, string_split(string_agg(line_text || chr(10), '' ORDER BY line_no), chr(10) || chr(10)) AS pieces
    FROM accounting_lines GROUP BY file_id
)
SELECT file_id, unnest(CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END) AS record_text FROM files
"""


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the compressed access and accounting logs into ten uncompressed files per feed and read them back."""
    workspace = Workspace(spark, data_dir)

    def merge_feed(feed: str, delimiter: str) -> DataFrame:
        output_dir = workspace.folder()
        jobs.merge_logs(
            spark,
            workspace.restore_compressed(f"{feed}_lines"),
            output_dir,
            feed,
            delimiter,
        )
        merged = numbered_files.read_ordered_records(
            spark, output_dir, delimiter, "sort_position"
        )
        record = F.col("record").alias("record_text")
        return merged.select(
            F.lit(feed).alias("feed"),
            "sort_position",
            "file_no",
            log_merge.sort_key(feed),
            record,
        )

    return merge_feed("access", "\n").union(merge_feed("accounting", EMPTY_LINE))


# File boundaries may vary within limits, so the reference SQL covers every column except ``file_no``.
MERGED_RECORDS_SQL = f"""
WITH records AS (
    SELECT 'access' AS feed, replace(split_part(line_text, ',', 1), '"', '') AS sort_key, line_text AS record_text
    FROM access_lines
    UNION ALL
    SELECT 'accounting', {sql.accounting_attribute("Event-Timestamp")}, regexp_replace(record_text, chr(10) || '$', '')
    FROM ({DELIMITED_RECORDS_SQL})
)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY sort_key NULLS FIRST, record_text) AS sort_position,
    sort_key, record_text
FROM records
"""


def grep_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shared gateway's distinct Stop records by matching a regex against whole raw log records."""
    workspace = Workspace(spark, data_dir)
    logs_dir = workspace.restore("accounting_lines", in_order=True)
    return jobs.grep(
        spark, logs_dir, workspace.folder(), GATEWAY_STOP, delimiter=EMPTY_LINE
    ).rows.toDF("record_text")


GREP_RECORDS_SQL = f"""
SELECT DISTINCT record_text FROM ({DELIMITED_RECORDS_SQL}) WHERE regexp_full_match(record_text, '(?s){GATEWAY_STOP}')
"""


def drop_oversized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access lines shorter than 1024 bytes, including the line terminator."""
    workspace = Workspace(spark, data_dir)
    valid_lines = jobs.drop_oversized(
        spark, workspace.restore("access_lines"), workspace.folder(), MAX_LINE_BYTES
    ).rows
    return with_file_id(valid_lines).toDF("file_id", "line_text")


DROP_OVERSIZED_LINES_SQL = (
    "SELECT file_id, line_text FROM access_lines WHERE strlen(line_text) + 1 < 1024"
)


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each comma-separated token in the raw access files."""
    workspace = Workspace(spark, data_dir)
    return jobs.count_tokens(
        spark, workspace.restore_pooled("access_lines"), workspace.folder()
    ).rows


TOKEN_COUNT_SQL = """
SELECT token, count(*) AS occurrences
FROM (
    SELECT unnest(string_split(rtrim(line_text, ','), ',')) AS token FROM access_lines
    WHERE NOT regexp_full_match(line_text, ',+')
) GROUP BY token
"""


def key_value_text_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the subscribers through tab-separated key-value text, the format passed between chained jobs."""
    workspace = Workspace(spark, data_dir)
    output_dir = workspace.folder()
    write_key_value_text(
        workspace.table("subscribers").select("user_id", "full_name", "birth_date"),
        output_dir,
    )
    return read_key_value_text(spark, output_dir)


KEY_VALUE_TEXT_EXCHANGE_SQL = r"""
SELECT coalesce(user_id::VARCHAR, '') AS key_text,
    regexp_replace(concat(full_name, chr(9), birth_date), '[\r\n]', ' ', 'g') AS value_text
FROM subscribers
"""


def sequence_file_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw access lines to SequenceFiles keyed by stop time and read them back."""
    workspace = Workspace(spark, data_dir)
    return jobs.to_sequence_files(
        spark, workspace.restore_pooled("access_lines"), workspace.folder()
    ).rows


SEQUENCE_FILE_EXCHANGE_SQL = """
SELECT split_part(line_text, ',', 1) AS key_text, line_text AS value_text FROM access_lines
"""


def call_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CDR and SMS feeds into one typed table, including rejected lines and their reject reasons."""
    workspace = Workspace(spark, data_dir)
    return with_file_id(
        jobs.ingest_calls(
            spark,
            *workspace.restore_feeds("call_lines", "cdr", "sms"),
            workspace.folder(),
        ).rows
    )


CALL_RECORDS_INGEST_SQL = f"""
WITH judged AS (
    SELECT file_id, feed, line_text, string_split(line_text, CASE feed WHEN 'cdr' THEN ',' ELSE ';' END) AS fields,
        CASE WHEN len(fields) < 5 THEN 'too_few_fields'
             WHEN ({sql.parse_integer("fields[2]", "INT")}) IS NULL THEN 'bad_type' END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN fields END AS kept
    FROM call_lines JOIN log_files USING (file_id) WHERE feed IN ('cdr', 'sms') AND line_text <> ''
)
SELECT file_id, feed, nullif(kept[1], '') AS record_id, try_cast(kept[2] AS INT) AS record_type,
    nullif(kept[3], '') AS caller, nullif(kept[4], '') AS callee, nullif(kept[5], '') AS status, reject_reason,
    CASE WHEN reject_reason IS NOT NULL THEN line_text END AS raw_line
FROM judged
"""


def call_contact_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phone number's degree, reciprocal contacts and clustering coefficient from raw call records."""
    workspace = Workspace(spark, data_dir)
    return jobs.describe_contacts(
        spark, *workspace.restore_feeds("call_lines", "cdr", "sms"), workspace.folder()
    ).rows


CALL_CONTACT_NETWORK_SQL = f"""
WITH calls AS (
    SELECT DISTINCT caller, callee FROM ({CALL_RECORDS_INGEST_SQL}) WHERE caller <> callee
), contacts AS (
    SELECT here, there, bool_or(called) AS called, count(*) = 2 AS mutual FROM (
        SELECT caller AS here, callee AS there, true AS called FROM calls
        UNION ALL SELECT callee, caller, false FROM calls
    ) GROUP BY here, there
), linked AS (
    SELECT a.here, count(*) AS pairs
    FROM contacts a JOIN contacts b ON a.there = b.here AND b.here < b.there
    JOIN contacts c ON c.here = a.here AND c.there = b.there GROUP BY a.here
)
SELECT here AS phone_number, count(*) AS contact_count, count(*) FILTER (called) AS called_count,
    count(*) FILTER (mutual) AS mutual_count, coalesce(any_value(pairs), 0) AS linked_pairs,
    linked_pairs / nullif(contact_count * (contact_count - 1) / 2, 0) AS linked_share
FROM contacts LEFT JOIN linked USING (here) GROUP BY here
"""


def cdr_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw call detail records by record type, reporting malformed lines as UNKNOWN."""
    (landing_dir,) = Workspace(spark, data_dir).restore_feeds("call_lines", "cdr")
    return jobs.count_record_types(spark, landing_dir).rows


CDR_RECORD_TYPES_SQL = """
SELECT CASE WHEN regexp_matches(line_text, '^[^,]+,[0-9]+,')
            THEN coalesce(nullif(ltrim(split_part(line_text, ',', 2), '0'), ''), '0')
            ELSE 'UNKNOWN' END AS record_type,
    count(*) AS record_count
FROM call_lines JOIN log_files USING (file_id) WHERE feed = 'cdr' GROUP BY record_type
"""


def sms_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SMS records by delivery status, along with the total number of non-SMS records."""
    (landing_dir,) = Workspace(spark, data_dir).restore_feeds("call_lines", "sms")
    return jobs.count_sms_statuses(spark, landing_dir).rows


SMS_STATUS_COUNTS_SQL = f"""
WITH records AS (
    SELECT {sql.parse_integer("split_part(line_text, ';', 2)", "INT")} AS kind, split_part(line_text, ';', 5) AS status
    FROM call_lines JOIN log_files USING (file_id) WHERE feed = 'sms'
)
SELECT status, count(*) AS sms_count, (SELECT count(*) FROM records WHERE kind <> 1) AS non_sms_count
FROM records WHERE kind = 1 AND status <> '' GROUP BY status
"""
