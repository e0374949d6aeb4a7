"""Queries that ingest, partition, export and aggregate internet access records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.jobs import access as jobs
from logloom.operators import access
from logloom.plans import sql_terms as sql
from logloom.plans.workspace import Workspace, with_file_id
from logloom.sources.datasets import read_table, table_path
from logloom.sources.files import with_output_row_numbers

GATEWAY = "198.51.100.7"
PROFILE_RANGE = ("20240705000000", "20240725235959")
HALVES_OF_JULY = (
    ("20240701000000", "20240715235959"),
    ("20240716000000", "20240731235959"),
)
SEED = 42


def _read_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_records")


def access_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw access files into a typed table, including rejected lines and their reject reasons."""
    ws = Workspace(spark, data_dir)
    return with_file_id(
        jobs.ingest_access(spark, ws.restore("access_lines"), ws.folder()).rows
    )


ACCESS_CSV_INGEST_SQL = f"""
SELECT * EXCLUDE (line_text), CASE WHEN reject_reason IS NOT NULL THEN line_text END AS raw_line
FROM {sql.TYPED_ACCESS_LINES}
"""


def access_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly landed files into the access archive, marking each row as updated, inserted or kept."""
    ws = Workspace(spark, data_dir)
    landing_dir = ws.restore("access_lines", in_order=True)
    archive_dir = ws.folder("archive")
    rejects_dir = ws.folder("rejects")
    return jobs.upsert_access(
        spark, landing_dir, archive_dir, rejects_dir, ws.input("access_records")
    ).rows


ACCESS_ARCHIVE_UPSERT_SQL = f"""
WITH changes AS (
    SELECT {sql.parse_access_fields("fields")} FROM {sql.CSV_LINES} WHERE len(fields) = 10 AND fields[9] <> ''
    QUALIFY row_number() OVER (PARTITION BY fields[9] ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT *, CASE WHEN session_id IN (SELECT session_id FROM access_records) THEN 'updated' ELSE 'inserted' END
    AS change_kind
FROM changes
UNION ALL
SELECT *, 'kept' FROM access_records ANTI JOIN changes USING (session_id)
"""


def ip_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared gateway's accesses per hour of day from 5 to 25 July 2024, using the raw access files."""
    ws = Workspace(spark, data_dir)
    output_dir = ws.folder()
    landing_dir = ws.restore_pooled("access_lines")
    return jobs.profile_address(
        spark, output_dir, landing_dir, GATEWAY, *PROFILE_RANGE
    ).rows


IP_HOURLY_PROFILE_SQL = f"""
SELECT strftime(stop_time, '%H') AS hour_of_day, count(*) AS accesses FROM {sql.TYPED_ACCESS_LINES}
WHERE client_ip = '{GATEWAY}' AND stop_time BETWEEN '2024-07-05' AND '2024-07-25 23:59:59' GROUP BY hour_of_day
"""


def hourly_counts_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the gateway's accesses per hour of day from the SequenceFiles of two runs, one per half of July 2024."""
    ws = Workspace(spark, data_dir)
    output_dir = ws.folder()
    landing_dir = ws.restore_pooled("access_lines")
    df1, df2 = (
        jobs.profile_address(spark, output_dir, landing_dir, GATEWAY, *half).rows
        for half in HALVES_OF_JULY
    )
    totals = F.sum("accesses").alias("accesses"), F.count("*").cast("int").alias(
        "run_count"
    )
    return df1.union(df2).groupBy("hour_of_day").agg(*totals)


HOURLY_COUNTS_EXCHANGE_SQL = f"""
SELECT strftime(stop_time, '%H') AS hour_of_day, count(*) AS accesses,
    count(DISTINCT day(stop_time) <= 15)::INT AS run_count
FROM {sql.TYPED_ACCESS_LINES}
WHERE client_ip = '{GATEWAY}' AND stop_time BETWEEN '2024-07-01' AND '2024-07-31 23:59:59' GROUP BY hour_of_day
"""


def access_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accesses by the month of their stop time."""
    return jobs.count_by_month(spark, table_path(data_dir, "access_records")).rows


ACCESS_BY_MONTH_SQL = f"""
SELECT stop_time[:6] AS stop_month, count(*) AS accesses FROM access_records
WHERE {sql.parse_access_time("stop_time")} IS NOT NULL GROUP BY stop_month
"""


def access_point_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accesses partitioned by access point and return the record and subscriber counts per partition."""
    ws = Workspace(spark, data_dir)
    return jobs.bin_by_access_point(
        spark, ws.input("access_records"), ws.folder()
    ).report.drop("access_point")


ACCESS_POINT_BINS_SQL = """
SELECT nullif(access_unit, '') AS access_unit, count(*) AS record_count,
    count(DISTINCT called_st_id) AS subscriber_count
FROM access_records GROUP BY nullif(access_unit, '')
"""


def access_total_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Globally sort accesses by stop time into ten files and return each row with its output position."""
    ws = Workspace(spark, data_dir)
    sorted_df = jobs.sort_access(spark, ws.input("access_records"), ws.folder()).rows
    return with_output_row_numbers(sorted_df, "sort_position")


def access_anonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the IP address and access point, shuffle rows into ten files and return each with its output position."""
    ws = Workspace(spark, data_dir)
    anonymized_df = jobs.anonymize_access(
        spark, ws.input("access_records"), ws.folder(), SEED
    ).rows
    return with_output_row_numbers(anonymized_df, "output_position")


def access_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a simple random sample of 0.5% of the accesses."""
    ws = Workspace(spark, data_dir)
    return jobs.sample_access(
        spark, ws.input("access_records"), ws.folder(), 0.5, SEED
    ).rows


def monthly_usage_by_birth_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accesses, subscribers and traffic by month and subscriber birth decade."""
    return access.aggregate_usage_by_birth_decade(
        _read_accesses(spark, data_dir), read_table(spark, data_dir, "subscribers")
    )


MONTHLY_USAGE_BY_BIRTH_DECADE_SQL = rf"""
SELECT stop_time[:6] AS stop_month,
    CASE WHEN regexp_matches(birth_date, '^\d\d\d\d-') THEN birth_date[:3]::INT * 10 ELSE -1 END AS birth_decade,
    count(*) AS accesses, count(DISTINCT called_st_id) AS subscriber_count,
    sum(greatest(input_bytes, 0))::BIGINT AS input_total, sum(greatest(output_bytes, 0))::BIGINT AS output_total
FROM (SELECT DISTINCT * FROM access_records) LEFT JOIN {sql.LATEST_SUBSCRIBERS} ON user_id = called_st_id
WHERE {sql.parse_access_time("stop_time")} IS NOT NULL GROUP BY stop_month, birth_decade
"""


def top_subscribers_per_access_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten subscribers by traffic for each access point."""
    return access.top_subscribers_by_traffic(
        _read_accesses(spark, data_dir), read_table(spark, data_dir, "subscribers")
    )


TOP_SUBSCRIBERS_PER_ACCESS_POINT_SQL = f"""
WITH totals AS (
    SELECT access_unit, called_st_id, sum(greatest(input_bytes, 0) + greatest(output_bytes, 0))::BIGINT AS total_bytes
    FROM (SELECT DISTINCT * FROM access_records) WHERE access_unit <> '' AND called_st_id IS NOT NULL GROUP BY ALL
)
SELECT access_unit,
    (row_number() OVER (PARTITION BY access_unit ORDER BY total_bytes DESC, called_st_id))::INT AS place,
    called_st_id, full_name, total_bytes
FROM totals LEFT JOIN {sql.LATEST_SUBSCRIBERS} ON user_id = called_st_id QUALIFY place <= 10
"""


def peak_concurrent_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent accesses per access server and the time it was first reached."""
    return access.compute_peak_concurrency(_read_accesses(spark, data_dir))


PEAK_CONCURRENT_ACCESS_SQL = f"""
WITH spans AS (
    SELECT hostname, {sql.parse_access_time("start_time")} AS opened, {sql.parse_access_time("stop_time")} AS closed
    FROM (SELECT DISTINCT * FROM access_records) WHERE hostname IS NOT NULL AND opened < closed
), levels AS (
    SELECT hostname, moment, sum(change) OVER (PARTITION BY hostname ORDER BY moment) AS open
    FROM (SELECT hostname, opened AS moment, 1 AS change FROM spans UNION ALL SELECT hostname, closed, -1 FROM spans)
)
SELECT hostname, count(*) // 2 AS accesses, max(open)::BIGINT AS peak_open,
    first(moment ORDER BY open DESC, moment) AS peak_at
FROM levels GROUP BY hostname
"""


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers into connected components, linking those who share an IP address."""
    return access.address_groups(_read_accesses(spark, data_dir))


SHARED_ADDRESS_GROUPS_SQL = """
WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT DISTINCT called_st_id, client_ip FROM access_records WHERE called_st_id IS NOT NULL AND client_ip <> ''
    ) QUALIFY count(*) OVER (PARTITION BY client_ip) <= 20
), links AS (
    SELECT DISTINCT a.called_st_id AS one, b.called_st_id AS other FROM uses a JOIN uses b USING (client_ip)
), reached(called_st_id, origin) AS (
    SELECT DISTINCT called_st_id, called_st_id FROM access_records WHERE called_st_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON called_st_id = one WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT called_st_id, min(origin) AS group_id FROM reached GROUP BY called_st_id)
"""


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscribers per day, per month and overall from persisted daily sketches."""
    ws = Workspace(spark, data_dir)
    return jobs.summarize_days(
        spark, ws.input("access_records"), ws.folder("summaries"), "archive"
    ).rows


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that account for at least 0.5% of all accesses, such as shared gateways."""
    return jobs.find_frequent_addresses(
        spark, table_path(data_dir, "access_records"), 0.005, 0.001
    ).rows


def subscriber_habit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each regular subscriber to one of four clusters by daily usage pattern."""
    ws = Workspace(spark, data_dir)
    return jobs.cluster_habits(
        spark, ws.input("access_records"), ws.folder("patterns"), ws.folder(), SEED
    ).rows


def subscriber_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's accesses into visits, which end after more than 30 minutes of inactivity."""
    return access.sessionize_visits(_read_accesses(spark, data_dir))


SUBSCRIBER_VISITS_SQL = f"""
WITH spans AS (
    SELECT *, {sql.parse_access_time("start_time")} AS began, {sql.parse_access_time("stop_time")} AS ended
    FROM (SELECT DISTINCT * FROM access_records) WHERE called_st_id IS NOT NULL AND began <= ended
), marked AS (
    SELECT *, began - INTERVAL 1800 SECONDS <= max(ended) OVER (
        PARTITION BY called_st_id ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS goes_on
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY called_st_id ORDER BY began) AS visit_no
    FROM marked
)
SELECT called_st_id, visit_no, min(began) AS visit_start, max(ended) AS visit_stop, count(*) AS accesses,
    sum(greatest(input_bytes, 0))::BIGINT AS input_total, sum(greatest(output_bytes, 0))::BIGINT AS output_total
FROM numbered GROUP BY called_st_id, visit_no
"""
