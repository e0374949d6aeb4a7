"""Queries that join subscribers to access records and users to comments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.jobs import joins as jobs
from logloom.plans import sql_terms as sql
from logloom.plans.access import GATEWAY
from logloom.plans.workspace import Workspace

OUTER_JOIN_TYPES = ("leftouter", "rightouter", "fullouter", "anti")


def _run_gateway_join(spark: SparkSession, data_dir: str, join_type: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    input_paths = ws.input("subscribers"), ws.input("access_records")
    return jobs.join_by_address(
        spark, *input_paths, ws.folder(), join_type, GATEWAY
    ).rows


def _gateway_join_sql(kind: str) -> str:
    return f"""
    SELECT * FROM subscribers {kind} JOIN (FROM access_records WHERE client_ip = '{GATEWAY}') ON user_id = called_st_id
    """


def subscriber_access_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join subscribers to the access records from the shared gateway."""
    return _run_gateway_join(spark, data_dir, "inner")


SUBSCRIBER_ACCESS_INNER_SQL = _gateway_join_sql("INNER")


def subscriber_access_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join subscribers to the access records from the shared gateway."""
    return _run_gateway_join(spark, data_dir, "leftouter")


SUBSCRIBER_ACCESS_LEFT_SQL = _gateway_join_sql("LEFT")


def subscriber_access_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join subscribers to the access records from the shared gateway."""
    return _run_gateway_join(spark, data_dir, "rightouter")


SUBSCRIBER_ACCESS_RIGHT_SQL = _gateway_join_sql("RIGHT")


def subscriber_access_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join subscribers to the access records from the shared gateway."""
    return _run_gateway_join(spark, data_dir, "fullouter")


SUBSCRIBER_ACCESS_FULL_SQL = _gateway_join_sql("FULL")


def subscriber_access_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers who never used the shared gateway, and gateway access records with no matching subscriber."""
    return _run_gateway_join(spark, data_dir, "anti")


SUBSCRIBER_ACCESS_UNMATCHED_SQL = (
    _gateway_join_sql("FULL") + "WHERE row_no IS NULL OR client_ip IS NULL"
)


def _join_older_subscribers(
    spark: SparkSession, data_dir: str, join_type: str
) -> DataFrame:
    ws = Workspace(spark, data_dir)
    input_paths = ws.input("subscribers"), ws.input("access_records")
    return jobs.join_born_before(
        spark, *input_paths, ws.folder("filter"), ws.folder(), 1980, join_type
    ).rows


def older_subscriber_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join subscribers born before 1980 to access records, pre-filtered with a Bloom filter on the join key."""
    return _join_older_subscribers(spark, data_dir, "inner")


OLDER_SUBSCRIBER_ACCESS_SQL = r"""
SELECT * FROM subscribers JOIN access_records ON user_id = called_st_id
WHERE regexp_matches(birth_date, '^\d{4}-') AND birth_date[:4] < '1980'
"""


def older_subscriber_access_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the left, right, full and anti joins of subscribers born before 1980 to all access records.

    The ``join_type`` column identifies the join that produced each row.
    """
    joined_dfs = (
        _join_older_subscribers(spark, data_dir, how) for how in OUTER_JOIN_TYPES
    )
    labelled_dfs = (
        df.select(F.lit(how).alias("join_type"), "*")
        for how, df in zip(OUTER_JOIN_TYPES, joined_dfs)
    )
    return reduce(DataFrame.union, labelled_dfs)


OLDER_SUBSCRIBER_ACCESS_OUTER_SQL = r"""
WITH both_sides AS (
    FROM (FROM subscribers WHERE regexp_matches(birth_date, '^\d{4}-') AND birth_date[:4] < '1980')
    FULL JOIN (SELECT *, true AS is_access FROM access_records) ON user_id = called_st_id
)
SELECT * EXCLUDE (is_access) FROM (
    SELECT 'leftouter' AS join_type, * FROM both_sides WHERE row_no IS NOT NULL
    UNION ALL SELECT 'rightouter', * FROM both_sides WHERE is_access
    UNION ALL SELECT 'fullouter', * FROM both_sides
    UNION ALL SELECT 'anti', * FROM both_sides WHERE row_no IS NULL OR is_access IS NULL
)
"""


def _enrich_accesses(spark: SparkSession, data_dir: str, join_type: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    input_paths = ws.input("subscribers"), ws.input("access_records")
    return jobs.enrich_access(spark, *input_paths, ws.folder(), join_type).rows


def _enrich_accesses_sql(kind: str) -> str:
    return f"""
    SELECT * FROM (SELECT DISTINCT * FROM access_records)
    {kind} JOIN {sql.LATEST_SUBSCRIBERS} ON user_id = called_st_id AND user_id >= 0
    """


def access_enrich_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich deduplicated access records with the latest subscriber details, dropping unmatched records."""
    return _enrich_accesses(spark, data_dir, "inner")


ACCESS_ENRICH_KNOWN_SQL = _enrich_accesses_sql("INNER")


def access_enrich_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich deduplicated access records with the latest subscriber details, keeping unmatched records."""
    return _enrich_accesses(spark, data_dir, "leftouter")


ACCESS_ENRICH_ALL_SQL = _enrich_accesses_sql("LEFT")


def co_partition_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-partition subscribers and access records into ten sorted buckets and return each subscriber ID's bucket."""
    ws = Workspace(spark, data_dir)
    subscriber_paths = ws.input("subscribers"), ws.folder("subscribers")
    return jobs.co_partition(
        spark, *subscriber_paths, ws.input("access_records"), ws.folder("access")
    ).rows


CO_PARTITION_BY_SUBSCRIBER_SQL = """
SELECT side, subscriber_id, count(*) AS row_count, ((subscriber_id % 10 + 10) % 10)::INT AS bucket_no
FROM (
    SELECT 'subscribers' AS side, user_id AS subscriber_id FROM subscribers
    UNION ALL
    SELECT 'access', called_st_id FROM access_records
) WHERE subscriber_id IS NOT NULL GROUP BY side, subscriber_id
"""


def _run_prepared_join(spark: SparkSession, data_dir: str, join_type: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    users_path = ws.folder("users")
    comments_path = ws.folder("comments")
    jobs.prepare_user_comments(
        spark,
        ws.input("forum_users"),
        users_path,
        ws.input("forum_comments"),
        comments_path,
    )
    return jobs.join_user_comments(
        spark, users_path, comments_path, ws.folder(), join_type
    ).rows


def user_comments_prepared_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join forum users to their comments, using pre-bucketed inputs to avoid a shuffle."""
    return _run_prepared_join(spark, data_dir, "inner").drop("user_known")


USER_COMMENTS_PREPARED_INNER_SQL = (
    "SELECT * FROM forum_users JOIN forum_comments USING (user_id)"
)


def user_comments_prepared_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the pre-bucketed inputs, keeping users with no comments and comments from unknown users."""
    return _run_prepared_join(spark, data_dir, "outer")


USER_COMMENTS_PREPARED_OUTER_SQL = """
SELECT coalesce(u.user_id, c.user_id) AS user_id, u.user_id IS NOT NULL AS user_known,
    u.* EXCLUDE (user_id), c.* EXCLUDE (user_id)
FROM forum_users u FULL JOIN forum_comments c ON u.user_id = c.user_id
"""
