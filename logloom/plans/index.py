"""Queries that build inverted indexes over raw files and run lookups against them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.jobs import index as jobs
from logloom.plans import sql_terms as sql
from logloom.plans.files import DELIMITED_RECORDS_SQL, EMPTY_LINE
from logloom.plans.workspace import Workspace, with_file_id
from logloom.sources.archive import encode_file_name, restore_modification_times

ADDRESS_FIELD = 2
SUBSCRIBER_FIELD = 7
BLOCK_SIZE = 4096
RARE_ADDRESS = "203.0.113.77"
FETCHED_ADDRESSES = (RARE_ADDRESS, "198.51.100.7", "203.0.113.250")
FLEET_ACCOUNT = "5000000000"
NUMBER_ATTRIBUTE = "Calling-Station-Id"
REQUESTED_NUMBERS = ("999000000028", "999000000000", "999999999999")

# The initial index build time, and the file retention cutoff at refresh time.
INDEXED_AT = "2024-07-20 00:00:00"
KEPT_FROM = "2024-07-05 00:00:00"

_ENTRIES = f"(SELECT DISTINCT fields[3] AS index_value, file_id FROM {sql.CSV_LINES} WHERE fields[3] <> '')"


def _restore_and_index_files(
    ws: Workspace, block_size: int | None = None
) -> tuple[str, str, DataFrame]:
    """Restore the access files and index them by client IP. Return the landing path, index path and index entries."""
    landing = ws.restore("access_lines", in_order=bool(block_size))
    index = ws.folder("index")
    return (
        landing,
        index,
        with_file_id(
            jobs.rebuild_index(ws.spark, landing, index, ADDRESS_FIELD, block_size).rows
        ),
    )


def index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index and return each client IP with the files that contain it."""
    _, _, entries_df = _restore_and_index_files(Workspace(spark, data_dir))
    return entries_df.groupBy("index_value").agg(
        F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        F.count("*").alias("file_count"),
    )


INDEX_REBUILD_SQL = f"""
SELECT index_value, list(file_id ORDER BY file_id) AS file_ids, count(*) AS file_count
FROM {_ENTRIES} GROUP BY index_value
"""


def index_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client IP with the 4096-byte file blocks in which its lines start."""
    return _restore_and_index_files(Workspace(spark, data_dir), BLOCK_SIZE)[2]


INDEX_BY_BLOCK_SQL = f"""
SELECT DISTINCT fields[3] AS index_value, file_id, ((line_end - strlen(line_text) - 1) // 4096)::BIGINT AS block_no
FROM (
    SELECT *, sum(strlen(line_text) + 1) OVER (PARTITION BY file_id ORDER BY line_no) AS line_end FROM {sql.CSV_LINES}
) WHERE fields[3] <> ''
"""


def index_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that contain each of three IP addresses, using only the persisted index."""
    ws = Workspace(spark, data_dir)
    _, index, _ = _restore_and_index_files(ws)
    return with_file_id(
        jobs.fetch_locations(spark, index, ws.folder(), FETCHED_ADDRESSES).rows
    )


INDEX_FETCH_SQL = f"SELECT * FROM {_ENTRIES} WHERE index_value IN {FETCHED_ADDRESSES}"


def _look_up_rare_address(ws: Workspace, block_size: int | None = None) -> DataFrame:
    landing, index, _ = _restore_and_index_files(ws, block_size)
    result = jobs.indexed_lookup(
        ws.spark, landing, index, ws.folder(), ADDRESS_FIELD, RARE_ADDRESS
    )
    return result.rows.toDF("line_text")


def indexed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw lines for a rare IP address, using the index to prune files."""
    return _look_up_rare_address(Workspace(spark, data_dir))


INDEXED_LOOKUP_SQL = (
    f"SELECT DISTINCT line_text FROM {sql.CSV_LINES} WHERE fields[3] = '{RARE_ADDRESS}'"
)


def block_indexed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same lines as :func:`indexed_lookup`, using a block index to read only the matching blocks."""
    return _look_up_rare_address(Workspace(spark, data_dir), BLOCK_SIZE)


BLOCK_INDEXED_LOOKUP_SQL = INDEXED_LOOKUP_SQL


def indexed_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw accounting records for three subscriber numbers, using an index to prune files."""
    ws = Workspace(spark, data_dir)
    landing = ws.restore("accounting_lines", in_order=True)
    index = ws.folder("index")
    output = ws.folder()
    jobs.index_records(spark, landing, index, EMPTY_LINE, NUMBER_ATTRIBUTE)

    def fetch_records(msisdn: str) -> DataFrame:
        result = jobs.look_up_records(
            spark, landing, index, output, EMPTY_LINE, NUMBER_ATTRIBUTE, msisdn
        )
        return result.rows.select(
            F.lit(msisdn).alias("index_value"), F.col("record").alias("record_text")
        )

    return reduce(DataFrame.union, map(fetch_records, REQUESTED_NUMBERS))


INDEXED_RECORD_LOOKUP_SQL = rf"""
SELECT DISTINCT * FROM (
    SELECT regexp_replace(
        regexp_extract_all(record_text, '(?m)^[ \t\v\f]*Calling-Station-Id[ \t\v\f]*=(.*)$', 1)[-1],
        '[[:space:]]', '', 'g'
    ) AS index_value, record_text
    FROM ({DELIMITED_RECORDS_SQL})
) WHERE index_value IN {REQUESTED_NUMBERS}
"""


def scan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw lines for the fleet account, using a full scan instead of an index."""
    ws = Workspace(spark, data_dir)
    result = jobs.scan_lookup(
        spark, ws.restore("access_lines"), ws.folder(), SUBSCRIBER_FIELD, FLEET_ACCOUNT
    )
    return result.rows.toDF("line_text")


SCAN_LOOKUP_SQL = f"SELECT DISTINCT line_text FROM {sql.CSV_LINES} WHERE fields[8] = '{FLEET_ACCOUNT}'"


def index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index entries that an incremental refresh adds, removes and keeps as files arrive and expire.

    The landing directory is restored as of build time and as of refresh time. Files present in both are not re-read.
    """
    ws = Workspace(spark, data_dir)
    index = ws.folder("index")
    modified_at = F.col("modified_at")

    def restore_landing_dir(predicate: Column) -> str:
        listing_df = (
            ws.table("log_files")
            .filter(predicate)
            .withColumn("file_path", encode_file_name())
        )
        landing = ws.restore_listed(listing_df, "access_lines")
        restore_modification_times(listing_df, landing)
        return landing

    jobs.rebuild_index(
        spark, restore_landing_dir(modified_at < INDEXED_AT), index, ADDRESS_FIELD
    )
    return with_file_id(
        jobs.refresh_index(
            spark, restore_landing_dir(modified_at >= KEPT_FROM), index
        ).rows
    )


INDEX_REFRESH_SQL = f"""
SELECT index_value, file_id,
    CASE WHEN modified_at < '{KEPT_FROM}' THEN 'removed' WHEN modified_at < '{INDEXED_AT}' THEN 'kept' ELSE 'added' END
        AS change_kind
FROM {_ENTRIES} JOIN log_files USING (file_id)
"""
