"""Jobs that join subscribers to access records and users to comments."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import extract_leading_year
from logloom.jobs import Outcome
from logloom.operators import joins
from logloom.operators.access import get_latest_subscribers
from logloom.operators.bloom import BloomFilter
from logloom.operators.prepared_join import join_prepared, prepare_join
from logloom.sinks import write_table
from logloom.sinks.bins import write_modulo_buckets
from logloom.sinks.text import write_csv
from logloom.sources.datasets import read_access_records, read_forum, read_subscribers
from logloom.storage import scratch_scope


@scratch_scope()
def join_by_address(
    spark: SparkSession,
    subscribers_path: str,
    access_path: str,
    output_path: str,
    join_type: str,
    address: str,
) -> Outcome:
    """Join all subscribers to the access records from one IP address, and write CSV with unmatched sides left empty.

    join_type is case-insensitive: inner, leftouter, rightouter, fullouter, or anti (unmatched rows from both sides).
    """
    how = joins.normalize_join_type(join_type)
    access_df = read_access_records(spark, access_path).filter(
        F.col("client_ip") == address
    )
    joined_df = joins.join(
        read_subscribers(spark, subscribers_path),
        access_df,
        "user_id",
        "called_st_id",
        how,
    )
    return Outcome(write_csv(joined_df, output_path))


@scratch_scope()
def join_born_before(
    spark: SparkSession,
    subscribers_path: str,
    access_path: str,
    filter_path: str,
    output_path: str,
    year: int,
    join_type: str,
    expected_members: int | None = None,
    false_positive_rate: float = 0.01,
) -> Outcome:
    """Join subscribers born before a given year to their access records, and write CSV.

    A Bloom filter of their IDs drops most non-matching access records before the shuffle, and is saved for reuse.
    Its size affects only performance. By default it is sized for the exact number of IDs.
    """
    how = joins.normalize_join_type(join_type)
    subscribers = read_subscribers(spark, subscribers_path).filter(
        extract_leading_year("birth_date") < year
    )
    bloom_filter = BloomFilter.build(
        subscribers, "user_id", expected_members, false_positive_rate
    ).save(filter_path)
    joined_df = joins.bloom_join(
        subscribers,
        read_access_records(spark, access_path),
        "user_id",
        "called_st_id",
        how,
        bloom_filter,
    )
    return Outcome(
        write_csv(joined_df, output_path),
        {"bit_count": bloom_filter.bit_count, "hash_count": bloom_filter.hash_count},
    )


@scratch_scope()
def enrich_access(
    spark: SparkSession,
    subscribers_path: str,
    access_path: str,
    output_path: str,
    join_type: str,
) -> Outcome:
    """Enrich each distinct access record with the subscriber's latest details, and write CSV.

    An inner join drops records with no matching subscriber, and leftouter keeps them. Negative IDs never match.
    """
    latest_subscribers = get_latest_subscribers(
        read_subscribers(spark, subscribers_path).filter(F.col("user_id") >= 0)
    )
    enriched_df = joins.enrich(
        read_access_records(spark, access_path),
        latest_subscribers,
        "called_st_id",
        "user_id",
        join_type,
    )
    return Outcome(write_csv(enriched_df, output_path))


@scratch_scope()
def co_partition(
    spark: SparkSession,
    subscribers_path: str,
    subscribers_output: str,
    access_path: str,
    access_output: str,
    buckets: int = 10,
) -> Outcome:
    """Co-partition subscribers and access records by subscriber ID modulo the bucket count, sorted by that ID.

    The result has the row count and bucket number for each ID on each side.
    """
    sides = {
        "subscribers": (
            read_subscribers(spark, subscribers_path),
            "user_id",
            subscribers_output,
        ),
        "access": (
            read_access_records(spark, access_path),
            "called_st_id",
            access_output,
        ),
    }
    subscriber_counts, access_counts = (
        write_modulo_buckets(df, key, path, buckets)
        .groupBy(key, "bucket_no")
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(side).alias("side"),
            F.col(key).alias("subscriber_id"),
            "row_count",
            "bucket_no",
        )
        for side, (df, key, path) in sides.items()
    )
    return Outcome(subscriber_counts.union(access_counts))


def prepare_user_comments(
    spark: SparkSession,
    users_path: str,
    users_output: str,
    comments_path: str,
    comments_output: str,
    buckets: int = 10,
) -> Outcome:
    """Write users and comments bucketed and sorted by user ID, so they can be joined without a shuffle."""
    users = read_forum(spark, users_path, "users")
    users = users.select(
        "user_id", F.lit(True).alias("user_known"), *users.drop("user_id").columns
    )
    comments = read_forum(spark, comments_path, "comments")
    prepare_join(
        users, comments, "user_id", "user_id", users_output, comments_output, buckets
    )
    return Outcome()


def join_user_comments(
    spark: SparkSession,
    users_path: str,
    comments_path: str,
    output_path: str,
    join_type: str,
) -> Outcome:
    """Join pre-bucketed users and comments, and write Parquet. join_type is inner or outer."""
    joined_df = join_prepared(spark, users_path, comments_path, join_type).fillna(
        {"user_known": False}
    )
    return Outcome(write_table(joined_df, output_path))
