"""Jobs that ingest forum XML exports and write XML output."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.counters import Counters
from logloom.functions.times import format_forum_time, parse_forum_time
from logloom.functions.xml import has_invalid_xml_chars
from logloom.jobs import Outcome
from logloom.operators import forum
from logloom.operators.aggregates import distinct_values, get_latest_per_key
from logloom.operators.joins import upsert_with_change_type
from logloom.operators.nesting import PAGE_SIZE
from logloom.operators.ordering import shuffle_rows
from logloom.sinks import require_paths_absent, write_table
from logloom.sinks.keyed_table import KeyedTable
from logloom.sinks.text import write_csv, write_lines
from logloom.sinks.xml_rows import (
    build_post_documents,
    build_thread_documents,
    write_xml_rows,
)
from logloom.sources.datasets import read_forum, read_words
from logloom.sources.files import FILE_ORDER
from logloom.sources.generator import generate_comments
from logloom.sources.lines import read_lines
from logloom.sources.xml_rows import parse_forum_feed, parse_xml_rows, with_attributes
from logloom.storage import ScratchDirectory, scratch_scope

_COMMENT_ATTRIBUTES = schemas.FORUM_ATTRIBUTES["comments"]
_DATE_COLUMNS = ("last_access_date", "creation_date")


def ingest_forum(
    spark: SparkSession, feed: str, input_path: str, output_path: str
) -> Outcome:
    """Ingest the XML exports of one feed (users, posts or comments) into typed Parquet, and count skipped lines."""
    parsed_df = parse_forum_feed(read_lines(spark, input_path), feed)
    counters = Counters(
        rows=F.count_if("is_row"), skipped_lines=F.count_if(~F.col("is_row"))
    )
    column_names = schemas.FORUM_FEEDS[feed].names
    typed_columns = [
        parse_forum_time(name).alias(name) if name in _DATE_COLUMNS else name
        for name in column_names
    ]
    return Outcome(
        write_table(
            counters.watch(parsed_df).filter("is_row").select(*typed_columns),
            output_path,
        ),
        counters.read(),
    )


def profile_attributes(spark: SparkSession, input_path: str) -> Outcome:
    """Report the row count, empty count, cardinality and maximum length of each attribute in each XML file."""
    profile = (
        with_attributes(read_lines(spark, input_path))
        .select("file", F.explode("attributes").alias("attribute_name", "value"))
        .groupBy("file", "attribute_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("value") == "").alias("empty_count"),
            F.count_distinct("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    return Outcome(profile, report=profile)


def upsert_users(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    initial_path: str | None = None,
) -> Outcome:
    """Upsert XML user exports into the user table. The last row for each ID replaces the entire existing record.

    A new table is seeded from initial_path, if given. Loads are idempotent, so they can be rerun or restarted.
    """
    table = KeyedTable.declare(spark, table_path, schemas.USERS, ["user_id"])
    if initial_path and table.is_new():
        table.start_from(read_forum(spark, initial_path, "users"))
    existing_df = table.read()
    incoming_df = read_forum(spark, input_path, "users", placed=True).dropna(
        subset=table.key
    )
    changes_df = table.upsert(get_latest_per_key(incoming_df, table.key, FILE_ORDER))
    return Outcome(upsert_with_change_type(existing_df, changes_df, "user_id"))


def export_comments(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Write comments as one XML row per line, with values that round-trip through any XML parser."""
    write_xml_rows(
        read_forum(spark, input_path, "comments"), output_path, _COMMENT_ATTRIBUTES
    )
    return Outcome(read_forum(spark, output_path, "comments"))


@scratch_scope()
def anonymize_comments(
    spark: SparkSession, input_path: str, output_path: str, seed: int
) -> Outcome:
    """Write anonymized comments and distinct commenter IDs from a single read of the input.

    The anonymize directory holds XML rows with Id and UserId removed and dates truncated to the day, shuffled by the
    seed. Text containing invalid XML characters is also stored losslessly as TextHex. The distinct directory holds
    the commenter IDs. The scratch copy still links users to their text, so it is deleted even on failure. Keep the
    seed secret.
    """
    comments = ScratchDirectory(spark).keep(
        read_forum(spark, input_path, "comments", placed=True).drop("comment_id")
    )
    anonymized_df = shuffle_rows(forum.anonymized_comments(comments), FILE_ORDER, seed)
    encoded_df = anonymized_df.withColumn(
        "text_hex", F.when(has_invalid_xml_chars("comment_text"), F.hex("comment_text"))
    )
    attributes = {
        **_COMMENT_ATTRIBUTES,
        "creation_day": "CreationDate",
        "text_hex": "TextHex",
    }
    write_xml_rows(encoded_df, f"{output_path}/anonymize", attributes)
    commenters = write_csv(
        distinct_values(comments, "user_id"), f"{output_path}/distinct"
    )
    output_df = parse_xml_rows(
        read_lines(spark, f"{output_path}/anonymize"), encoded_df.schema, attributes
    )
    output_df = output_df.withColumn(
        "comment_text", F.coalesce(F.unhex("text_hex").cast("string"), "comment_text")
    )
    labeled_df = output_df.select(
        F.lit("anonymize").alias("output_name"), *anonymized_df.columns
    )
    return Outcome(
        labeled_df.unionByName(
            commenters.withColumn("output_name", F.lit("distinct")),
            allowMissingColumns=True,
        )
    )


def write_random_comments(
    spark: SparkSession,
    tasks: int,
    rows_per_task: int,
    words_path: str,
    output_path: str,
    seed: int,
) -> Outcome:
    """Generate random comments from a word list and write them as XML rows, for load testing."""
    comments = generate_comments(
        read_words(spark, words_path), tasks, rows_per_task, seed
    )
    formatted_df = comments.withColumn("creation_date", format_forum_time("created_at"))
    write_xml_rows(
        formatted_df.select(*schemas.COMMENTS.names), output_path, _COMMENT_ATTRIBUTES
    )
    return Outcome(comments)


@scratch_scope()
def nest_comments(
    spark: SparkSession,
    posts_path: str,
    comments_path: str,
    output_path: str,
    page_size: int = PAGE_SIZE,
    paged: bool = False,
) -> Outcome:
    """Write each post with its nested comments, as XML under xml/ and as Parquet under table/.

    The table has one row per post and page of comments, which bounds the row size. The XML has one line per post,
    which must fit in a single task's memory. Paged XML has one line per page instead, and supports posts of any size.
    """
    require_paths_absent(spark, f"{output_path}/table", f"{output_path}/xml")
    posts = read_forum(spark, posts_path, "posts")
    comments = read_forum(spark, comments_path, "comments")
    pages = write_table(
        forum.with_comments(posts, comments, page_size), f"{output_path}/table"
    )
    write_lines(build_post_documents(pages, paged), "text", f"{output_path}/xml")
    return Outcome(pages)


@scratch_scope()
def build_threads(
    spark: SparkSession,
    posts_path: str,
    comments_path: str,
    posts_output: str,
    threads_output: str,
    page_size: int = PAGE_SIZE,
    paged: bool = False,
) -> Outcome:
    """Write posts with nested comments, then use that output to write one XML line per question with all its answers.

    Each line must fit in a single task's memory. In paged XML, a thread larger than a page gets one line per page of
    its posts. The result holds thread outlines, with comment IDs in place of comments, and is evaluated lazily.
    """
    require_paths_absent(spark, threads_output)
    pages = nest_comments(
        spark, posts_path, comments_path, posts_output, page_size, paged
    ).rows
    write_lines(build_thread_documents(pages, paged, page_size), "text", threads_output)
    return Outcome(forum.build_thread_outlines(pages))
