"""Queries that test rows for membership in word lists and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.jobs import membership as jobs
from logloom.operators.bloom import BloomFilter
from logloom.operators.filters import filter_by_word_list
from logloom.plans.workspace import Workspace
from logloom.sinks.text import format_delimited_line, write_lines
from logloom.sources.datasets import read_table


def watch_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments that contain a watch word, with the matched words. There are no false positives."""
    comments_df = read_table(spark, data_dir, "forum_comments").select(
        "comment_id", "user_id", "comment_text"
    )
    return filter_by_word_list(
        comments_df,
        "comment_text",
        read_table(spark, data_dir, "watch_words"),
        "matched_words",
    )


WATCH_WORD_MATCHES_SQL = r"""
WITH hits AS (
    SELECT comment_text, list(DISTINCT token ORDER BY token) AS matched_words
    FROM (SELECT comment_text, unnest(regexp_extract_all(comment_text, '[^ \t\n\r\f]+')) AS token FROM forum_comments)
    WHERE token IN (SELECT word FROM watch_words) GROUP BY comment_text
)
SELECT comment_id, user_id, comment_text, matched_words FROM forum_comments JOIN hits USING (comment_text)
"""


def watch_word_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments that match a persisted Bloom filter built from a gzipped list of watch words."""
    ws = Workspace(spark, data_dir)
    words_path = ws.folder("words")
    filter_path = ws.folder("filter")
    write_lines(
        ws.table("watch_words"),
        format_delimited_line("word"),
        words_path,
        compression="gzip",
    )
    jobs.build_filter(spark, words_path, filter_path, false_positive_rate=0.01)
    result = jobs.screen_comments(
        spark, ws.input("forum_comments"), filter_path, ws.folder()
    )
    return result.rows.select("comment_id", "comment_text", "hit_tokens")


def session_id_bloom_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of archived session IDs and return predicted and actual membership for every known ID."""
    ws = Workspace(spark, data_dir)
    filter_path = ws.folder("filter")
    jobs.build_filter(
        spark,
        ws.input("access_records"),
        filter_path,
        false_positive_rate=0.01,
        column="session_id",
    )
    access_df = ws.table("access_records").select(
        "session_id", F.lit(True).alias("is_member")
    )
    accounting_df = ws.table("accounting_events").select("session_id", F.lit(False))
    ids_df = (
        access_df.union(accounting_df)
        .dropna()
        .groupBy("session_id")
        .agg(F.max("is_member").alias("is_member"))
    )
    bloom_filter = BloomFilter.load(spark, filter_path)
    return bloom_filter.with_answers(ids_df, "session_id", "maybe_member").withColumns(
        {
            "bit_count": F.lit(bloom_filter.bit_count).cast("bigint"),
            "hash_count": F.lit(bloom_filter.hash_count),
        }
    )
