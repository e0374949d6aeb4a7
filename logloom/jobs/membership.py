"""Jobs that build Bloom filters and test rows for membership in a filter or a word list."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logloom.jobs import Outcome
from logloom.operators import filters
from logloom.operators.bloom import BloomFilter
from logloom.sinks import write_table
from logloom.sources.datasets import read_forum, read_words


def build_filter(
    spark: SparkSession,
    input_path: str,
    filter_path: str,
    expected_members: int | None = None,
    false_positive_rate: float = 0.01,
    column: str | None = None,
) -> Outcome:
    """Build and save a Bloom filter from the non-empty lines of text files, or from a Parquet column if one is given.

    By default the filter is sized for the exact number of distinct members.
    """
    members = (
        spark.read.parquet(input_path)
        if column
        else read_words(spark, input_path).filter(F.col("word") != "")
    )
    bloom_filter = BloomFilter.build(
        members, column or "word", expected_members, false_positive_rate
    ).save(filter_path)
    return Outcome(
        counters={
            "bit_count": bloom_filter.bit_count,
            "hash_count": bloom_filter.hash_count,
        }
    )


def screen_comments(
    spark: SparkSession, comments_path: str, filter_path: str, output_path: str
) -> Outcome:
    """Write comments with a word matching a saved Bloom filter. False positives are possible; false negatives are not."""
    comments = read_forum(spark, comments_path, "comments")
    matches = filters.filter_by_bloom_words(
        comments, "comment_text", BloomFilter.load(spark, filter_path), "hit_tokens"
    )
    return Outcome(write_table(matches, output_path))


def match_comments(
    spark: SparkSession, comments_path: str, words_path: str, output_path: str
) -> Outcome:
    """Write comments containing a word from a word list, along with the matched words. There are no false positives."""
    comments = read_forum(spark, comments_path, "comments")
    matches = filters.filter_by_word_list(
        comments, "comment_text", read_words(spark, words_path), "matched_words"
    )
    return Outcome(write_table(matches, output_path))
