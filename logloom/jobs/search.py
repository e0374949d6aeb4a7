"""Jobs that build and query a full-text index of forum posts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from logloom.jobs import Outcome, validate_paths_disjoint
from logloom.operators.search import BM25Params, InvertedIndex
from logloom.sinks import require_paths_absent, write_table
from logloom.sources.datasets import read_forum, read_words
from logloom.storage import scratch_scope


def index_posts(spark: SparkSession, posts_path: str, index_path: str) -> Outcome:
    """Build an inverted index over all post bodies, replacing any existing index."""
    validate_paths_disjoint(spark, posts_path, index_path)
    index = InvertedIndex.build(
        read_forum(spark, posts_path, "posts"), "post_id", "body", index_path
    )
    return Outcome(index.postings, {"posts": index.documents, "words": index.words})


@scratch_scope()
def search_posts(
    spark: SparkSession,
    index_path: str,
    searches_path: str,
    output_path: str,
    results: int = 10,
    ranking: BM25Params = BM25Params(),
) -> Outcome:
    """Write the most relevant posts for each search query (one per line), using only the inverted index.

    A query matches posts containing any of its terms, case-insensitively. Matches are ranked by BM25.
    """
    require_paths_absent(spark, output_path)
    queries = read_words(spark, searches_path).toDF("search_text")
    matches = InvertedIndex.open(spark, index_path).search(queries, results, ranking)
    return Outcome(
        write_table(matches.withColumnRenamed("document", "post_id"), output_path)
    )
