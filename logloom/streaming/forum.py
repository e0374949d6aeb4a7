"""Streaming jobs for forum comments."""

from __future__ import annotations

from pyspark.sql import SparkSession

from logloom import schemas
from logloom.jobs import Outcome
from logloom.operators import forum
from logloom.streaming.runner import StreamConfig, deduplicate_stream


def stream_comment_spans(
    spark: SparkSession, landing_path: str, table_path: str, run: StreamConfig
) -> Outcome:
    """Upsert each user's first and last comment time and comment count, deduplicating comments by ID."""
    comments_df = forum.with_valid_date(
        run.read_rows(spark, landing_path, schemas.COMMENTS)
    )
    deduplicated_df = deduplicate_stream(
        comments_df.select("comment_id", "user_id", "created_at").dropna(), "comment_id"
    )
    return run.upsert(
        forum.aggregate_comment_spans(deduplicated_df), ["user_id"], table_path
    )
