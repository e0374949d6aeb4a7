"""Streaming jobs for call detail records."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logloom.jobs import Outcome
from logloom.operators.aggregates import with_global_aggregates
from logloom.operators.calls import count_sms
from logloom.streaming.runner import StreamConfig


def stream_sms_counts(
    spark: SparkSession, landing_path: str, table_path: str, run: StreamConfig
) -> Outcome:
    """Upsert running SMS counts per delivery status after each batch, and return them with their share of the total."""
    result = run.upsert(
        count_sms(run.read_lines(spark, landing_path)), ["status"], table_path
    )
    share = (F.col("sms_count") / F.col("total")).alias("sms_share")
    shares_df = with_global_aggregates(result.rows, total=F.sum("sms_count")).select(
        *result.rows.columns, share
    )
    return Outcome(shares_df, result.counters, shares_df)
