"""Streaming jobs for internet access records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.jobs import Outcome
from logloom.operators import access
from logloom.sinks.loads import read_loads, write_load_partition
from logloom.sources.datasets import read_subscribers
from logloom.sources.delimited import parse_access_lines, validation_status
from logloom.storage import ScratchDirectory
from logloom.streaming.runner import StreamConfig, deduplicate_stream


def stream_access_files(
    spark: SparkSession, landing_path: str, table_path: str, run: StreamConfig
) -> Outcome:
    """Parse incoming access files and append them to Parquet, dropping duplicate lines however late they arrive.

    Valid rows go to the verdict=accepted partition, and invalid rows go to verdict=rejected with their rejection
    reason. The deduplication state holds a SHA-256 digest of each line rather than the line itself.
    """
    lines_df = run.read_lines(spark, landing_path).withColumn(
        "digest", F.unhex(F.sha2("line", 256))
    )
    validated_df = parse_access_lines(
        deduplicate_stream(lines_df, "digest").drop("digest")
    ).withColumn("verdict", validation_status())
    run.write(
        spark,
        validated_df.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", table_path),
        table_path,
    )
    return Outcome(
        spark.read.schema(validated_df.schema).parquet(table_path).drop("verdict")
    )


def stream_traffic(
    spark: SparkSession, landing_path: str, table_path: str, run: StreamConfig
) -> Outcome:
    """Upsert access counts and byte totals per hour and access point. Late records update the hour they belong to."""
    hourly_df = access.aggregate_hourly_traffic(
        run.read_rows(spark, landing_path, schemas.ACCESS)
    )
    return run.upsert(hourly_df, ["hour_start", "access_unit"], table_path)


def monitor_ip_address(
    spark: SparkSession,
    landing_path: str,
    subscribers_path: str,
    table_path: str,
    address: str,
    run: StreamConfig,
) -> Outcome:
    """Append every access from one IP address to a table as it arrives, enriched with subscriber details.

    Subscribers are read once per run. The join runs in ``foreachBatch`` so that Spark replans it for each batch's size.
    """
    accesses_df = run.read_rows(spark, landing_path, schemas.ACCESS).filter(
        F.col("client_ip") == address
    )
    with ScratchDirectory(spark) as scratch:
        subscribers_df = scratch.keep(
            access.get_latest_subscribers(read_subscribers(spark, subscribers_path))
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_load_partition(
                access.with_subscriber_details(batch_df, subscribers_df),
                table_path,
                f"batch-{batch_id}",
            )

        run.write(spark, accesses_df.writeStream.foreachBatch(append_batch), table_path)
        return Outcome(
            read_loads(
                spark,
                table_path,
                access.with_subscriber_details(accesses_df, subscribers_df).schema,
            )
        )
