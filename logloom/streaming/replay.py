"""Backfill a stream by writing a historical table to a landing directory and replaying it in micro-batches."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession

from logloom import storage
from logloom.operators.skew import salt_hash
from logloom.session import get_shuffle_partitions
from logloom.streaming.runner import StreamConfig

_INPUT_BYTES_PER_STATE_PARTITION = 2 << 20


def write_replay_files(
    df: DataFrame, order_column: str, path: str, num_batches: int
) -> None:
    """Write Parquet files range-partitioned by ``order_column``, which a stream will read in ascending order.

    Each batch gets as many files as ``df`` has partitions, so file size does not grow with the table.
    """
    spark = df.sparkSession
    num_files = num_batches * max(df.rdd.getNumPartitions(), 1)
    partitioned_df = df.withColumn("_spread", salt_hash(df)).repartitionByRange(
        num_files, order_column, "_spread"
    )
    partitioned_df.drop("_spread").write.parquet(path)
    part_files = [
        name
        for name in storage.list_child_names(spark, path)
        if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    first_mtime = int(time.time()) - len(part_files)
    storage.set_modification_times(
        spark,
        path,
        [(name, 1000 * mtime) for mtime, name in enumerate(part_files, first_mtime)],
    )


def build_replay_config(
    spark: SparkSession, landing_path: str, checkpoint_path: str, num_batches: int
) -> StreamConfig:
    """Build a config that reads the landing files in ``num_batches`` batches, sizing state partitions to the input."""
    num_files = len(
        spark.read.format("binaryFile")
        .load(landing_path, recursiveFileLookup=True)
        .inputFiles()
    )
    required_partitions = (
        storage.total_bytes(spark, landing_path) // _INPUT_BYTES_PER_STATE_PARTITION + 1
    )
    num_partitions = min(required_partitions, get_shuffle_partitions(spark))
    return StreamConfig(
        checkpoint_path,
        max(math.ceil(num_files / num_batches), 1),
        state_partitions=num_partitions,
    )
