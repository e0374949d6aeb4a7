"""Helpers for reading landing directories as streams and running streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from logloom import storage
from logloom.jobs import Outcome
from logloom.session import configured
from logloom.sinks.keyed_table import KeyedTable
from logloom.sources import parts
from logloom.tasks import blocks

# These jobs accept arbitrarily late events, so state grows with the number of keys. RocksDB keeps it off the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config when it starts, so queries in different threads must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for running a streaming query.

    Without ``every_seconds``, the query processes the available files and returns, which suits scheduled runs. With
    it, the query keeps running and triggers at that interval. ``state_partitions`` is fixed by the first run and
    defaults to the number of shuffle partitions. Keyed tables are compacted into a new snapshot every
    ``compact_every`` batches.
    """

    checkpoint_path: str
    files_per_batch: int = 1000
    every_seconds: int | None = None
    state_partitions: int | None = None
    compact_every: int = 100

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # With the default maxFileAge, Spark skips files whose timestamp is over a week older than the newest file's.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )

    def read_lines(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream the text files that arrive under ``path``, with one ``line`` per row."""
        if parts.read_partition_depth(spark, path):
            return (
                self._reader(spark)
                .text(path, lineSep="\n")
                .select(parts.unescape_line("value").alias("line"))
            )
        return self._reader(spark).text(path).toDF("line")

    def read_rows(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> DataFrame:
        """Stream the Parquet files that arrive under ``path``."""
        return self._reader(spark).schema(schema).parquet(path)

    def write(
        self, spark: SparkSession, writer: DataStreamWriter, table_path: str
    ) -> None:
        """Run a streaming query that writes to ``table_path`` until it terminates, propagating any failure."""
        if storage.find_first_data_file(spark, table_path) and not storage.exists(
            spark, f"{self.checkpoint_path}/offsets"
        ):
            raise FileExistsError(
                f"{table_path} has rows that a stream with a new checkpoint would write again"
            )
        conf = dict(_STATE_STORE_CONF)
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger_options = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        with _QUERY_START_LOCK, configured(spark, conf):
            query = (
                writer.option("checkpointLocation", self.checkpoint_path)
                .trigger(**trigger_options)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(
        self,
        aggregated_df: DataFrame,
        key_columns: Sequence[str],
        table_path: str,
        remove: Column | None = None,
    ) -> Outcome:
        """Run a streaming aggregation, upserting the groups updated by each batch into a keyed table.

        The result contains the table's rows and lists the directories that compaction has made obsolete.
        """
        table = KeyedTable.declare(
            aggregated_df.sparkSession, table_path, aggregated_df.schema, key_columns
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(batch_df, batch_id, remove)
            if (batch_id + 1) % self.compact_every == 0:
                table.compact()

        self.write(
            table.spark,
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            table_path,
        )
        return Outcome(table.read(), {"obsolete_folders": table.obsolete_folders()})


def deduplicate_stream(df: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate a stream by key, with no watermark. Rows that share a key must be identical.

    Spark shuffles all rows for a key to one task. Deduplicating each Arrow batch before the shuffle keeps a producer
    that endlessly repeats one row from overloading that task.
    """
    return df.mapInArrow(blocks.distinct_within_batches, df.schema).dropDuplicates(
        [key_column]
    )
