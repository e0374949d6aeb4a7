"""Filter a scan's input files by path and age, and compute each row's position in them.

Spark reads a large file as several *blocks* (input splits), each in order within one task. Anything that depends on
file order is computed per block and then combined through a summary table with one row per block. This avoids both
reading a whole file in a single task and shuffling the rows.

Block boundaries depend on the number of executors when a scan is planned, so two scans of the same files may differ.
Rows are therefore materialized with their positions before any block summary is derived from them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom import storage
from logloom.functions.text import full_match
from logloom.functions.times import utc_date
from logloom.operators.skew import broadcast_if_small
from logloom.sources import parts
from logloom.tasks import blocks

BLOCK_KEY = ["file", "block"]
FILE_ORDER = ["file", "block", "position"]
FILE_PATH_COLUMN = "_metadata.file_path"

# Compressed files that Spark always reads as a single block. The only splittable codec is bzip2.
UNSPLITTABLE_FILE_PATTERN = r".*\.(?:deflate|gz|lz4|snappy|zst)"

# A block summary with up to this many rows is broadcast without a size check.
_SMALL_BLOCK_COUNT = 10_000


def relative_path(
    spark: SparkSession, path: str, uri_col: str = FILE_PATH_COLUMN
) -> Column:
    """Return each row's file path in a scan of ``path``, relative to the scanned directory."""
    encoded_path = F.substr(uri_col, F.lit(len(storage.root_uri(spark, path)) + 1))
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.when(F.col(uri_col).contains("%"), decoded_path).otherwise(encoded_path)


def file_name(
    spark: SparkSession, path: str, uri_col: str = FILE_PATH_COLUMN
) -> Column:
    """Return :func:`relative_path`, resolving each part of a multipart file to the path of its logical file."""
    part_path = relative_path(spark, path, uri_col)
    depth = parts.read_partition_depth(spark, path)
    return parts.part_to_file_path(part_path, depth) if depth else part_path


def block_position_columns() -> list[Column]:
    """Return a row's ``block`` and its ``position`` in it. Select them directly from a scan, before any row filter."""
    return [
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
    ]


@dataclass(frozen=True)
class FileFilter:
    """Criteria for selecting input files. An unset criterion matches every file.

    ``path_pattern`` must match the entire relative path. A file's age is the number of UTC calendar days from its
    last modification to ``today``; both age bounds are exclusive.
    """

    path_pattern: str | None = None
    older_than_days: int | None = None
    newer_than_days: int | None = None
    today: date | None = None

    def narrowed(self, path_pattern: str) -> FileFilter:
        """Return a copy of this filter that also requires a match on ``path_pattern``."""
        current_pattern = ".*" if self.path_pattern is None else self.path_pattern
        return replace(
            self, path_pattern=rf"(?=(?:{path_pattern})\z)(?:{current_pattern})"
        )

    def condition(self, file_path: Column) -> Column:
        """Build a metadata-only predicate, which Spark pushes down to the file listing instead of testing each row."""
        today = self.today or datetime.now(timezone.utc).date()
        age_days = F.datediff(
            F.lit(today.isoformat()), utc_date("_metadata.file_modification_time")
        )
        predicate = F.lit(True)
        if self.path_pattern is not None:
            predicate &= full_match(file_path, self.path_pattern)
        if self.older_than_days is not None:
            predicate &= age_days > self.older_than_days
        if self.newer_than_days is not None:
            predicate &= age_days < self.newer_than_days
        return predicate


def list_parts(spark: SparkSession, path: str) -> DataFrame:
    """List each non-empty ``part`` under ``path`` with its ``file``, ``size`` and ``modified`` (epoch milliseconds).

    ``source`` is the path to read for the whole logical file. A regular file is listed as a single part.
    """
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    part_path = relative_path(spark, path)
    depth = parts.read_partition_depth(spark, path)
    return listing_df.filter(F.col("_metadata.file_size") > 0).select(
        part_path.alias("part"),
        (parts.part_to_file_path(part_path, depth) if depth else part_path).alias(
            "file"
        ),
        (parts.part_directory(part_path) if depth else part_path).alias("source"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file``, ``source``, ``size`` and ``modified`` of each non-empty file under ``path``."""
    parts_df = list_parts(spark, path)
    if not parts.read_partition_depth(spark, path):
        return parts_df.drop("part")
    return parts_df.groupBy("file", "source").agg(
        F.sum("size").alias("size"), F.max("modified").alias("modified")
    )


def sum_over_preceding_blocks(amount: str, across_files: bool = False) -> Column:
    """Sum ``amount`` over the preceding blocks, in a DataFrame with one row per block."""
    window = (
        Window.orderBy(*BLOCK_KEY)
        if across_files
        else Window.partitionBy("file").orderBy("block")
    )
    return F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _join_on_block(df: DataFrame, block_summary_df: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(block_summary_df, store=True), BLOCK_KEY)


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add a global 1-based row number to a scan, ordering its files by ``file``."""
    return _assign_row_numbers(
        storage.ScratchDirectory(df.sparkSession).keep(df), output_col
    )


def _assign_row_numbers(
    df: DataFrame, output_col: str, has_few_blocks: bool = False
) -> DataFrame:
    block_stats_df = df.groupBy(*BLOCK_KEY).agg(
        F.count("*").alias("rows"), F.min("position").alias("first")
    )
    offset = sum_over_preceding_blocks("rows", across_files=True) - F.col("first") + 1
    offsets_df = block_stats_df.select(*BLOCK_KEY, offset.alias("_shift"))
    joined_df = (
        df.join(F.broadcast(offsets_df), BLOCK_KEY)
        if has_few_blocks
        else _join_on_block(df, offsets_df)
    )
    return joined_df.withColumn(output_col, F.col("position") + F.col("_shift")).drop(
        "_shift"
    )


def with_output_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a global row number to a scan of numbered files (whole or multipart) with a ``file_no`` column."""
    part_key = F.struct("file_no", parts.part_number().alias("part")).alias("file")
    if "row_index" in df.select("_metadata.*").columns:
        # Parquet provides a row index per part file regardless of splits, so each part is treated as one block.
        position_cols = F.lit(0).alias("block"), F.col("_metadata.row_index").alias(
            "position"
        )
        numbered_df = _assign_row_numbers(
            df.select(part_key, *position_cols, "*"),
            output_col,
            len(df.inputFiles()) <= _SMALL_BLOCK_COUNT,
        )
    else:
        numbered_df = with_row_numbers(
            df.select(part_key, *block_position_columns(), "*"), output_col
        )
    return numbered_df.select(output_col, "file_no", *df.drop("file_no").columns)


def with_byte_offsets(df: DataFrame) -> DataFrame:
    """Replace ``size`` with ``byte_offset``, the total size of the preceding rows in the same file.

    The rows of each block must be contiguous and in order, as they are in a scan.
    """
    df = df.withColumn("byte_offset", F.col("size").cast("bigint"))
    local_offsets_df = df.mapInArrow(
        partial(blocks.running_totals, amount="byte_offset"), df.schema
    )
    materialized_df = storage.ScratchDirectory(df.sparkSession).keep(local_offsets_df)
    block_sizes_df = materialized_df.groupBy(*BLOCK_KEY).agg(
        F.sum("size").alias("total")
    )
    joined_df = _join_on_block(
        materialized_df,
        block_sizes_df.select(
            *BLOCK_KEY, sum_over_preceding_blocks("total").alias("_shift")
        ),
    )
    return joined_df.withColumn(
        "byte_offset", F.col("byte_offset") + F.col("_shift")
    ).drop("_shift", "size")
