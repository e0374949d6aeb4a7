"""Compute boundaries that split a sorted table into a fixed number of files, keeping equal keys in the same file.

Spark's range partitioning samples its boundaries, so skewed keys yield fewer files than requested and file sizes are
not bounded. Instead, keys are counted exactly and bucketed into a few thousand *key ranges*: each key at which the
cumulative row count crosses one of many evenly spaced thresholds gets its own range, and the keys between two such
keys share one. Each file then consists of whole key ranges.

The size limit is always satisfiable. Splitting after each key that crosses a multiple of the average file size leaves
every file below that average, excluding its last key, and splitting such a file further cannot violate the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logloom.storage import ScratchDirectory

# Maximum rows in a file, excluding its most frequent key, as a multiple of the average rows per file.
MAX_FILE_SIZE_RATIO = 1.5

# Capped because choosing the splits needs a dynamic programming table of files by key ranges.
MAX_FILES = 1000


def compute_file_boundaries(df: DataFrame, key: str, num_files: int) -> list[object]:
    """Return the sorted start keys of all files but the first. Yields fewer files only if distinct keys are too few."""
    if not 1 <= num_files <= MAX_FILES:
        raise ValueError(
            f"there may be 1 to {MAX_FILES} files; for smaller pieces, write them in parts"
        )
    if num_files == 1:
        return []
    partitioned = df.groupBy(F.col(key).alias("key")).count().repartitionByRange("key")
    with ScratchDirectory(df.sparkSession) as scratch:
        key_counts, metrics = scratch.keep_measured(
            partitioned.withColumn("range", F.spark_partition_id()), rows=F.sum("count")
        )
        key_ranges = sorted(
            _build_key_ranges(key_counts, metrics["rows"], num_files).collect()
        )
    sizes, max_key_counts = (
        [key_range[name] for key_range in key_ranges] for name in ("size", "top")
    )
    return [
        key_ranges[index]["key"]
        for index in choose_balanced_splits(sizes, max_key_counts, num_files)
    ]


def _preceding_sum(amount: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _build_key_ranges(
    key_counts: DataFrame, total_rows: int, num_files: int
) -> DataFrame:
    """Bucket key counts into key ranges, each with a ``number``, first ``key``, ``size`` and ``top`` key count.

    The input's ``range`` column is its range partition id. The first ``num_files`` keys also get their own key ranges,
    so there are enough to fill every file even if one key accounts for nearly all rows.
    """
    offset_window = Window.orderBy("range")
    key_window = Window.partitionBy("range").orderBy("key")
    partition_offsets = (
        key_counts.groupBy("range")
        .agg(F.count("*").alias("keys"), F.sum("count").alias("rows"))
        .withColumns(
            {
                name: _preceding_sum(F.col(name), offset_window)
                for name in ("keys", "rows")
            }
        )
    )
    ranked = key_counts.withColumns(
        {
            "place": _preceding_sum(F.lit(1), key_window),
            "before": _preceding_sum(F.col("count"), key_window),
        }
    )
    num_buckets = MAX_FILES // num_files * num_files
    start_bucket, end_bucket = (
        f"(rows + before{count_term}) * {num_buckets} div {max(total_rows, 1)}"
        for count_term in ("", " + count")
    )
    return (
        ranked.join(F.broadcast(partition_offsets), "range")
        .groupBy(
            F.expr(
                f"least(keys + place, {num_files}) + {start_bucket} + {end_bucket}"
            ).alias("number")
        )
        .agg(
            F.min_by("key", F.struct("key")).alias("key"),
            F.sum("count").alias("size"),
            F.max("count").alias("top"),
        )
    )


def choose_balanced_splits(
    sizes: Sequence[int], max_key_counts: Sequence[int], num_files: int
) -> list[int]:
    """Return the index of the key range that starts each file after the first.

    Takes each range's total row count and that of its most frequent key. Uses dynamic programming to minimize the sum
    of squared file sizes, subject to ``MAX_FILE_SIZE_RATIO``.
    """
    if len(sizes) <= num_files:
        return list(range(1, len(sizes)))
    prefix_sums = np.cumsum([0, *sizes], dtype=float)
    max_key_counts = np.asarray(max_key_counts)
    cost = np.full((num_files + 1, len(prefix_sums)), np.inf)
    best_starts = np.zeros((num_files + 1, len(prefix_sums)), np.int32)
    cost[0, 0], min_start = 0, 0
    for end in range(1, len(prefix_sums)):
        while (
            prefix_sums[end]
            - prefix_sums[min_start]
            - max_key_counts[min_start:end].max()
        ) * num_files > MAX_FILE_SIZE_RATIO * prefix_sums[-1]:
            min_start += 1
        candidate_costs = (
            cost[:-1, min_start:end]
            + (prefix_sums[end] - prefix_sums[min_start:end]) ** 2
        )
        cost[1:, end], best_starts[1:, end] = candidate_costs.min(
            axis=1
        ), min_start + candidate_costs.argmin(axis=1)
    splits = [len(sizes)]
    for remaining_files in range(num_files, 1, -1):
        splits.append(int(best_starts[remaining_files, splits[-1]]))
    return splits[:0:-1]
