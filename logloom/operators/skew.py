"""Helpers for joins on skewed keys.

* :func:`lookup_join` is for joins where one side has few rows per key. Adaptive query execution (AQE) handles the
  skew without an extra pass.
* :func:`broadcast_if_small` estimates the size of one side and broadcasts it if it fits, so the other is not shuffled.
* :func:`find_hot_keys` and :func:`with_salt` handle the skew that AQE cannot split: keys duplicated on both sides,
  the non-preserved side of an outer join, and inputs that are partitioned once and joined many times.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.session import get_shuffle_partitions
from logloom.storage import ScratchDirectory

MAX_BROADCAST_BYTES = 128 << 20
MIN_HOT_KEY_ROWS = 20_000

_SAMPLES_PER_SPLIT = 100
_SPLITS_PER_PARTITION = 4
_ROW_OVERHEAD_BYTES = 32
_UNBOUNDED_PARTITIONS = 1 << 30

HotKeys = Mapping[Hashable, int]


def salt_hash(df: DataFrame) -> Column:
    """Return a hash for salting the rows of a key, including exact duplicates.

    The hash depends on a row's values and partition ID, but not on its position within the partition. A retried
    task therefore assigns each row the same salt, which ``rand`` does not guarantee after a shuffle. Duplicates in
    consecutive partitions get consecutive values, so they are distributed round-robin.
    """
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return F.shiftright(F.xxhash64(*hashable_cols), 1) + F.spark_partition_id()


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning of ``df`` from the planner without moving any data.

    AQE splits skewed join partitions only if both inputs come directly from a shuffle. A side that was just
    aggregated on the join key would reuse its partitioning, leaving the hot key in a single task.
    """
    return df.coalesce(_UNBOUNDED_PARTITIONS)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` without hot keys: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits the skewed partitions.
    """
    return df.join(_hide_partitioning(lookup_df), on, how)


def find_matching_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of a skewed ``df`` that also occur in ``lookup_df``, which must have no hot keys.

    Spark sizes tasks by compressed bytes, so a single task can receive millions of key-only rows. The semi join
    therefore runs in its own stage, and only matching keys are held in a hash table and passed downstream.
    """
    matches = lookup_join(df.select(key), lookup_df.select(key), key, "left_semi")
    return _hide_partitioning(matches).distinct()


def _estimated_size_bytes(df: DataFrame) -> Column:
    return F.sum(
        F.octet_length(F.struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, store: bool = False
) -> DataFrame:
    """Add a broadcast hint if the estimated size fits in ``max_bytes``; otherwise join as in :func:`lookup_join`.

    With ``store``, ``df`` is materialized to scratch space while its size is measured, so it is computed only once.
    """
    if store:
        df, metrics = ScratchDirectory(df.sparkSession).keep_measured(
            df, size=_estimated_size_bytes(df)
        )
        size_bytes = metrics["size"]
    else:
        size_bytes = df.agg(_estimated_size_bytes(df)).first()[0] or 0
    return F.broadcast(df) if size_bytes <= max_bytes else _hide_partitioning(df)


def find_hot_keys(
    df: DataFrame,
    key: str,
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
    partitions: int | None = None,
) -> dict[Hashable, int]:
    """Map each key that would skew a shuffle, including null, to the number of splits it needs.

    A split is a quarter of an average partition, but at least ``min_hot_rows``, so there are at most four hot keys
    per partition. Counts are estimated from a sample. They affect only the partitioning, never the join result.
    """
    fraction = min(1.0, _SAMPLES_PER_SPLIT / min_hot_rows)
    sample = df.select(key).sample(fraction, seed=0)
    counts = sample.rollup(key).agg(
        F.grouping(key).alias("_is_total"), F.count("*").alias("_rows")
    )
    total_splits = _SPLITS_PER_PARTITION * (
        partitions or get_shuffle_partitions(df.sparkSession)
    )
    counts = counts.filter(
        (F.col("_is_total") == 1) | (F.col("_rows") > fraction * min_hot_rows)
    )
    top_counts = (
        counts.orderBy(F.desc("_is_total"), F.desc("_rows"), key)
        .limit(1 + total_splits)
        .toArrow()
        .to_pylist()
    )
    if not top_counts:
        return {}
    total, *candidates = top_counts
    split_size = max(fraction * min_hot_rows, total["_rows"] / total_splits)
    return {
        row[key]: math.ceil(row["_rows"] / split_size)
        for row in candidates
        if row["_rows"] > split_size
    }


def with_salt(
    df: DataFrame, key: str, own_hot: HotKeys, other_hot: HotKeys, is_left: bool
) -> DataFrame:
    """Salt one side of a join on ``key`` and ``_salt``, so that each matching pair of rows is joined exactly once.

    Rows whose key is hot on this side are distributed across that key's splits. Rows whose key is hot on the other
    side are replicated once per split on that side and flagged as ``_repeated``.
    """
    if not own_hot and not other_hot:
        return df.withColumns(
            {"_salt": F.lit(0).cast("bigint"), "_repeated": F.lit(False)}
        )
    # Null keys never match, so they are split but never replicated.
    hot_key_rows = [
        {
            "_hot_key": value,
            "_parts": own_hot.get(value, 1),
            "_copies": 1 if value is None else other_hot.get(value, 1),
        }
        for value in {**own_hot, **other_hot}
    ]
    schema = f"_hot_key {df.schema[key].dataType.simpleString()}, _parts bigint, _copies bigint"
    hot_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(hot_key_rows), schema)
    )
    split_id = F.when(
        F.col("_parts") > 1, F.pmod(salt_hash(df), F.col("_parts"))
    ).otherwise(0)
    num_copies = F.coalesce("_copies", F.lit(1))
    left_split_col, right_split_col = (
        ("_part", "_copy") if is_left else ("_copy", "_part")
    )
    return (
        df.join(hot_keys_df, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        .withColumn("_part", split_id)
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), num_copies - 1)))
        .select(
            *df.columns,
            (F.shiftleft(left_split_col, 32) + F.col(right_split_col)).alias("_salt"),
            (num_copies > 1).alias("_repeated"),
        )
    )
