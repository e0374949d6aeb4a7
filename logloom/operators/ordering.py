"""Total-order sorting, random shuffling and top-k selection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.draws import random_int64
from logloom.operators.file_cuts import compute_file_boundaries
from logloom.operators.skew import salt_hash
from logloom.session import get_shuffle_partitions
from logloom.sources.files import FILE_ORDER, with_row_numbers


def total_order_sort(
    df: DataFrame,
    key: str,
    num_files: int,
    ties: Sequence[str] = (),
    whole_files: bool = False,
) -> DataFrame:
    """Sort rows globally by key, nulls first, and add a ``file_no`` that splits them into roughly equal files.

    Rows with equal keys share a file and are ordered by the ``ties`` columns; see ``file_cuts`` for how balanced the
    files are. The range sort runs at full parallelism and can split a single key, so a file spans multiple partitions.
    With ``whole_files``, file N is then shuffled into partition N and ordered by row position, without comparing keys.
    """
    file_no = _file_number_for_key(key, compute_file_boundaries(df, key, num_files))
    partitioned_df = (
        df.withColumn("_spread", salt_hash(df))
        .repartitionByRange(key, *ties, "_spread")
        .drop("_spread")
    )
    if not whole_files:
        return partitioned_df.withColumn("file_no", file_no).sortWithinPartitions(
            "file_no", key, *ties
        )
    sorted_df = partitioned_df.sortWithinPartitions(key, *ties)
    indexed_df = sorted_df.withColumns(
        {"file_no": file_no, "_place": F.monotonically_increasing_id()}
    )
    return (
        indexed_df.repartitionById(num_files, "file_no")
        .sortWithinPartitions("_place")
        .drop("_place")
    )


def _file_number_for_key(
    key: str, boundaries: Sequence[object], first_file_no: int = 0
) -> Column:
    if not boundaries:
        return F.lit(first_file_no)
    mid = len(boundaries) // 2
    lower = _file_number_for_key(key, boundaries[:mid], first_file_no)
    upper = _file_number_for_key(key, boundaries[mid + 1 :], first_file_no + mid + 1)
    return F.when(F.col(key) >= boundaries[mid], upper).otherwise(lower)


def with_global_row_number(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in ascending key order, salting equal keys to spread them across tasks."""
    sorted_df = df.withColumn("_spread", salt_hash(df)).orderBy(*keys, "_spread")
    indexed_df = sorted_df.select(
        F.struct(*df.columns),
        F.lit(""),
        F.spark_partition_id(),
        F.monotonically_increasing_id(),
    )
    return with_row_numbers(indexed_df.toDF("row", *FILE_ORDER), output_col).select(
        "row.*", output_col
    )


def shuffle_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    num_files: int | None = None,
    whole_files: bool = False,
) -> DataFrame:
    """Return the rows in a random order determined by ``seed`` and ``id_cols``, which must uniquely identify each row.

    With ``num_files``, a ``file_no`` splits the result into that many files, as in :func:`total_order_sort`. The order
    is the same with or without ``whole_files``. Both need only one shuffle: the random values are uniform, so range
    boundaries need no sampling, and they also serve as the sort key. The ID columns are dropped because they would
    reveal the original order.
    """
    if num_files is not None and num_files < 1:
        raise ValueError("at least one file is needed")
    partitions_per_file = (
        1
        if whole_files
        else math.ceil(get_shuffle_partitions(df.sparkSession) / (num_files or 1))
    )
    num_partitions = partitions_per_file * (num_files or 1)
    keyed_df = df.withColumn("_draw", random_int64(seed, *id_cols)).drop(*id_cols)
    partition_id = F.shiftright(
        (F.shiftright("_draw", 32) + 2**31) * num_partitions, 32
    ).cast("int")
    partitioned_df = keyed_df.repartitionById(num_partitions, partition_id)
    if num_files is None:
        return partitioned_df.sortWithinPartitions("_draw").drop("_draw")
    numbered_df = partitioned_df.withColumn(
        "file_no", (partition_id / partitions_per_file).cast("int")
    )
    return numbered_df.sortWithinPartitions(
        ["_draw"] if whole_files else ["file_no", "_draw"]
    ).drop("_draw")


def top_k(
    df: DataFrame,
    score_col: str,
    tiebreak_col: str,
    k: int = 10,
    distinct_scores: bool = True,
) -> DataFrame:
    """Return the ``k`` rows with the highest non-null scores, with a 1-based rank in a leading ``place`` column.

    Ties are broken by the lowest ``tiebreak_col``. With ``distinct_scores``, only the first row per score is kept.
    """
    scored_df = df.filter(F.col(score_col).isNotNull())
    if distinct_scores:
        deduplicated_df = scored_df.groupBy(score_col).agg(
            F.min_by(F.struct(*df.columns), F.struct(tiebreak_col)).alias("_row")
        )
        scored_df = deduplicated_df.select("_row.*")
    order_by = [F.desc(score_col), F.asc(tiebreak_col)]
    top_df = scored_df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``place``.

    Spark applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
