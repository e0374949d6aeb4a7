"""Approximate aggregations based on mergeable, bounded-size sketches that each task builds independently."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import ColumnOrName

# Theta sketches with 2^14 entries: 128 KB each, exact up to that cardinality, about 0.8% error above it.
_LG_NOMINAL_ENTRIES = 14

# The error of a frequent-items sketch with m counters is at most this factor times rows / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 1024


def distinct_sketch(col: ColumnOrName) -> Column:
    """Aggregate a group's distinct values into a theta sketch, which is unaffected by duplicates and row order."""
    return F.theta_sketch_agg(col, _LG_NOMINAL_ENTRIES)


def distinct_estimate(sketch_col: ColumnOrName) -> Column:
    """Aggregate a group's theta sketches into the estimated distinct count of their union."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _LG_NOMINAL_ENTRIES))


def approximate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return each group's ``count`` and named quantiles, with a relative rank error of at most ``rank_error``."""
    percentiles = F.percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    summary = df.groupBy(group_col).agg(
        F.count(value_col).alias("count"), percentiles.alias("_found")
    )
    return summary.select(
        group_col,
        "count",
        *[F.get("_found", i).alias(name) for i, name in enumerate(quantiles)],
    )


def frequent_values(
    df: DataFrame, value_col: str, min_share: float, tolerance: float
) -> DataFrame:
    """Find values in at least ``min_share`` of the non-null rows, with a count ``estimate`` and the exact ``total``.

    Values up to ``tolerance`` below the threshold may also be returned, and the error of each estimate is less than
    ``tolerance * total``. Runs in a single pass and shuffles only the per-task sketches, regardless of cardinality.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError(
            "the tolerance must be positive and smaller than the share, which is at most 1"
        )
    max_candidates = math.ceil(1 / (min_share - tolerance))
    num_counters = F.lit(
        max(math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance), max_candidates)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
    )
    return (
        df.select(value_col)
        .dropna()
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(value_col), num_counters
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(top_k).alias(value_col, "estimate"), "total")
        .filter(F.col("estimate") >= (min_share - tolerance / 2) * F.col("total"))
    )
