"""Grouped aggregations. All use partial aggregation before the shuffle, so a hot key shuffles one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions import ColumnOrName, as_column
from logloom.functions.text import find_first_keyword, null_if_empty, separated_tokens


def count_by(
    df: DataFrame, value: ColumnOrName, output_col: str, count_col: str
) -> DataFrame:
    """Count rows per non-null value, returning the columns ``output_col`` and ``count_col``."""
    values = df.select(as_column(value).alias(output_col))
    # Drop the null group by its count of 0; filtering on the value would evaluate its expression twice.
    return (
        values.groupBy(output_col)
        .agg(F.count(output_col).alias(count_col))
        .filter(F.col(count_col) > 0)
    )


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    return df.select(*columns).dropna().distinct()


def count_tokens(df: DataFrame, text: ColumnOrName, separator: str = ",") -> DataFrame:
    """Split text on ``separator`` and count the ``occurrences`` of each untrimmed, case-sensitive ``token``."""
    return count_by(
        df, F.explode(separated_tokens(text, separator)), "token", "occurrences"
    )


def count_by_vocabulary(
    df: DataFrame,
    text: ColumnOrName,
    vocabulary: Sequence[str],
    output_col: str,
    count_col: str,
) -> DataFrame:
    """Count rows by the first word of their text that appears in an upper-case vocabulary.

    Text with no match is counted as ``Unknown``, and null or empty text as ``Null or Empty``.
    """
    keyword = F.coalesce(find_first_keyword(text, vocabulary), F.lit("Unknown"))
    return count_by(
        df,
        F.when(null_if_empty(text).isNull(), "Null or Empty").otherwise(keyword),
        output_col,
        count_col,
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the row that sorts last by ``order_by``."""
    payload = F.struct(*[name for name in df.columns if name not in key_cols])
    latest = df.groupBy(*key_cols).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_last")
    )
    return latest.select(*key_cols, "_last.*").select(*df.columns)


def with_global_aggregates(
    df: DataFrame, source: DataFrame | None = None, **aggregates: Column
) -> DataFrame:
    """Add aggregates computed over all of ``source`` (``df`` by default) to every row."""
    summary = (df if source is None else source).agg(
        F.struct(*[v.alias(name) for name, v in aggregates.items()])
    )
    return df.withColumn("_totals", summary.scalar()).select(*df.columns, "_totals.*")


def build_histogram(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count the ``frequency`` of each value per group, ignoring null groups and values."""
    return (
        df.select(group_col, value_col)
        .dropna()
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("frequency"))
    )


def merge_histograms(
    histograms: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Merge partial histograms by summing their frequencies."""
    return histograms.groupBy(group_col, value_col).agg(
        F.sum("frequency").alias("frequency")
    )


def summarize_histograms(
    frequencies: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Compute each group's sorted ``histogram``, exact ``median`` and sample ``stddev`` (null for one observation).

    The cost per group depends on its number of distinct values, not on the number of underlying rows.
    """
    frequency = F.col("frequency")
    group_window = Window.partitionBy(group_col)
    mean = F.sum(F.col(value_col).cast("double") * frequency).over(
        group_window
    ) / F.sum(frequency).over(group_window)
    sum_of_squares = F.sum(frequency * F.col("_deviation") * F.col("_deviation"))
    return (
        frequencies.withColumn("_deviation", F.col(value_col) - mean)
        .groupBy(group_col)
        .agg(
            F.sort_array(F.collect_list(F.struct(value_col, "frequency"))).alias(
                "histogram"
            ),
            F.percentile(value_col, 0.5, frequency).alias("median"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("stddev"),
        )
    )


def compute_median_stddev(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` and sample ``stddev`` of each group's non-null values."""
    return summarize_histograms(
        build_histogram(df, group_col, value_col), group_col, value_col
    ).drop("histogram")
