"""Nest child rows inside their parent rows as arrays of structs.

Each array holds the children's non-key columns, sorted by those columns in order. Parents without children get an
empty array, and orphaned children are dropped. Parent keys must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordering import with_global_row_number
from logloom.operators.skew import broadcast_if_small, lookup_join

PAGE_SIZE = 10_000


def _to_child_structs(children_df: DataFrame, key: str, foreign_key: str) -> DataFrame:
    child_struct = F.struct(
        *[name for name in children_df.columns if name != foreign_key]
    )
    return children_df.dropna(subset=foreign_key).select(
        F.col(foreign_key).alias(key), child_struct.alias("_child")
    )


def _with_child_arrays(
    parents_df: DataFrame, structs_df: DataFrame, key: str, array_col: str
) -> DataFrame:
    arrays_df = structs_df.groupBy(key).agg(
        F.sort_array(F.collect_list("_child")).alias(array_col)
    )
    # Avoid a broadcast: the arrays are already partitioned by key and expand to many times their shuffle size.
    nested_df = parents_df.join(arrays_df.hint("merge"), key, "left")
    return nested_df.select(
        *parents_df.columns, F.coalesce(array_col, F.array()).alias(array_col)
    )


def nest_children(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    foreign_key: str,
    array_col: str,
) -> DataFrame:
    """Collect all children of each parent into the array column ``array_col``, with one row per parent.

    Use :func:`nest_in_pages` if a parent may have more children than fit in a single row.
    """
    structs_df = lookup_join(
        _to_child_structs(children_df, key, foreign_key),
        parents_df.select(key),
        key,
        "left_semi",
    )
    return _with_child_arrays(parents_df, structs_df, key, array_col)


def nest_in_pages(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    foreign_key: str,
    array_col: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Like :func:`nest_children`, but split each parent's array into pages of at most ``page_size`` children.

    The parent is repeated for each ``page_no`` from 1 to ``page_count``; concatenating its pages in order gives the
    full array. Children of hot keys are numbered with a range-partitioned sort, so row and task sizes stay bounded.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one child")
    structs_df = _to_child_structs(children_df, key, foreign_key)
    default_page_df = parents_df.withColumns(
        dict.fromkeys(["page_no", "page_count"], F.lit(1).cast("bigint"))
    )
    hot_keys_df = broadcast_if_small(
        structs_df.groupBy(key).count().filter(F.col("count") > page_size).select(key),
        store=True,
    )
    if hot_keys_df.isEmpty():
        return _with_child_arrays(default_page_df, structs_df, key, array_col)
    single_page_df = _with_child_arrays(
        default_page_df.join(hot_keys_df, key, "left_anti"),
        structs_df.join(hot_keys_df, key, "left_anti"),
        key,
        array_col,
    )
    pages_df = _paginate_children(
        structs_df.join(hot_keys_df, key, "left_semi"), key, array_col, page_size
    )
    multi_page_df = pages_df.join(
        broadcast_if_small(parents_df.join(hot_keys_df, key, "left_semi"), store=True),
        key,
    )
    return single_page_df.unionByName(multi_page_df).select(
        *default_page_df.columns, array_col
    )


def _paginate_children(
    structs_df: DataFrame, key: str, array_col: str, page_size: int
) -> DataFrame:
    numbered_df = with_global_row_number(structs_df, [key, "_child"], "_number")
    parent_stats_df = numbered_df.groupBy(key).agg(
        F.min("_number").alias("_first"),
        F.ceil(F.count("*") / page_size).alias("page_count"),
    )
    page_no = F.floor((F.col("_number") - F.col("_first")) / page_size) + 1
    # Group by a struct so Spark cannot reuse the join's partitioning, which colocates all children of a parent.
    page_key = F.struct(key, page_no.alias("page_no"), "page_count").alias("_page")
    by_page = numbered_df.join(broadcast_if_small(parent_stats_df), key).groupBy(
        page_key
    )
    return by_page.agg(F.sort_array(F.collect_list("_child")).alias(array_col)).select(
        "_page.*", array_col
    )


def merge_pages(pages_df: DataFrame, array_col: str) -> DataFrame:
    """Merge pages into one row per parent for consumers that need the full array. Single pages are not shuffled."""
    parent_cols = pages_df.drop("page_no", "page_count", array_col).columns
    full_array = F.flatten(
        F.sort_array(F.collect_list(F.struct("page_no", array_col)))[array_col]
    )
    merged_df = (
        pages_df.filter(F.col("page_count") > 1)
        .groupBy(*parent_cols)
        .agg(full_array.alias(array_col))
    )
    return (
        pages_df.filter(F.col("page_count") == 1)
        .select(*parent_cols, array_col)
        .union(merged_df)
    )
