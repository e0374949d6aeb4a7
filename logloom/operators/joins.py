"""Skew-resistant equi-joins for five join types.

Null keys never match, and duplicate keys produce every matching pair. The result has the left columns followed by
the right columns; a join key with the same name on both sides appears once. No other column name may be shared.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators import skew
from logloom.operators.bloom import BloomFilter

# "anti" is symmetric: it returns the unmatched rows from both sides.
JOIN_TYPES = ("inner", "leftouter", "rightouter", "fullouter", "anti")


def normalize_join_type(name: str, allowed: Collection[str] = JOIN_TYPES) -> str:
    """Validate a case-insensitive join type and return its canonical name. ``outer`` is an alias for ``fullouter``."""
    how = "fullouter" if name.lower() == "outer" else name.lower()
    if how not in allowed:
        raise ValueError(
            f"unknown join type {name!r}; choose from {', '.join(allowed)}"
        )
    return how


def join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    min_hot_rows: int = skew.MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Join two large DataFrames, salting any keys that ``skew.find_hot_keys`` detects on either side."""
    how = normalize_join_type(how)
    if how == "anti":
        return _anti_join(left, right, left_key, right_key).unionByName(
            _anti_join(right, left, right_key, left_key), allowMissingColumns=True
        )
    # AQE splits skewed partitions by input size, so it would miss a key with small input but large join output.
    left_hot_keys = skew.find_hot_keys(left, left_key, min_hot_rows)
    right_hot_keys = skew.find_hot_keys(right, right_key, min_hot_rows)
    if not left_hot_keys and not right_hot_keys:
        joined_df = left.alias("l").join(
            right.alias("r"), _join_condition(left_key, right_key), how
        )
        return joined_df.select(*_output_columns(left, right, left_key, right_key))
    salted_left = skew.with_salt(
        left, left_key, left_hot_keys, right_hot_keys, is_left=True
    )
    salted_right = skew.with_salt(
        right, right_key, right_hot_keys, left_hot_keys, is_left=False
    )
    return salted_join(salted_left, salted_right, left_key, right_key, how)


def salted_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str
) -> DataFrame:
    """Join two DataFrames salted by ``skew.with_salt``. Supports every join type except ``anti``."""
    joined_df = left.alias("l").join(
        right.alias("r"),
        _join_condition(left_key, right_key) & _join_condition("_salt", "_salt"),
        how,
    )
    # A replicated row matches under at least one salt, so its other replicas must not be reported as unmatched.
    left_replicated = F.col("l._repeated")
    right_replicated = F.col("r._repeated")
    is_matched = left_replicated.isNotNull() & right_replicated.isNotNull()
    filtered_df = joined_df.filter(
        is_matched | ~F.coalesce(left_replicated, right_replicated)
    )
    return filtered_df.select(*_output_columns(left, right, left_key, right_key))


def _join_condition(left_col: str, right_col: str) -> Column:
    return F.col(f"l.{left_col}") == F.col(f"r.{right_col}")


def _output_columns(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> list[Column]:
    columns: dict[str, Column] = {}
    for side, df in (("l", left), ("r", right)):
        for name in df.drop("_salt", "_repeated").columns:
            column = F.col(f"{side}.{name}")
            if name in columns and not name == left_key == right_key:
                raise ValueError(f"both sides have a column named {name}")
            columns[name] = (
                F.coalesce(columns[name], column) if name in columns else column
            )
    return [column.alias(name) for name, column in columns.items()]


def _anti_join(
    df: DataFrame, other_df: DataFrame, key: str, other_key: str
) -> DataFrame:
    other_keys_df = other_df.select(F.col(other_key).alias("_other_key")).distinct()
    return skew.lookup_join(
        df, other_keys_df, F.col(key) == F.col("_other_key"), "left_anti"
    )


def bloom_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    left_key_filter: BloomFilter,
) -> DataFrame:
    """Run :func:`join`, pruning the right side with a Bloom filter of the left keys before the shuffle.

    The result always equals that of the plain join. Pruning is skipped for join types that return unmatched right
    rows. A filter too large to broadcast is folded to a smaller size, and the join removes the extra false positives.
    """
    if normalize_join_type(how) in ("inner", "leftouter"):
        right = left_key_filter.prefiltered(right, right_key)
    return join(left, right, left_key, right_key, how)


def enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_key: str,
    how: str = "inner",
    distinct: bool = True,
    max_broadcast_bytes: int = skew.MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each row to its single match in ``lookup_df``. ``inner`` drops unmatched rows; ``leftouter`` keeps them.

    ``lookup_df`` is broadcast if it is under ``max_broadcast_bytes``. In that case ``df`` is not shuffled unless
    ``distinct`` is set.
    """
    how = normalize_join_type(how, ("inner", "leftouter"))
    left = df.distinct() if distinct else df
    right = skew.broadcast_if_small(lookup_df, max_broadcast_bytes, store=True)
    joined_df = left.alias("l").join(
        right.alias("r"), _join_condition(key, lookup_key), how
    )
    return joined_df.select(*_output_columns(df, lookup_df, key, lookup_key))


def upsert_with_change_type(
    target_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Upsert ``changes_df`` into ``target_df`` by key, setting ``change_kind`` to inserted, updated or kept."""
    changed_keys_df = changes_df.select(key)
    unchanged_df = skew.lookup_join(
        target_df, changed_keys_df, key, "left_anti"
    ).withColumn("change_kind", F.lit("kept"))
    updated_keys_df = skew.find_matching_keys(target_df, changed_keys_df, key)
    upserts_df = changes_df.join(
        updated_keys_df.withColumn("change_kind", F.lit("updated")), key, "left"
    )
    return unchanged_df.unionByName(
        upserts_df.fillna({"change_kind": "inserted"})
    ).select(*target_df.columns, "change_kind")
