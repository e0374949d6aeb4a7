"""Bucketed sort-merge join: write two inputs once with matching buckets, then join them repeatedly without a shuffle.

Hot keys are salted at write time to avoid skewed buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logloom import storage
from logloom.operators import skew
from logloom.operators.joins import salted_join, normalize_join_type
from logloom.sinks import require_paths_absent

ROWS_PER_TASK = 4_000_000

_LAYOUT_FILE = "_layout.json"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The tables are external, so dropping one keeps its files.
    """
    table_name = f"logloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def prepare_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_path: str,
    right_path: str,
    buckets: int = 10,
    min_hot_rows: int = skew.MIN_HOT_KEY_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> None:
    """Write both inputs to new directories, salted, bucketed and sorted by join key.

    Each bucket is split into enough matching sub-buckets to meet ``rows_per_task``, and a join runs one task per
    sub-bucket. Spark's bucket ID n (the file name suffix) belongs to logical bucket n modulo ``buckets``.
    """
    spark = left.sparkSession
    if left.schema[left_key].dataType != right.schema[right_key].dataType:
        raise ValueError(
            "both keys must have the same type, or equal values would land in different buckets"
        )
    require_paths_absent(spark, left_path, right_path)
    buckets *= (left.count() + right.count()) // (buckets * rows_per_task) + 1
    left_hot = skew.find_hot_keys(left, left_key, min_hot_rows, buckets)
    right_hot = skew.find_hot_keys(right, right_key, min_hot_rows, buckets)
    pair_id = uuid.uuid4().hex
    _store(
        skew.with_salt(left, left_key, left_hot, right_hot, is_left=True),
        left_key,
        left_path,
        buckets,
        pair_id,
    )
    _store(
        skew.with_salt(right, right_key, right_hot, left_hot, is_left=False),
        right_key,
        right_path,
        buckets,
        pair_id,
    )


def _store(df: DataFrame, key: str, path: str, buckets: int, pair_id: str) -> None:
    spark = df.sparkSession
    writer = (
        df.repartition(buckets, key, "_salt")
        .write.bucketBy(buckets, key, "_salt")
        .sortBy(key, "_salt")
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=storage.qualify_path(spark, path)
        )
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "key": key,
        "buckets": buckets,
        "pair": pair_id,
    }
    storage.write_settings(spark, f"{path}/{_LAYOUT_FILE}", layout)


def _load_bucketed_table(
    spark: SparkSession, path: str, layout: dict[str, Any]
) -> DataFrame:
    location = (
        storage.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    bucket_cols = f"`{layout['key']}`, _salt"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet CLUSTERED BY ({bucket_cols}) "
            f"SORTED BY ({bucket_cols}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def join_prepared(
    spark: SparkSession, left_path: str, right_path: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two inputs written by :func:`prepare_join`. Anti joins are not supported."""
    how = normalize_join_type(how, ("inner", "leftouter", "rightouter", "fullouter"))
    left, right = (
        storage.read_settings(spark, f"{path}/{_LAYOUT_FILE}")
        for path in (left_path, right_path)
    )
    if left["pair"] != right["pair"]:
        raise ValueError(f"{left_path} and {right_path} were not prepared together")
    left_df = _load_bucketed_table(spark, left_path, left)
    right_df = _load_bucketed_table(spark, right_path, right)
    return salted_join(left_df.hint("merge"), right_df, left["key"], right["key"], how)
