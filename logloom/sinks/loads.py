"""A Parquet table with one partition per named load. Rewriting a load overwrites it, so retries are idempotent."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logloom import storage
from logloom.sinks import write_table


def write_load_partition(df: DataFrame, path: str, load_id: str) -> None:
    """Write ``df`` to the table's ``load_id`` subdirectory, overwriting any previous output for that load."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id, re.ASCII):
        raise ValueError(
            f"{load_id!r} is no plain name for a load; use letters, digits, dots and dashes"
        )
    write_table(df, f"{path}/{load_id}", replace=True)


def read_loads(
    spark: SparkSession, path: str, schema: StructType, without: str | None = None
) -> DataFrame:
    """Read all loads, optionally excluding the one named ``without``. Return an empty DataFrame if there are none."""
    load_ids = [
        name
        for name in storage.list_child_names(spark, path)
        if name != without and name[0].isalnum()
    ]
    return spark.read.schema(schema).parquet(
        *[f"{path}/{name}" for name in load_ids], recursiveFileLookup=True
    )
