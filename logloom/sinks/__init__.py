"""Writers for text, XML, partitioned output, buckets and keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from logloom import storage


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if storage.exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def create_writer(df: DataFrame, path: str, replace: bool) -> DataFrameWriter:
    """Return a writer that fails if ``path`` exists or, with ``replace``, overwrites only previous job output.

    This prevents a mistyped argument from overwriting a log directory or an unrelated directory tree.
    """
    if not replace:
        return df.write.mode("errorifexists")
    names = storage.list_child_names(df.sparkSession, path)
    if unexpected := [name for name in names if not name.startswith(("part-", "_"))]:
        raise FileExistsError(
            f"{path} is not replaced, because it holds {unexpected[0]!r}, which is no job output"
        )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    create_writer(df, path, replace).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
