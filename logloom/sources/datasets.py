"""Readers for job inputs, which may be raw text files, Parquet or keyed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom import schemas, storage
from logloom.functions.times import format_access_time, format_forum_time
from logloom.operators.aggregates import get_latest_per_key
from logloom.sinks.keyed_table import KeyedTable
from logloom.sources.delimited import parse_csv
from logloom.sources.files import FILE_ORDER, relative_path, with_row_numbers
from logloom.sources.lines import read_lines, scan_text
from logloom.sources.xml_rows import parse_forum_feed


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table (see ``schemas.TABLES``) in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from a data directory."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.endswith(".parquet") or KeyedTable.exists(spark, path):
        return True
    return (storage.find_first_data_file(spark, path) or "").endswith(".parquet")


def _read_stored_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format_time: Callable[[str], Column],
    placed: bool,
) -> DataFrame:
    """Read the ``schema`` columns of a stored table, dropping rejected rows and formatting timestamps as strings."""
    file_order_cols = []
    if placed:
        position = F.col("_metadata.row_index").alias("position")
        file_order_cols = [
            relative_path(spark, path).alias("file"),
            F.lit(0).alias("block"),
            position,
        ]
    if KeyedTable.exists(spark, path):
        df = KeyedTable.open(spark, path).read(*file_order_cols)
    else:
        df = spark.read.parquet(path).select("*", *file_order_cols)
    if "verdict" in df.columns:
        df = df.filter(F.col("verdict") == "accepted")
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    output_cols = [
        format_time(name).alias(name) if name in timestamp_cols else name
        for name in schema.names
    ]
    return df.select(*output_cols, *(FILE_ORDER if placed else ()))


def _parse_valid_csv_rows(lines_df: DataFrame, schema: StructType) -> DataFrame:
    return parse_csv(lines_df.filter(F.col("line") != ""), schema).filter(
        F.col("reject_reason").isNull()
    )


def read_access_records(
    spark: SparkSession, path: str, placed: bool = False
) -> DataFrame:
    """Read access records, skipping raw CSV lines that do not fit the schema.

    ``placed`` adds the ``FILE_ORDER`` columns, which uniquely identify a row even if it has exact duplicates.
    """
    if _is_parquet(spark, path):
        return _read_stored_table(
            spark, path, schemas.ACCESS, format_access_time, placed
        )
    valid_df = _parse_valid_csv_rows(scan_text(spark, path), schemas.ACCESS)
    return valid_df.select(*schemas.ACCESS.names, *(FILE_ORDER if placed else ()))


def read_subscribers(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer extract. Raw CSV files contain ID, name and birth date; their ``row_no`` is the line number.

    An empty directory raises ``FileNotFoundError``: it means the extract has not arrived, not that there are no
    customers.
    """
    if storage.find_first_data_file(spark, path) is None:
        raise FileNotFoundError(f"there are no subscriber files in {path}")
    if _is_parquet(spark, path):
        return spark.read.schema(schemas.SUBSCRIBERS).parquet(path)
    lines_df = with_row_numbers(scan_text(spark, path), "row_no")
    return _parse_valid_csv_rows(lines_df, schemas.SUBSCRIBER_FIELDS).select(
        *schemas.SUBSCRIBERS.names
    )


def read_forum(
    spark: SparkSession, path: str, feed: str, placed: bool = False
) -> DataFrame:
    """Read the forum's ``users``, ``posts`` or ``comments`` feed. ``placed`` adds the ``FILE_ORDER`` columns.

    For raw XML exports, only well-formed rows with an ID are read. Users and posts are re-exported when they change,
    so they are deduplicated to the latest row per ID. Comments are not deduplicated.
    """
    schema = schemas.FORUM_FEEDS[feed]
    if _is_parquet(spark, path):
        return _read_stored_table(spark, path, schema, format_forum_time, placed)
    key_col = schema.names[0]
    df = (
        parse_forum_feed(scan_text(spark, path), feed)
        .select(*schema.names, *FILE_ORDER)
        .dropna(subset=key_col)
    )
    if feed != "comments":
        df = get_latest_per_key(df, [key_col], FILE_ORDER)
    return df if placed else df.drop(*FILE_ORDER)


def read_accounting_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the accounting packets that the collector stored as Parquet."""
    return spark.read.schema(schemas.ACCOUNTING_EVENTS).parquet(path)


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list with one ``word`` per Parquet row or text line."""
    if _is_parquet(spark, path):
        return spark.read.schema(schemas.WORDS).parquet(path)
    return read_lines(spark, path).select(F.col("line").alias("word"))
