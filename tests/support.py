"""Helpers for creating input files and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logloom import schemas
from logloom.session import configured
from logloom.sources.parts import write_parts


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the standard tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _to_nested_tuples(value: object) -> object:
    if isinstance(value, dict):
        return _to_nested_tuples(list(value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def in_order(rows: Iterable) -> list[tuple]:
    """Return rows as nested tuples, sorted by a key that ignores the least significant digits of floats."""
    return sorted(
        map(_to_nested_tuples, rows),
        key=lambda row: [f"{v:.6e}" if isinstance(v, float) else repr(v) for v in row],
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame and sort its rows with :func:`in_order`."""
    return in_order(df.collect())


def assert_same_rows(actual: DataFrame, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, tolerating float differences caused by summation order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = in_order(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        float_mask = [
            isinstance(a, float) and isinstance(b, float)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        matches = [
            math.isclose(a, b, rel_tol=1e-9) if is_float else a == b
            for a, b, is_float in zip(actual_row, expected_row, float_mask)
        ]
        assert all(matches), f"got {actual_row!r:.600}\nnot {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match DuckDB's result for the query."""
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    # PySpark cannot collect a timestamp on 0001-01-01, but it can collect the equivalent TIMESTAMP_NTZ in UTC.
    timestamp_columns = [name for name, dtype in actual.dtypes if dtype == "timestamp"]
    epoch = F.expr("TIMESTAMP_NTZ '1970'")
    utc_columns = {
        name: F.timestamp_add("MICROSECOND", F.unix_micros(name), epoch)
        for name in timestamp_columns
    }
    assert_same_rows(actual.withColumns(utc_columns), expected.to_pylist())


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    """Create files under ``root`` and return its path."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def write_in_parts(
    spark: SparkSession, root: Path, files: dict[str, list[str]], in_order: bool = True
) -> str:
    """Write each file's lines as multiple part files to simulate a large input. Return the path of ``root``."""
    rows = [
        (file_id, 3 * n - 20, line)
        for file_id, lines in enumerate(files.values())
        for n, line in enumerate(lines)
    ]
    lines_df = spark.createDataFrame(pd.DataFrame(rows[::-1]), schemas.ARCHIVED_LINES)
    files_df = spark.createDataFrame(
        pd.DataFrame(enumerate(files)), "file_id bigint, file_path string"
    ).coalesce(1)
    small_partition_conf = {
        "coalescePartitions.enabled": "false",
        "advisoryPartitionSizeInBytes": "100",
    }
    with configured(
        spark,
        {
            f"spark.sql.adaptive.{name}": value
            for name, value in small_partition_conf.items()
        },
    ):
        write_parts(lines_df, F.broadcast(files_df), str(root), in_order)
    return str(root)


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Return the lines of a text output directory, reading its part files in sorted order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).rglob("part-*"))
    )
    return text.split("\n")[:-1]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_aggregation_groups(df: DataFrame) -> int:
    """Execute the DataFrame and return the largest group count of any aggregate node, summed across its tasks."""
    df.collect()
    max_groups = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("Aggregate"):
            max_groups = max(max_groups, node.metrics().apply("numOutputRows").value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return max_groups
