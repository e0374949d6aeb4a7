"""Read lines from plain, gzip and bzip2 text files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.functions.text import split_literal
from logloom.sources import parts
from logloom.sources.files import (
    FILE_PATH_COLUMN,
    FileFilter,
    file_name,
    block_position_columns,
    relative_path,
)


def scan_text(
    spark: SparkSession,
    path: str,
    choice: FileFilter | None = None,
    terminator: str | None = None,
    only: Sequence[str] | None = None,
    with_part: bool = False,
    named: bool = True,
) -> DataFrame:
    """Read each ``line`` of the files at or under ``path`` that match ``choice``, with the ``FILE_ORDER`` columns.

    ``only`` restricts the scan to the given sources or parts from ``files.list_parts``, which avoids listing the rest.
    Without a ``terminator``, lines end at LF, CR or CRLF. ``with_part`` adds the ``part`` that a line is stored in.
    If ``named`` is false, ``file`` stays a URI, so the caller can later apply ``files.file_name`` to fewer rows.
    """
    paths = [path]
    depth = parts.read_partition_depth(spark, path)
    if depth and terminator not in (None, "\n"):
        raise ValueError(
            "files in parts are cut at line feeds; use sources.records for other delimiters"
        )
    if only is not None:
        root = storage.root_folder(spark, path)
        paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", f"{root}/{name}") for name in only]
    scan_df = spark.read.text(
        paths, lineSep="\n" if depth else terminator, recursiveFileLookup=True
    )
    (block, position), line = block_position_columns(), F.col("value")
    if depth:
        block = parts.block_sort_key().alias("block")
        line = parts.unescape_line("value")
    if choice is not None:
        scan_df = scan_df.filter(choice.condition(file_name(spark, path)))
    file_path = file_name(spark, path) if named else F.col(FILE_PATH_COLUMN)
    part_cols = [relative_path(spark, path).alias("part")] if with_part else []
    return scan_df.select(
        file_path.alias("file"), block, position, line.alias("line"), *part_cols
    )


def read_lines(
    spark: SparkSession, path: str, choice: FileFilter | None = None
) -> DataFrame:
    """Return ``file`` and ``line`` for each line of the files at or under ``path`` that match ``choice``."""
    return scan_text(spark, path, choice).select("file", "line")


def read_key_value_text(
    spark: SparkSession, path: str, separator: str = "\t"
) -> DataFrame:
    """Split each line at its first separator into non-null ``key_text`` and ``value_text`` columns."""
    key_value = split_literal("line", separator, 2)
    return read_lines(spark, path).select(
        F.get(key_value, 0).alias("key_text"),
        F.coalesce(F.get(key_value, 1), F.lit("")).alias("value_text"),
    )
