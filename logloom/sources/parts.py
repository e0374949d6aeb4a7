"""Multipart text files, stored as directories of part files so that many tasks can write one logical file.

A file's content is the concatenation of its parts in part-number order. Its path is encoded in the partition
directories above them, escaped so that any name can be stored and Spark treats none as hidden::

    access/_late 1.csv.gz    is    in0=-access~2F/in1=-_late+1.csv.gz/part-00007-<id>.txt.gz

A metadata file in the root identifies this layout, and the library's readers then expose the logical files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.functions import ColumnOrName
from logloom.functions.text import BYTE_ORDER_MARK
from logloom.operators.skew import lookup_join

CODECS_BY_SUFFIX = {"": "none", ".gz": "gzip", ".bz2": "bzip2"}

_METADATA_FILE = "_parts.json"
_FOLDER_NAME_PATTERN = r".{1,197}?(?:~2F|\z)|.{200}"
_PART_OFFSET_STRIDE = 1 << 40

# Readers strip a byte order mark (BOM) at the start of a part file, so a line that starts with one is prefixed with
# a character that never occurs in lines.
_LINE_ESCAPE_CHAR = "\r"


def read_partition_depth(spark: SparkSession, path: str) -> int:
    """Return the number of partition levels that encode a file's path under ``path``, or 0 for regular files."""
    metadata_path = f"{storage.root_folder(spark, path)}/{_METADATA_FILE}"
    return (
        storage.read_settings(spark, metadata_path)["depth"]
        if storage.exists(spark, metadata_path)
        else 0
    )


def compression_suffix(path: ColumnOrName) -> Column:
    """Extract a path's compression suffix, which is a key of ``CODECS_BY_SUFFIX``."""
    return F.regexp_extract(path, r"\.(?:gz|bz2)\z", 0)


def write_parts(
    lines_df: DataFrame, listing_df: DataFrame, root: str, preserve_order: bool = True
) -> None:
    """Write archived lines as multipart files, using the listing to map each ``file_id`` to its ``file_path``.

    Paths that end in ``.gz`` or ``.bz2`` are compressed. With ``preserve_order``, lines are range-partitioned and
    sorted. Otherwise they are only rebalanced by file, in arbitrary order. Either way, a small file produces few parts
    and a large one is spread over many tasks.
    """
    escaped_path = F.replace(
        F.replace(F.url_encode("file_path"), F.lit("*"), F.lit("%2A")),
        F.lit("%"),
        F.lit("~"),
    )
    suffix_col = compression_suffix("file_path").alias("suffix")
    files_df = listing_df.select(
        "file_id",
        suffix_col,
        F.regexp_extract_all(escaped_path, F.lit(_FOLDER_NAME_PATTERN), 0).alias(
            "names"
        ),
    )
    depth_by_suffix = dict(
        files_df.groupBy("suffix").agg(F.max(F.size("names"))).collect()
    )
    path_segments = [
        F.coalesce(F.get("names", level), F.lit(""))
        for level in range(max([1, *depth_by_suffix.values()]))
    ]
    for suffix in depth_by_suffix or [""]:
        codec_lines_df = lookup_join(
            lines_df, files_df.filter(F.col("suffix") == suffix), "file_id", "inner"
        )
        write_named_parts(
            codec_lines_df,
            path_segments,
            root,
            preserve_order,
            CODECS_BY_SUFFIX[suffix],
        )


def write_named_parts(
    lines_df: DataFrame,
    path_segments: list[Column],
    root: str,
    preserve_order: bool,
    codec: str = "none",
) -> None:
    """Write lines as in :func:`write_parts`, taking file paths from ``path_segments``, which must need no escaping."""
    partition_cols = {
        f"in{level}": F.concat(F.lit("-"), segment)
        for level, segment in enumerate(path_segments)
    }
    if preserve_order:
        range_partitioned_df = lines_df.repartitionByRange(
            "file_id", "line_no"
        ).withColumns(partition_cols)
        output_df = range_partitioned_df.sortWithinPartitions(
            *partition_cols, "file_id", "line_no"
        )
    else:
        output_df = lines_df.hint("rebalance", "file_id").withColumns(partition_cols)
    text = F.col("line_text")
    escaped_text = F.when(
        text.startswith(BYTE_ORDER_MARK), F.concat(F.lit(_LINE_ESCAPE_CHAR), text)
    ).otherwise(text)
    writer = (
        output_df.select(*partition_cols, escaped_text)
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
    )
    writer.partitionBy(*partition_cols).text(root, compression=codec)
    storage.write_settings(
        lines_df.sparkSession, f"{root}/{_METADATA_FILE}", {"depth": len(path_segments)}
    )


def part_directory(part_path: Column) -> Column:
    """Return the directory that contains a part file."""
    return F.substring_index(part_path, "/part-", 1)


def part_to_file_path(part_path: Column, depth: int) -> Column:
    """Decode a part file's path into the path of its logical file."""
    partition_prefixes = ["in0=-", *(f"/in{level}=-" for level in range(1, depth))]
    escaped_path = reduce(
        lambda path, prefix: F.replace(path, F.lit(prefix)),
        partition_prefixes,
        part_directory(part_path),
    )
    unescaped_path = F.url_decode(F.replace(escaped_path, F.lit("~"), F.lit("%")))
    return F.when(
        part_path.contains("~") | part_path.contains("+"), unescaped_path
    ).otherwise(escaped_path)


def part_number(file_name_col: str = "_metadata.file_name") -> Column:
    """Extract the number from a Spark part file name, by default that of the scanned row's source file."""
    return F.substring_index(
        F.substr(file_name_col, F.lit(len("part-") + 1)), "-", 1
    ).cast("bigint")


def block_sort_key() -> Column:
    """Return a sort key that orders blocks across all parts of a file."""
    return part_number() * _PART_OFFSET_STRIDE + F.col("_metadata.file_block_start")


def unescape_line(line_col: str) -> Column:
    """Strip the escape character added on write. Part files must be read with LF as the only line terminator."""
    return F.when(
        F.col(line_col).startswith(_LINE_ESCAPE_CHAR), F.substr(line_col, F.lit(2))
    ).otherwise(F.col(line_col))
