"""Archive raw files as tables and restore them to files.

An archive consists of a file listing (``schemas.FILE_LISTING``) and the files' lines (``schemas.ARCHIVED_LINES``).
Restoring it lets a job that reads raw files reprocess days that are no longer in the landing directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom import storage
from logloom.functions import ColumnOrName
from logloom.functions.times import ntz_to_utc_timestamp
from logloom.operators.ordering import with_global_row_number
from logloom.operators.skew import broadcast_if_small, lookup_join
from logloom.sinks.text import preserve_leading_bom
from logloom.sources import parts
from logloom.sources.files import list_files, list_parts, with_row_numbers
from logloom.sources.lines import scan_text

# Offset added to a file ID so that its zero-padded 20-digit string sorts in ID order, even for negative IDs.
_ID_BASE = "10000000000000000000BD"


def build_archive_tables(
    spark: SparkSession, root: str, feed: str, first_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the listing and lines of the non-empty files under ``root``, assigning file IDs in path order."""
    modified_at = F.timestamp_add(
        "MILLISECOND", "modified", F.lit("1970-01-01").cast("timestamp_ntz")
    )
    listing_df = with_global_row_number(
        list_files(spark, root), ["file"], "number"
    ).select(
        (F.col("number") + first_id - 1).alias("file_id"),
        F.col("file").alias("file_path"),
        F.lit(feed).alias("feed"),
        modified_at.alias("modified_at"),
    )
    file_ids_df = broadcast_if_small(
        listing_df.select("file_id", F.col("file_path").alias("file"))
    )
    lines_df = with_row_numbers(scan_text(spark, root), "line_no").join(
        file_ids_df, "file"
    )
    return listing_df, lines_df.select(
        "file_id", "line_no", F.col("line").alias("line_text")
    )


def encode_file_name(original_path: ColumnOrName | None = None) -> Column:
    """Encode ``file_id`` as a unique file name, keeping the compression suffix of ``original_path``."""
    padded_id = F.lpad((F.col("file_id") + F.expr(_ID_BASE)).cast("string"), 20, "0")
    if original_path is None:
        return F.concat(padded_id, F.lit(".log"))
    return F.concat(padded_id, F.lit(".log"), parts.compression_suffix(original_path))


def decode_file_id(file_name: ColumnOrName = "file") -> Column:
    """Decode the file ID from a name produced by :func:`encode_file_name`."""
    return (
        F.substring(file_name, 1, 20).cast("decimal(20, 0)") - F.expr(_ID_BASE)
    ).cast("bigint")


def restore_files(lines_df: DataFrame, listing_df: DataFrame, root: str) -> None:
    """Write archived lines to the ``file_path`` of their ``file_id``, compressed if it ends in ``.gz`` or ``.bz2``.

    This is for tools that need single files, so each file is written by one task and then renamed to its final path.
    The library's own jobs can use ``sources.parts``, which has no such limit on parallelism.
    """
    spark = lines_df.sparkSession
    file_path = F.col("file_path")
    if unsafe_row := listing_df.filter(file_path.rlike(r"(\A|/)\.{0,2}(/|\z)")).first():
        raise ValueError(f"{unsafe_row.file_path!r} is not a plain relative path")
    files_df = listing_df.select(
        "file_id",
        file_path,
        F.sha2(file_path, 256).alias("file"),
        parts.compression_suffix(file_path).alias("suffix"),
    )
    is_file_start = (
        F.row_number().over(Window.partitionBy("file").orderBy("file_id", "line_no"))
        == 1
    )
    text = preserve_leading_bom(F.col("line_text"), is_file_start)
    for (suffix,) in files_df.select("suffix").distinct().collect():
        codec_files_df = files_df.filter(F.col("suffix") == suffix)
        writer = (
            lookup_join(lines_df, codec_files_df, "file_id", "inner")
            .select("file", text)
            .write.option("maxRecordsPerFile", 0)
        )
        with storage.ScratchDirectory(spark, parent=root) as scratch:
            staging_dir = scratch.path("files")
            writer.partitionBy("file").text(
                staging_dir, compression=parts.CODECS_BY_SUFFIX[suffix]
            )
            for partition_dir, target_path in codec_files_df.select(
                F.concat(F.lit(f"{staging_dir}/file="), "file"), file_path
            ).toLocalIterator():
                for part_name in storage.list_child_names(spark, partition_dir):
                    storage.rename(
                        spark, f"{partition_dir}/{part_name}", f"{root}/{target_path}"
                    )
    storage.make_folder(spark, root)


def restore_modification_times(listing_df: DataFrame, root: str) -> None:
    """Set each restored file's modification time to its ``modified_at`` in the listing."""
    spark = listing_df.sparkSession
    restored_df = list_parts(spark, root).join(
        listing_df, F.col("file") == F.col("file_path")
    )
    mtimes_df = restored_df.select(
        "part", F.unix_millis(ntz_to_utc_timestamp("modified_at"))
    )
    storage.set_modification_times(spark, root, mtimes_df.toLocalIterator())
