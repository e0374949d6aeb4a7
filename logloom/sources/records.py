"""Readers for multi-line records, split on header lines or on a literal delimiter.

Almost every record fits inside one file block and is extracted by the task that reads that block. Only the text at
the start and end of each block is shuffled, to be reassembled into *boundary records* that span blocks. Files are
read once, and the records that pass the filter are materialized in scratch storage. The result does not depend on
where the block boundaries fall.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.text import full_match, split_literal
from logloom.operators.skew import broadcast_if_small
from logloom.sources import parts
from logloom.sources.files import (
    BLOCK_KEY,
    FILE_ORDER,
    UNSPLITTABLE_FILE_PATTERN,
    FileFilter,
    file_name,
    list_files,
    sum_over_preceding_blocks,
    with_byte_offsets,
)
from logloom.sources.lines import scan_text
from logloom.storage import ScratchDirectory
from logloom.tasks import blocks

# A carriage return also terminates a line, so it never appears inside one and is safe to use as a header sentinel.
_HEADER_SENTINEL = "\r"

# Each line of a record is prefixed with a line feed, so any record shorter than this is empty.
_MIN_RECORD_SIZE = 2

# Block ID for the text before a file's first delimiter, chosen to sort ahead of the first real block.
_FILE_START_BLOCK = -1


def _identity(records: DataFrame) -> DataFrame:
    return records


@dataclass(frozen=True)
class RecordFilter:
    """A record filter that is pushed down to the block scan, so that rejected records are never materialized.

    ``rough`` is a predicate on the raw ``record``. Matching rows go through ``parse`` and are then filtered by ``fine``.
    """

    rough: Column | None = None
    parse: Callable[[DataFrame], DataFrame] = _identity
    fine: Column | None = None

    def apply(self, df: DataFrame, exempt: Column | bool = False) -> DataFrame:
        """Filter and parse the rows. Rows that match ``exempt`` bypass both predicates."""
        parsed_df = self.parse(
            df if self.rough is None else df.filter(self.rough | exempt)
        )
        return parsed_df if self.fine is None else parsed_df.filter(self.fine | exempt)


def _split_blocks(
    chunks_df: DataFrame,
    path: str,
    delimiter: str,
    min_size: int,
    record_expr: Column,
    sieve: RecordFilter,
) -> tuple[DataFrame, DataFrame]:
    """Split files, given as ordered ``text`` chunks, into filtered in-block records and raw boundary records.

    A boundary record runs from a block's last split point to the next split point. It is assigned to that block and
    sorts after the block's other records. The chunks come from a scan of ``path`` with ``named=False``, so file names
    are resolved only for the rows that pass the filter.
    """
    split_fn = partial(
        blocks.cut_blocks, delimiter=delimiter.encode(), min_size=min_size
    )
    split_df = (
        chunks_df.mapInArrow(split_fn, blocks.SPLIT_BLOCKS_SCHEMA)
        .withColumn("record", record_expr)
        .drop("text")
    )
    filtered_df = sieve.apply(split_df, exempt=F.col("head").isNotNull())
    staged_df = ScratchDirectory(chunks_df.sparkSession).keep(
        filtered_df.withColumn("file", file_name(chunks_df.sparkSession, path, "file"))
    )
    in_block_df = staged_df.filter(F.col("head").isNull()).drop("head", "tail", "size")

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_split_block = F.max(F.when(F.col("tail").isNotNull(), F.col("block"))).over(
        preceding_blocks
    )
    head = _build_fragment(
        F.coalesce("last_cut", F.lit(_FILE_START_BLOCK)),
        F.lit(1),
        F.col("head"),
        F.col("size"),
    )
    tail = _build_fragment(F.col("block"), F.col("position"), F.col("tail"), F.lit(0))
    boundary_df = (
        staged_df.dropna(subset="head")
        .withColumn("last_cut", last_split_block)
        .select("file", F.col("block").alias("source"), F.inline(F.array(head, tail)))
        .filter(F.col("text").isNotNull())
        .groupBy(*BLOCK_KEY)
        .agg(
            F.max("position").alias("position"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("source", "text")))["text"], ""
            ).alias("text"),
            F.sum("size").alias("size"),
        )
    )
    return in_block_df, boundary_df


def _build_fragment(
    block: Column, position: Column, text: Column, size: Column
) -> Column:
    return F.struct(
        block.alias("block"),
        position.alias("position"),
        text.alias("text"),
        size.alias("size"),
    )


def read_pattern_records(
    spark: SparkSession,
    path: str,
    header_pattern: str,
    numbered: bool = False,
    sieve: RecordFilter = RecordFilter(),
) -> DataFrame:
    """Read the lines between header lines as one newline-joined ``record`` each, sortable by ``FILE_ORDER``.

    A header is a line that fully matches the pattern. Headers and empty records are dropped; the lines before a
    file's first header also form a record. ``numbered`` adds ``record_no``, which starts at 1 in each file.
    """
    chunk = F.when(full_match("line", header_pattern), _HEADER_SENTINEL).otherwise(
        F.concat(F.lit("\n"), "line")
    )
    chunks_df = scan_text(spark, path, named=False).select(
        *BLOCK_KEY, chunk.alias("text")
    )
    record_expr = F.substr("text", F.lit(2))
    in_block_df, boundary_df = _split_blocks(
        chunks_df, path, _HEADER_SENTINEL, _MIN_RECORD_SIZE, record_expr, sieve
    )
    has_text = F.octet_length("text") >= _MIN_RECORD_SIZE
    records_df = in_block_df.unionByName(
        sieve.apply(
            boundary_df.filter(has_text).select(
                *FILE_ORDER, record_expr.alias("record")
            )
        )
    )
    if not numbered:
        return records_df
    counts_df = boundary_df.select(
        *BLOCK_KEY, (F.col("position") - (~has_text).cast("int")).alias("total")
    )
    offsets_df = counts_df.select(
        *BLOCK_KEY, sum_over_preceding_blocks("total").alias("earlier")
    )
    return (
        records_df.join(broadcast_if_small(offsets_df, store=True), BLOCK_KEY)
        .withColumn("record_no", F.col("earlier") + F.col("position"))
        .drop("earlier")
    )


def read_delimited_records(
    spark: SparkSession,
    path: str,
    delimiter: str,
    file_filter: FileFilter = FileFilter(),
    only: Sequence[str] | None = None,
    sieve: RecordFilter = RecordFilter(),
) -> DataFrame:
    """Split files on a literal delimiter into one ``record`` per row, sortable by ``FILE_ORDER``.

    Delimiters are matched from left to right. Empty records are kept, except for a trailing one at the end of a file.
    The result does not depend on file compression or size.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    scan = partial(scan_text, spark, path, only=only)
    if _supports_native_split(spark, path, delimiter):
        return sieve.apply(
            scan(file_filter, delimiter).withColumnRenamed("line", "record")
        )
    if parts.read_partition_depth(spark, path):
        lines_df = scan(file_filter, named=False).select(
            *BLOCK_KEY, F.concat("line", F.lit("\n")).alias("text")
        )
        in_block_df, boundary_df = _split_blocks(
            lines_df, path, delimiter, 0, F.col("text"), sieve
        )
        return in_block_df.unionByName(
            sieve.apply(_split_boundary_records(boundary_df, F.col("text"), delimiter))
        )

    # Spark splits incorrectly when a block starts inside a run of self-overlapping delimiters. Instead, let it split
    # only on the delimiter's last character, prepend that character to each chunk, and extract records from the chunks.
    last_char = delimiter[-1]
    chunks_df = scan(
        file_filter.narrowed(rf"(?!{UNSPLITTABLE_FILE_PATTERN}\z).*"),
        last_char,
        named=False,
    )
    chunks_df = chunks_df.select(
        *BLOCK_KEY, F.concat(F.lit(last_char), "line").alias("text")
    )
    in_block_df, boundary_df = _split_blocks(
        chunks_df, path, delimiter, 0, F.col("text"), sieve
    )

    is_terminated = F.col("is_closed") & _is_last_boundary()
    text = F.concat_ws(
        "",
        F.substr("text", F.when(F.col("block") == _FILE_START_BLOCK, 2).otherwise(1)),
        F.when(is_terminated, last_char),
    )
    reassembled_df = _split_boundary_records(
        boundary_df.join(_endings(spark, path, boundary_df, delimiter), "file", "left"),
        text,
        delimiter,
    )
    unsplittable_df = scan(
        file_filter.narrowed(UNSPLITTABLE_FILE_PATTERN), delimiter
    ).withColumnRenamed("line", "record")
    return in_block_df.unionByName(
        sieve.apply(reassembled_df.unionByName(unsplittable_df))
    )


def _endings(
    spark: SparkSession, path: str, boundary_df: DataFrame, delimiter: str
) -> DataFrame:
    """Flag each ``file`` with boundary records as ``is_closed`` if it ends with the delimiter's last character.

    The scan strips that character, so it has to be inferred: when it is present, the chunk sizes add up to the file
    size, allowing for a byte order mark. The uncompressed size of a bzip2 file is unknown. Such a file is known to end
    with the character if its last chunk is empty, as in a log that ends with a blank line; otherwise it is rescanned.
    """
    last_boundary_text = F.max_by("text", "block")
    last_chunk_is_empty = (last_boundary_text == "") | last_boundary_text.endswith(
        delimiter[-1]
    )
    file_stats_df = boundary_df.groupBy("file").agg(
        F.sum("size").alias("scanned"), last_chunk_is_empty.alias("is_closed")
    )
    is_bzip2 = F.col("file").endswith(".bz2")
    uncompressed_df = file_stats_df.filter(~is_bzip2).join(
        list_files(spark, path), "file"
    )
    endings_df = uncompressed_df.select(
        "file",
        (F.col("size") - F.col("scanned")).isin(0, len(BOM_UTF8)).alias("is_closed"),
    )
    endings_df = endings_df.union(
        file_stats_df.filter(is_bzip2 & F.col("is_closed")).select("file", "is_closed")
    )
    ambiguous_df = file_stats_df.filter(is_bzip2 & ~F.col("is_closed")).select(
        "file", "scanned"
    )
    file_names = [name for name, _ in ambiguous_df.collect()]
    return (
        endings_df.union(
            _rescan_file_endings(spark, path, file_names, ambiguous_df, delimiter)
        )
        if file_names
        else endings_df
    )


def _rescan_file_endings(
    spark: SparkSession,
    path: str,
    file_names: Sequence[str],
    files_df: DataFrame,
    delimiter: str,
) -> DataFrame:
    """Compute :func:`_endings` for files whose last chunk is not empty, with a rescan aggregated to one row per file.

    The rescan splits on a different character of the delimiter. If a file ends with the delimiter's last character,
    its chunks then exceed the original ``scanned`` size by the length of that other character. If the delimiter is a
    single repeated character, such a file instead has one left over at the end of its last record.
    """
    other_char = delimiter.rstrip(delimiter[-1])[-1:]
    chunks_by_file = scan_text(
        spark, path, terminator=other_char or delimiter, only=file_names
    ).groupBy("file")
    if not other_char:
        return chunks_by_file.agg(
            F.max_by(
                F.col("line").endswith(delimiter[-1]), F.struct("block", "position")
            )
        )
    sizes_df = chunks_by_file.agg(
        F.sum(F.octet_length("line") + len(other_char.encode())).alias("size")
    )
    return sizes_df.join(files_df, "file").select(
        "file", F.col("size") - F.col("scanned") == len(other_char.encode())
    )


def _supports_native_split(spark: SparkSession, path: str, delimiter: str) -> bool:
    return delimiter == "\n" or not (
        blocks.self_overlap_offsets(delimiter.encode())
        or parts.read_partition_depth(spark, path)
    )


def _is_last_boundary() -> Column:
    return F.col("block") == F.max("block").over(Window.partitionBy("file"))


def _split_boundary_records(
    boundary_df: DataFrame, text: Column, delimiter: str
) -> DataFrame:
    """Split boundary records on any delimiters that neither adjacent block could identify on its own."""
    return (
        boundary_df.select(
            *FILE_ORDER,
            _is_last_boundary().alias("is_last"),
            split_literal(text, delimiter).alias("pieces"),
        )
        .select(
            *FILE_ORDER,
            "is_last",
            F.size("pieces").alias("count"),
            F.posexplode("pieces").alias("n", "record"),
        )
        .filter(
            ~(
                F.col("is_last")
                & (F.col("n") == F.col("count") - 1)
                & (F.col("record") == "")
            )
        )
        .select(
            *BLOCK_KEY, (F.col("position") + F.col("n")).alias("position"), "record"
        )
    )


def read_with_offsets(
    spark: SparkSession, path: str, delimiter: str = "\n"
) -> DataFrame:
    """Read each ``record`` with its ``file`` and its starting ``byte_offset`` in the uncompressed text."""
    records_df = read_delimited_records(spark, path, delimiter)
    if not _supports_native_split(spark, path, delimiter):
        records_df = records_df.repartition(*BLOCK_KEY).sortWithinPartitions(
            *FILE_ORDER
        )
    sized_df = records_df.select(
        *BLOCK_KEY,
        "record",
        (F.octet_length("record") + len(delimiter.encode())).alias("size"),
    )
    return with_byte_offsets(sized_df).select("file", "byte_offset", "record")
