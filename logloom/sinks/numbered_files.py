"""Write sorted rows to a fixed number of files that together form one ordered dataset.

There are two layouts. *Whole* files are written side by side as ``part-00000-...`` and so on, for tools that expect
single files. One task writes each file, so the file count limits write parallelism. With ``in_parts``, each logical
file is a ``file_no=N`` directory of ordered part files, which the whole cluster writes in parallel.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.functions.text import BYTE_ORDER_MARK
from logloom.sinks.text import write_csv
from logloom.sources import parts
from logloom.sources.files import with_row_numbers
from logloom.sources.records import read_delimited_records

_NO_FILE_SPLIT_OPTIONS = {"maxRecordsPerFile": "0"}


def write_ordered_rows(
    ordered_df: DataFrame, path: str, as_csv: bool, in_parts: bool
) -> DataFrame:
    """Write the output of ``ordering.total_order_sort`` or ``shuffle_rows`` to a new directory and read it back.

    Unless ``in_parts`` is set, the rows must have been ordered with ``whole_files``.
    """
    output_df, partition_cols = (
        (ordered_df, ["file_no"]) if in_parts else (ordered_df.drop("file_no"), [])
    )
    if as_csv:
        written_df = write_csv(output_df, path, by=partition_cols)
    else:
        output_df.write.options(**_NO_FILE_SPLIT_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(path)
        written_df = output_df.sparkSession.read.schema(output_df.schema).parquet(path)
    return (
        written_df
        if in_parts
        else written_df.withColumn("file_no", parts.part_number().cast("int"))
    )


def write_ordered_records(ordered_df: DataFrame, path: str, delimiter: str) -> None:
    """Write each ``record`` followed only by the delimiter. The rows must have been ordered with ``whole_files``.

    A record that overlaps its delimiter, such as ``a#`` before ``##``, would be ambiguous on read and raises an error.
    """
    is_unambiguous = F.instr(F.concat("record", F.lit(delimiter[:-1])), delimiter) == 0
    overlap_error = F.raise_error(
        F.concat(
            F.lit("a record runs into its delimiter: "), F.right("record", F.lit(80))
        )
    )
    records_df = ordered_df.select(
        F.when(is_unambiguous, F.col("record")).otherwise(overlap_error)
    )
    records_df.write.options(**_NO_FILE_SPLIT_OPTIONS).text(
        path, compression="none", lineSep=delimiter
    )


def read_ordered_records(
    spark: SparkSession, path: str, delimiter: str, row_number_col: str
) -> DataFrame:
    """Read each ``record`` written by :func:`write_ordered_records`, with its global row number and ``file_no``."""
    records_df = with_row_numbers(
        read_delimited_records(spark, path, delimiter), row_number_col
    )
    file_names = [
        name
        for name in storage.list_child_names(spark, path)
        if name.startswith("part-")
    ]
    # Readers strip a byte order mark (BOM) at the start of a file, but here it is part of the first record.
    if bom_files := [
        name
        for name in file_names
        if storage.file_starts_with(spark, f"{path}/{name}", BOM_UTF8)
    ]:
        first_rows = (
            records_df.filter(F.col("file").isin(bom_files))
            .groupBy("file")
            .min(row_number_col)
            .collect()
        )
        bom = F.when(
            F.col(row_number_col).isin([row_number for _, row_number in first_rows]),
            BYTE_ORDER_MARK,
        )
        records_df = records_df.withColumn("record", F.concat_ws("", bom, "record"))
    return records_df.select(
        row_number_col, parts.part_number("file").cast("int").alias("file_no"), "record"
    )
