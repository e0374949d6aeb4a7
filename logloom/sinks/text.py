"""Writers for raw lines, tab-separated key-value pairs, CSV and SequenceFiles."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import ColumnOrName, as_column
from logloom.functions.text import BYTE_ORDER_MARK
from logloom.sinks import create_writer
from logloom.sources.delimited import read_csv_output
from logloom.storage import ScratchDirectory

_IDS_PER_PARTITION = 1 << 33
_HADOOP_WRITABLE_TYPES = {
    "string": "Text",
    "int": "IntWritable",
    "double": "DoubleWritable",
    "boolean": "BooleanWritable",
}


def format_delimited_line(*values: ColumnOrName, separator: str = "\t") -> Column:
    """Concatenate values into one unquoted line. Nulls become empty strings and line breaks become spaces."""
    line = F.concat_ws(
        separator,
        *[F.coalesce(as_column(value).cast("string"), F.lit("")) for value in values],
    )
    return F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def preserve_leading_bom(text: Column, is_file_start: Column) -> Column:
    """Double a byte order mark (BOM) at the start of a file, because readers strip the first one."""
    needs_extra_bom = is_file_start & text.startswith(BYTE_ORDER_MARK)
    return F.when(needs_extra_bom, F.concat(F.lit(BYTE_ORDER_MARK), text)).otherwise(
        text
    )


def _is_first_row_in_partition() -> Column:
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0


def write_lines(
    df: DataFrame,
    line: ColumnOrName,
    path: str,
    replace: bool = False,
    compression: str | None = None,
    terminator: str = "\n",
) -> None:
    """Write the ``line`` expression for each row so that it reads back unchanged."""
    lines_df = df.select(as_column(line).alias("line")).select(
        preserve_leading_bom(F.col("line"), _is_first_row_in_partition())
    )
    create_writer(lines_df, path, replace).option("maxRecordsPerFile", 0).text(
        path, compression=compression, lineSep=terminator
    )


def write_delimited_records(
    records_df: DataFrame, path: str, delimiter: str = "\n"
) -> DataFrame:
    """Overwrite ``path`` with a string column, each value followed by the delimiter. Return the written records.

    Newline-delimited records are read back from the output. Other records may end with part of their delimiter, so
    they are also materialized in a scratch directory and returned from there.
    """
    if delimiter != "\n":
        records_df = ScratchDirectory(records_df.sparkSession).keep(records_df)
    write_lines(
        records_df, records_df.columns[0], path, replace=True, terminator=delimiter
    )
    return (
        records_df
        if delimiter != "\n"
        else records_df.sparkSession.read.text(path).toDF(*records_df.columns)
    )


def write_key_value_text(
    df: DataFrame, path: str, separator: str = "\t", replace: bool = False
) -> None:
    """Write rows with :func:`format_delimited_line`. The first column is read as the key and the rest as the value."""
    write_lines(
        df, format_delimited_line(*df.columns, separator=separator), path, replace
    )


def write_csv(
    df: DataFrame,
    path: str,
    separator: str = ",",
    null: str = "",
    replace: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Write CSV without a header, quoting where needed and preserving whitespace. Return the written rows.

    The output is partitioned by the columns in ``by``.
    """
    first_col, dtype = df.drop(*by).dtypes[0]
    if dtype == "string":
        is_unquoted = ~F.col(first_col).rlike(f'["\r\n]|{re.escape(separator)}')
        df = df.withColumn(
            first_col,
            preserve_leading_bom(
                F.col(first_col), _is_first_row_in_partition() & is_unquoted
            ),
        )
    create_writer(df, path, replace).option("maxRecordsPerFile", 0).partitionBy(
        *by
    ).csv(
        path,
        sep=separator,
        escape='"',
        nullValue=null,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return read_csv_output(df.sparkSession, path, df.schema, separator, null)


def write_sequence_file(
    df: DataFrame, key: ColumnOrName, value: ColumnOrName, path: str
) -> None:
    """Write non-null key-value pairs as Hadoop SequenceFiles to a new directory.

    Spark supports this format only through the RDD API. Types not in ``_HADOOP_WRITABLE_TYPES`` are written as text.
    That includes ``bigint``: PySpark picks an integer's Writable class by its value, and one file cannot mix classes.
    """
    pairs_df = df.select(as_column(key).alias("key"), as_column(value).alias("value"))
    output_types = {
        name: dtype if dtype in _HADOOP_WRITABLE_TYPES else "string"
        for name, dtype in pairs_df.dtypes
    }
    pairs_df.select(
        *[F.col(name).cast(dtype) for name, dtype in output_types.items()]
    ).rdd.map(tuple).saveAsHadoopFile(
        path,
        "org.apache.hadoop.mapred.SequenceFileOutputFormat",
        keyClass=f"org.apache.hadoop.io.{_HADOOP_WRITABLE_TYPES[output_types['key']]}",
        valueClass=f"org.apache.hadoop.io.{_HADOOP_WRITABLE_TYPES[output_types['value']]}",
    )
