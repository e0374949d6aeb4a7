"""Parse delimited text into typed DataFrames."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom import schemas
from logloom.functions import with_column_evaluated_once
from logloom.functions.csv import parse_csv_fields
from logloom.functions.text import null_if_empty, try_cast_field
from logloom.functions.times import access_time


def parse_csv(
    lines_df: DataFrame,
    schema: StructType,
    separator: str = ",",
    pad_short_lines: bool = True,
) -> DataFrame:
    """Parse each ``line`` and append the ``schema`` columns and a ``reject_reason``.

    The reason is ``broken_quoting``, ``too_many_fields`` or, if padding is disabled, ``too_few_fields``. All fields of
    a rejected line are null. In accepted lines, fields that are missing, empty or cannot be cast are null.
    """
    fields = F.col("_fields")
    reject_reason = F.when(fields.isNull(), "broken_quoting").when(
        F.size(fields) > len(schema), "too_many_fields"
    )
    if not pad_short_lines:
        reject_reason = reject_reason.when(
            F.size(fields) < len(schema), "too_few_fields"
        )
    valid_fields = F.when(reject_reason.isNull(), fields)
    typed_cols = [
        try_cast_field(null_if_empty(F.get(valid_fields, index)), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return with_column_evaluated_once(
        lines_df, "_fields", parse_csv_fields("line", separator)
    ).select(*lines_df.columns, *typed_cols, reject_reason.alias("reject_reason"))


def validation_status() -> Column:
    """Return ``accepted`` or ``rejected`` for each row produced by :func:`parse_csv`."""
    return F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")


def parse_access_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty access log lines with :func:`parse_csv`, converting start and stop times to timestamps."""
    parsed_df = parse_csv(lines_df.filter(F.col("line") != ""), schemas.ACCESS)
    return parsed_df.withColumns(
        {name: access_time(name) for name in ("stop_time", "start_time")}
    )


def read_csv_output(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    null_value: str = "",
) -> DataFrame:
    """Read ``sinks.text.write_csv`` output, preserving line breaks, surrounding whitespace and empty strings."""
    # An unquoted empty field is always null. A sentinel that never occurs keeps a quoted one as an empty string.
    null_sentinel = null_value or uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        escape='"',
        multiLine=True,
        lineSep="\n",
        nullValue=null_sentinel,
    )
