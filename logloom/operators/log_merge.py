"""Merge raw records from multiple collectors in timestamp order, without parsing or modifying them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordering import total_order_sort
from logloom.sources.accounting import ATTRIBUTE_NAMES, extract_attribute
from logloom.storage import ScratchDirectory

# Record delimiter for each feed.
DELIMITERS = {"access": "\n", "accounting": "\n\n"}


def sort_key(feed: str) -> Column:
    """Extract the timestamp of a raw ``record`` as a string.

    Access records use their first field with quotes removed; accounting records use their last event timestamp.
    """
    if feed not in DELIMITERS:
        raise ValueError(f"unknown feed {feed!r}; choose from {', '.join(DELIMITERS)}")
    if feed == "access":
        return F.replace(F.substring_index("record", ",", 1), F.lit('"')).alias(
            "sort_key"
        )
    return extract_attribute("record", ATTRIBUTE_NAMES["event_epoch"]).alias("sort_key")


def sort_records_by_time(
    records_df: DataFrame, key: Column, num_files: int
) -> DataFrame:
    """Sort by :func:`sort_key` (nulls first) and then by ``record`` text, with one partition per output file.

    A trailing newline, common on the last record of a file, is stripped. Empty and duplicate records are preserved.
    Records are staged in scratch storage so that logs are decompressed only once for counting, sampling and sorting.
    """
    record = F.col("record")
    trimmed_record = F.when(
        record.endswith("\n"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    keyed_df = ScratchDirectory(records_df.sparkSession).keep(
        records_df.select(trimmed_record.alias("record")).select(key, "record")
    )
    return total_order_sort(
        keyed_df, "sort_key", num_files, ties=["record"], whole_files=True
    )
