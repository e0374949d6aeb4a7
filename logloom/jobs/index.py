"""Jobs that index raw CSV files and look up values in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import folder_name
from logloom.jobs import Outcome, validate_paths_disjoint
from logloom.operators.filters import lookup_lines
from logloom.operators.index import RecordAttribute, FieldIndex
from logloom.sinks.bins import overwrite_bins
from logloom.sinks.text import write_delimited_records
from logloom.sources.lines import read_lines
from logloom.storage import scratch_scope


def _get_folder_names(spark: SparkSession, *values: str) -> list[str]:
    """Return the directory name for each value, using an inline table so that no Spark job is triggered."""
    return (
        spark.sql("VALUES (0)")
        .select(F.transform(F.lit(list(values)), folder_name))
        .first()[0]
    )


def _look_up(
    index: FieldIndex,
    field: int | RecordAttribute,
    data_path: str,
    output_path: str,
    value: str,
) -> Outcome:
    validate_paths_disjoint(index.spark, data_path, output_path)
    if index.field != field:
        raise ValueError(
            f"the index in {index.path} covers field {index.field}, not field {field}"
        )
    output_dir = f"{output_path}/{_get_folder_names(index.spark, value)[0]}"
    delimiter = field.delimiter if isinstance(field, RecordAttribute) else "\n"
    return Outcome(
        write_delimited_records(index.lookup(data_path, value), output_dir, delimiter),
        {"folder": output_dir},
    )


@scratch_scope()
def rebuild_index(
    spark: SparkSession,
    data_path: str,
    index_path: str,
    field: int,
    block_size: int | None = None,
    partitions: int | None = None,
) -> Outcome:
    """Build an index from each value of a zero-based field to the files containing it, replacing any existing index.

    With block_size set, the index also stores byte ranges, so lookups can skip most parts of a multipart file.
    """
    index = FieldIndex.build(
        spark, data_path, index_path, field, block_size, partitions
    )
    return Outcome(index.entries(), {"obsolete_folders": index.obsolete_folders()})


@scratch_scope()
def refresh_index(spark: SparkSession, data_path: str, index_path: str) -> Outcome:
    """Refresh an index incrementally, reading only new or modified files.

    The result is a diff of the old and new index entries, each marked as added, removed or kept.
    """
    old_index = FieldIndex.open(spark, index_path)
    new_index = old_index.refresh(data_path)
    old_df = old_index.entries()
    new_df = new_index.entries()
    joined_df = old_df.withColumn("was", F.lit(True)).join(
        new_df.withColumn("is", F.lit(True)), old_df.columns, "full"
    )
    change_kind = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("is").isNull(), "removed")
        .otherwise("kept")
    )
    return Outcome(
        joined_df.select(*old_df.columns, change_kind.alias("change_kind")),
        {"generation": new_index.generation},
    )


def fetch_locations(
    spark: SparkSession, index_path: str, output_path: str, values: Sequence[str]
) -> Outcome:
    """Overwrite each value's output directory with its indexed locations, without reading the data files."""
    validate_paths_disjoint(spark, index_path, output_path)
    if not (lookup_values := sorted(set(values))):
        raise ValueError("at least one value is needed")
    entries = FieldIndex.open(spark, index_path).fetch(lookup_values)
    locations = overwrite_bins(
        entries,
        folder_name("index_value"),
        _get_folder_names(spark, *lookup_values),
        output_path,
    )
    return Outcome(locations, report=locations)


def indexed_lookup(
    spark: SparkSession,
    data_path: str,
    index_path: str,
    output_path: str,
    field: int,
    value: str,
) -> Outcome:
    """Write the distinct lines whose field equals a value to that value's directory, using the index to prune reads.

    Fails if the index is stale or was built on a different field.
    """
    return _look_up(
        FieldIndex.open(spark, index_path), field, data_path, output_path, value
    )


@scratch_scope()
def index_records(
    spark: SparkSession, data_path: str, index_path: str, delimiter: str, attribute: str
) -> Outcome:
    """Index files of multi-line records by the values of an attribute, replacing any existing index."""
    index = FieldIndex.build(
        spark, data_path, index_path, RecordAttribute(attribute, delimiter)
    )
    return Outcome(index.entries(), {"obsolete_folders": index.obsolete_folders()})


def look_up_records(
    spark: SparkSession,
    data_path: str,
    index_path: str,
    output_path: str,
    delimiter: str,
    attribute: str,
    value: str,
) -> Outcome:
    """Write the distinct full records whose attribute equals a value to that value's directory, using the index.

    Only files listed in the index for that value are read. Fails if the index is stale or was built with a different
    field, attribute or delimiter.
    """
    return _look_up(
        FieldIndex.open(spark, index_path),
        RecordAttribute(attribute, delimiter),
        data_path,
        output_path,
        value,
    )


def scan_lookup(
    spark: SparkSession, data_path: str, output_path: str, field: int, value: str
) -> Outcome:
    """Write the distinct lines whose field equals a value to that value's directory, using a full scan."""
    validate_paths_disjoint(spark, data_path, output_path)
    output_dir = f"{output_path}/{_get_folder_names(spark, value)[0]}"
    return Outcome(
        write_delimited_records(
            lookup_lines(read_lines(spark, data_path), field, value), output_dir
        ),
        {"folder": output_dir},
    )
