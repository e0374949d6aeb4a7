"""Jobs that query and compact stored tables, and archive and restore raw files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from logloom import schemas
from logloom.jobs import Outcome, validate_paths_disjoint
from logloom.plans.catalog import QUERIES
from logloom.sinks import require_paths_absent, write_table
from logloom.sinks.keyed_table import KeyedTable
from logloom.sources import archive, parts
from logloom.storage import scratch_scope


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> Outcome:
    """Run a predefined query on a directory of the standard tables, and report the result or write it as Parquet."""
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    return (
        Outcome(write_table(result_df, output_path))
        if output_path
        else Outcome(result_df, report=result_df)
    )


def compact_table(spark: SparkSession, table_path: str) -> Outcome:
    """Compact a keyed table's upserts into a single snapshot, and report the obsolete directories."""
    table = KeyedTable.open(spark, table_path)
    table.compact()
    return Outcome(table.read(), {"obsolete_folders": table.obsolete_folders()})


@scratch_scope()
def archive_files(
    spark: SparkSession,
    input_path: str,
    feed: str,
    listing_path: str,
    lines_path: str,
    first_id: int = 1,
) -> Outcome:
    """Archive a directory of raw text files as two Parquet tables: a file listing and the files' lines."""
    for output_path in (listing_path, lines_path):
        validate_paths_disjoint(spark, input_path, output_path)
    listing, lines = archive.build_archive_tables(spark, input_path, feed, first_id)
    return Outcome(
        write_table(lines, lines_path), report=write_table(listing, listing_path)
    )


def restore_files(
    spark: SparkSession,
    listing_path: str,
    lines_path: str,
    output_path: str,
    in_parts: bool = True,
) -> Outcome:
    """Restore archived files to a new directory, preserving their paths, compression and modification times.

    Multipart files are written in parallel across the cluster, support any file name, and are read as single files by
    all logloom jobs. Single files (--no-in-parts) are compatible with other tools, but each is written by one task.
    """
    require_paths_absent(spark, output_path)
    listing = spark.read.schema(schemas.FILE_LISTING).parquet(listing_path)
    lines = spark.read.schema(schemas.ARCHIVED_LINES).parquet(lines_path)
    if in_parts:
        parts.write_parts(lines, listing, output_path)
    else:
        archive.restore_files(lines, listing, output_path)
    archive.restore_modification_times(listing, output_path)
    return Outcome(listing)
