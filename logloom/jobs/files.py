"""Jobs that search, count, validate and convert raw text files of any format."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.counters import Counters
from logloom.functions.text import full_match
from logloom.jobs import Outcome, validate_paths_disjoint
from logloom.operators import aggregates, calls, filters, log_merge
from logloom.sinks import numbered_files, require_paths_absent, write_table
from logloom.sinks.bins import write_bins
from logloom.sinks.text import (
    write_csv,
    write_key_value_text,
    write_delimited_records,
    write_sequence_file,
)
from logloom.sources import records
from logloom.sources.delimited import validation_status
from logloom.sources.files import FileFilter
from logloom.sources.lines import read_lines, scan_text
from logloom.sources.sequence_files import read_sequence_file
from logloom.storage import scratch_scope


def grep(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pattern: str = ".*",
    older_than_days: int | None = None,
    newer_than_days: int | None = None,
    path_pattern: str | None = None,
    today: date | None = None,
    keep_repeats: bool = False,
    delimiter: str = "\n",
) -> Outcome:
    """Write the distinct lines that fully match a regex, from files filtered by age and relative path.

    Excluded files are not opened. Omitted age limits and patterns match everything. Existing output is overwritten.
    With a delimiter other than newline, whole multi-line records are matched and written, each followed by the delimiter.
    """
    validate_paths_disjoint(spark, input_path, output_path)
    file_filter = FileFilter(path_pattern, older_than_days, newer_than_days, today)
    if delimiter == "\n":
        matches = filters.grep(
            read_lines(spark, input_path, file_filter), "line", pattern
        ).select("line")
    else:
        record_filter = records.RecordFilter(full_match("record", pattern))
        matches = records.read_delimited_records(
            spark, input_path, delimiter, file_filter, sieve=record_filter
        ).select("record")
    return Outcome(
        write_delimited_records(
            matches if keep_repeats else matches.distinct(), output_path, delimiter
        )
    )


def count_tokens(
    spark: SparkSession, input_path: str, output_path: str, separator: str = ","
) -> Outcome:
    """Split lines on a separator and write each token with its count as TSV, overwriting existing output."""
    validate_paths_disjoint(spark, input_path, output_path)
    counts = aggregates.count_tokens(read_lines(spark, input_path), "line", separator)
    write_key_value_text(counts, output_path, replace=True)
    # Tokens may contain tabs, so parse the count from after the last tab.
    count = F.substring_index("line", "\t", -1)
    token = F.left("line", F.length("line") - F.length(count) - 1)
    return Outcome(
        read_lines(spark, output_path)
        .select(token, count.cast("bigint"))
        .toDF(*counts.columns)
    )


@scratch_scope()
def list_offsets(
    spark: SparkSession, input_path: str, output_path: str, delimiter: str = "\n"
) -> Outcome:
    """Write each record with its source file and starting byte offset as TSV, quoting where needed."""
    return Outcome(
        write_csv(
            records.read_with_offsets(spark, input_path, delimiter),
            output_path,
            separator="\t",
        )
    )


@scratch_scope()
def split_records(
    spark: SparkSession, input_path: str, output_path: str, header_pattern: str
) -> Outcome:
    """Split files into numbered multi-line records at lines matching a header pattern, and write them as Parquet."""
    records_df = records.read_pattern_records(
        spark, input_path, header_pattern, numbered=True
    )
    line_count = (F.regexp_count("record", F.lit("\n")) + 1).cast("bigint")
    output_df = records_df.select(
        "file", "record_no", line_count.alias("line_count"), "record"
    )
    return Outcome(write_table(output_df, output_path))


@scratch_scope()
def split_at_delimiter(
    spark: SparkSession, input_path: str, output_path: str, delimiter: str
) -> Outcome:
    """Split files into records on a literal delimiter, and write them as Parquet with their file positions."""
    return Outcome(
        write_table(
            records.read_delimited_records(spark, input_path, delimiter), output_path
        )
    )


@scratch_scope()
def merge_logs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    feed: str,
    delimiter: str | None = None,
    files: int = 10,
) -> Outcome:
    """Merge the raw logs of a feed (access or accounting) into numbered, uncompressed files sorted by timestamp.

    Inputs may be plain, gzip or bzip2 files of any size. Records are written intact, each followed by the delimiter:
    by default a newline for access logs and a blank line for accounting logs. Equal timestamps go to the same file.
    """
    sort_key = log_merge.sort_key(feed)
    delimiter = log_merge.DELIMITERS[feed] if delimiter is None else delimiter
    validate_paths_disjoint(spark, input_path, output_path)
    require_paths_absent(spark, output_path)
    sorted_df = log_merge.sort_records_by_time(
        records.read_delimited_records(spark, input_path, delimiter), sort_key, files
    )
    counters = Counters(
        records=F.count("*"), without_time=F.count_if(F.col("sort_key").isNull())
    )
    numbered_files.write_ordered_records(
        counters.watch(sorted_df), output_path, delimiter
    )
    return Outcome(counters=counters.read())


def first_last_lines(spark: SparkSession, input_path: str) -> Outcome:
    """Report each file's first non-empty line and last line, to check headers and detect truncated files."""
    line_position = F.struct("block", "position")
    boundary_lines = (
        scan_text(spark, input_path)
        .groupBy("file")
        .agg(
            F.min_by("line", F.when(F.col("line") != "", line_position)).alias(
                "first_line"
            ),
            F.max_by("line", line_position).alias("last_line"),
        )
    )
    return Outcome(boundary_lines, report=boundary_lines)


def summarize_files(spark: SparkSession, input_path: str) -> Outcome:
    """Report line counts and uncompressed bytes for each plain or compressed file in a directory tree."""
    line_bytes = F.octet_length("line").cast("bigint")
    summary = (
        read_lines(spark, input_path)
        .groupBy("file")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(line_bytes == 0).alias("empty_lines"),
            F.sum(line_bytes).alias("text_bytes"),
            F.max(line_bytes).alias("longest_line"),
        )
    )
    return Outcome(summary, report=summary)


def drop_oversized(
    spark: SparkSession, input_path: str, output_path: str, max_bytes: int
) -> Outcome:
    """Write lines smaller than max_bytes, including the terminator. Report the file and size of each dropped line."""
    lines = read_lines(spark, input_path)
    counters = Counters(
        skipped_lines=F.count_if(filters.line_size("line") >= max_bytes)
    )
    valid_df, _ = filters.split_oversized(counters.watch(lines), "line", max_bytes)
    _, oversized_df = filters.split_oversized(lines, "line", max_bytes)
    report_df = oversized_df.select("file", filters.line_size("line").alias("size"))
    return Outcome(write_table(valid_df, output_path), counters.read(), report_df)


def to_sequence_files(
    spark: SparkSession, input_path: str, output_path: str, separator: str = ","
) -> Outcome:
    """Convert lines to SequenceFiles, using the text before the first separator as the key."""
    write_sequence_file(
        read_lines(spark, input_path),
        F.substring_index("line", separator, 1),
        "line",
        output_path,
    )
    return Outcome(read_sequence_file(spark, output_path))


def _read_call_records(spark: SparkSession, cdr_path: str, sms_path: str) -> DataFrame:
    cdr, sms = (
        calls.parse_call_records(
            read_lines(spark, path).withColumn("feed", F.lit(feed)),
            calls.SEPARATORS[feed],
        )
        for feed, path in (("cdr", cdr_path), ("sms", sms_path))
    )
    return cdr.union(sms)


def ingest_calls(
    spark: SparkSession, cdr_path: str, sms_path: str, output_path: str
) -> Outcome:
    """Ingest raw call detail records from the CDR and SMS feeds into one typed Parquet table in a single pass.

    Valid records go to the verdict=accepted partition. Invalid lines go to verdict=rejected with the rejection reason.
    """
    counters = Counters(
        accepted=F.count("record_type"), rejected=F.count("reject_reason")
    )
    validated_df = counters.watch(
        _read_call_records(spark, cdr_path, sms_path).withColumn(
            "verdict", validation_status()
        )
    )
    return Outcome(
        write_bins(validated_df, "verdict", output_path).drop("verdict"),
        counters.read(),
    )


@scratch_scope()
def describe_contacts(
    spark: SparkSession, cdr_path: str, sms_path: str, output_path: str
) -> Outcome:
    """Write each phone number's counts of contacts, reciprocal contacts, and contacts connected to each other.

    Useful for detecting bulk senders, which have many contacts but low reciprocity and clustering.
    """
    return Outcome(
        write_table(
            calls.build_contact_network(_read_call_records(spark, cdr_path, sms_path)),
            output_path,
        )
    )


def count_record_types(spark: SparkSession, input_path: str) -> Outcome:
    """Report the number of raw call detail records per record type."""
    counts = calls.count_record_types(read_lines(spark, input_path))
    return Outcome(counts, report=counts)


def count_sms_statuses(spark: SparkSession, input_path: str) -> Outcome:
    """Report the number of SMS records per delivery status, and the total of all other call records."""
    counts = calls.count_sms_and_others(read_lines(spark, input_path))
    return Outcome(counts, report=counts)
