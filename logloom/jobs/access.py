"""Jobs that ingest, partition, anonymize and aggregate internet access records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.counters import Counters
from logloom.functions.csv import may_contain_field
from logloom.functions.text import folder_name, null_if_empty
from logloom.functions.times import parse_epoch_range
from logloom.jobs import Outcome
from logloom.operators import access, clustering, sketches
from logloom.operators.aggregates import get_latest_per_key
from logloom.operators.filters import sample_percent
from logloom.operators.joins import upsert_with_change_type
from logloom.operators.ordering import shuffle_rows, total_order_sort
from logloom.sinks import numbered_files, require_paths_absent, write_table
from logloom.sinks.bins import write_bins
from logloom.sinks.keyed_table import KeyedTable
from logloom.sinks.loads import read_loads, write_load_partition
from logloom.sinks.text import write_csv, write_sequence_file
from logloom.sources.datasets import read_access_records, read_subscribers
from logloom.sources.delimited import parse_access_lines, parse_csv, validation_status
from logloom.sources.files import FILE_ORDER
from logloom.sources.lines import read_lines, scan_text
from logloom.sources.sequence_files import read_sequence_file
from logloom.storage import ScratchDirectory, scratch_scope


def ingest_access(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Load raw access files into typed Parquet in a single pass.

    Valid records go to the verdict=accepted partition. Other lines go to verdict=rejected with their reject reason.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    parsed_df = parse_access_lines(read_lines(spark, input_path))
    validated_df = parsed_df.withColumns(
        {"raw_line": F.when(is_rejected, F.col("line")), "verdict": validation_status()}
    ).drop("line")
    counters = Counters(
        accepted=F.count_if(~is_rejected), rejected=F.count_if(is_rejected)
    )
    return Outcome(
        write_bins(counters.watch(validated_df), "verdict", output_path).drop(
            "verdict"
        ),
        counters.read(),
    )


@scratch_scope()
def upsert_access(
    spark: SparkSession,
    input_path: str,
    archive_path: str,
    rejects_path: str,
    initial_path: str | None = None,
) -> Outcome:
    """Upsert raw access files into the archive, keeping the last record for each session id.

    A new archive is initialized from the records at the initial path. Invalid lines are written with their reject
    reason. The job is idempotent: repeating a load or restarting a failed one produces the same archive.
    """
    archive = KeyedTable.declare(spark, archive_path, schemas.ACCESS, ["session_id"])
    if initial_path and archive.is_new():
        archive.start_from(read_access_records(spark, initial_path))
    parsed_df = parse_csv(
        scan_text(spark, input_path), schemas.ACCESS, pad_short_lines=False
    )
    reason = F.coalesce(
        "reject_reason", F.when(F.col("session_id").isNull(), "no_session_id")
    )
    validated_df = parsed_df.withColumns(
        {"reject_reason": reason, "line": F.when(reason.isNotNull(), F.col("line"))}
    )
    parsed_df = ScratchDirectory(spark).keep(validated_df)

    counters = Counters(rejected=F.count("*"))
    rejected_df = parsed_df.select("file", "line", "reject_reason").dropna(
        subset="reject_reason"
    )
    write_table(counters.watch(rejected_df), rejects_path, replace=True)
    valid_df = parsed_df.filter(F.col("reject_reason").isNull()).drop(
        "line", "reject_reason"
    )
    existing_df = archive.read()
    changes_df = archive.upsert(get_latest_per_key(valid_df, archive.key, FILE_ORDER))
    return Outcome(
        upsert_with_change_type(existing_df, changes_df, "session_id"), counters.read()
    )


def _as_int32(count_col: str) -> Column:
    overflow_error = F.raise_error(
        "a count does not fit the 32 bits that readers expect; run shorter ranges and add them up"
    )
    return F.coalesce(F.col(count_col).try_cast("int"), overflow_error)


def profile_address(
    spark: SparkSession,
    output_path: str,
    input_path: str,
    address: str,
    start: str,
    end: str,
) -> Outcome:
    """Count one IP address's accesses per hour of the day, from raw access files.

    Start and end are inclusive bounds on the stop time, as yyyyMMddHHmmss in UTC. Each run writes a SequenceFile to
    a new subdirectory of the output, with the hour as a text key and the count as a 32-bit integer value.
    """
    if not address:
        raise ValueError("the address must not be empty")
    candidates_df = read_lines(spark, input_path).filter(
        may_contain_field("line", address)
    )
    profile_df = access.count_by_hour_of_day(
        parse_csv(candidates_df, schemas.ACCESS),
        address,
        *parse_epoch_range(start, end),
    )
    profile_dir = f"{output_path}/profile-{uuid.uuid4()}"
    write_sequence_file(profile_df, "hour_of_day", _as_int32("accesses"), profile_dir)
    output_df = read_sequence_file(
        spark, profile_dir, "hour_of_day string, accesses bigint"
    )
    return Outcome(output_df, {"folder": profile_dir}, output_df.orderBy("hour_of_day"))


def count_by_month(spark: SparkSession, input_path: str) -> Outcome:
    """Count accesses by the month of their stop time."""
    counts_df = access.count_by_month(read_access_records(spark, input_path))
    return Outcome(counts_df, report=counts_df.orderBy("stop_month"))


def bin_by_access_point(
    spark: SparkSession, input_path: str, output_path: str, few_files: bool = False
) -> Outcome:
    """Write full access records as Parquet partitioned by access point, and count rows and subscribers for each.

    Records without an access point name share one partition. By default every task writes a file to every partition.
    With --few-files, a rebalance shuffle produces fewer, evenly sized files and still splits a skewed access point
    across tasks.
    """
    binned_df = read_access_records(spark, input_path).withColumn(
        "access_point", folder_name("access_unit")
    )
    output_df = write_bins(
        binned_df.hint("rebalance", "access_point") if few_files else binned_df,
        "access_point",
        output_path,
    )
    counts_df = output_df.groupBy(
        "access_point", null_if_empty("access_unit").alias("access_unit")
    ).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("called_st_id").alias("subscriber_count"),
    )
    return Outcome(output_df, report=counts_df)


def sort_access(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    files: int = 10,
    as_csv: bool = False,
    in_parts: bool = False,
) -> Outcome:
    """Sort access records globally by stop time into numbered Parquet or CSV files.

    Records with equal stop times go to the same file. Excluding its most frequent stop time, no file holds more than
    1.5 times the average row count. The sort is distributed, and one task writes each file. With --in-parts, each
    file becomes a file_no=N directory written by multiple tasks.
    """
    require_paths_absent(spark, output_path)
    sorted_df = total_order_sort(
        read_access_records(spark, input_path),
        "stop_time",
        files,
        whole_files=not in_parts,
    )
    return Outcome(
        numbered_files.write_ordered_rows(sorted_df, output_path, as_csv, in_parts)
    )


def anonymize_access(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int,
    files: int = 10,
    in_parts: bool = False,
) -> Outcome:
    """Export access records as numbered CSV files in seeded random order, without IP address and access point.

    One task writes each file. With --in-parts, each file becomes a file_no=N directory written by multiple tasks,
    with the same rows in the same order. Keep the seed secret.
    """
    anonymized_df = read_access_records(spark, input_path, placed=True).drop(
        *access.IDENTIFYING_FIELDS
    )
    shuffled_df = shuffle_rows(
        anonymized_df, FILE_ORDER, seed, files, whole_files=not in_parts
    )
    return Outcome(
        numbered_files.write_ordered_rows(
            shuffled_df, output_path, as_csv=True, in_parts=in_parts
        )
    )


def sample_access(
    spark: SparkSession, input_path: str, output_path: str, percent: float, seed: int
) -> Outcome:
    """Write a simple random sample of the access records; 0.5 percent is one record in 200."""
    sample_df = sample_percent(
        read_access_records(spark, input_path, placed=True), percent, seed, FILE_ORDER
    )
    return Outcome(
        write_table(sample_df.drop(*FILE_ORDER).hint("rebalance"), output_path)
    )


def report_usage(
    spark: SparkSession, access_path: str, subscribers_path: str, output_path: str
) -> Outcome:
    """Write access, subscriber and byte counts by month and subscriber birth decade as CSV."""
    usage_df = access.aggregate_usage_by_birth_decade(
        read_access_records(spark, access_path),
        read_subscribers(spark, subscribers_path),
    )
    return Outcome(write_csv(usage_df, output_path))


def report_heaviest_subscribers(
    spark: SparkSession,
    access_path: str,
    subscribers_path: str,
    output_path: str,
    places: int = 10,
) -> Outcome:
    """Write the top subscribers by traffic for each access point as CSV."""
    input_dfs = read_access_records(spark, access_path), read_subscribers(
        spark, subscribers_path
    )
    return Outcome(
        write_csv(access.top_subscribers_by_traffic(*input_dfs, places), output_path)
    )


def list_visits(
    spark: SparkSession, input_path: str, output_path: str, idle_seconds: int = 1800
) -> Outcome:
    """Write each subscriber's visits with their time span and traffic. A gap over --idle-seconds ends a visit."""
    return Outcome(
        write_table(
            access.sessionize_visits(
                read_access_records(spark, input_path), idle_seconds
            ),
            output_path,
        )
    )


def report_peak_load(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Write each server's peak number of concurrent accesses, and when it was first reached, as CSV."""
    return Outcome(
        write_csv(
            access.compute_peak_concurrency(read_access_records(spark, input_path)),
            output_path,
        )
    )


@scratch_scope()
def group_by_shared_address(
    spark: SparkSession, input_path: str, output_path: str, max_sharers: int = 20
) -> Outcome:
    """Write groups of subscribers connected by shared IP addresses, ignoring addresses that exceed --max-sharers."""
    return Outcome(
        write_table(
            access.address_groups(read_access_records(spark, input_path), max_sharers),
            output_path,
        )
    )


def find_frequent_addresses(
    spark: SparkSession,
    input_path: str,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> Outcome:
    """Find IP addresses with at least --min-share of all accesses, such as shared gateways, in a single pass."""
    with_ip_df = read_access_records(spark, input_path).filter(F.col("client_ip") != "")
    frequent_df = sketches.frequent_values(
        with_ip_df, "client_ip", min_share, tolerance
    )
    result_df = frequent_df.toDF("client_ip", "access_estimate", "total_accesses")
    return Outcome(result_df, report=result_df)


def summarize_days(
    spark: SparkSession, input_path: str, summaries_path: str, load: str
) -> Outcome:
    """Write one sketch per day to the given load's partition, and estimate active subscribers across all loads.

    Late-arriving records add another sketch for their day. Rerunning a load overwrites its sketches.
    """
    daily_sketches_df = access.sketch_daily_activity(
        read_access_records(spark, input_path)
    )
    write_load_partition(daily_sketches_df, summaries_path, load)
    estimates_df = access.estimate_active_subscribers(
        read_loads(spark, summaries_path, daily_sketches_df.schema)
    )
    return Outcome(estimates_df, report=estimates_df.orderBy("grain", "time_period"))


@scratch_scope()
def cluster_habits(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    seed: int,
    clusters: int = 4,
) -> Outcome:
    """Cluster subscribers by hourly usage profile and write the centroids to the model path.

    The output has the cluster and squared distance to its centroid for each subscriber with at least ten accesses.
    """
    profiles_df = access.build_hourly_usage_profiles(
        read_access_records(spark, input_path)
    )
    assigned_df = clustering.assign_clusters(
        profiles_df, "called_st_id", "profile", clusters, seed
    )
    centroids_df = write_table(
        clustering.compute_centroids(assigned_df, "profile", 24), model_path
    )
    distance = clustering.squared_distance("profile", "mean_profile").alias(
        "squared_distance"
    )
    result_df = assigned_df.join(F.broadcast(centroids_df), "cluster_no").select(
        "called_st_id", "accesses", "cluster_no", distance
    )
    return Outcome(write_table(result_df, output_path), report=centroids_df)
