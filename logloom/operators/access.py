"""Reports over internet access records, subscribers and accounting sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import with_column_evaluated_once
from logloom.functions.text import null_if_empty
from logloom.functions.times import (
    DAY,
    END_OF_CALENDAR,
    access_time,
    truncate_to_hour,
    extract_leading_year,
    utc_date,
    utc_hour,
)
from logloom.operators import graphs, intervals, sketches
from logloom.operators.aggregates import count_by, distinct_values, get_latest_per_key
from logloom.operators.ordering import top_k_per_group
from logloom.operators.skew import lookup_join
from logloom.storage import ScratchDirectory

# Fields that reveal a subscriber's location and are dropped from anonymized releases.
IDENTIFYING_FIELDS = ("client_ip", "access_unit")

# Sessions longer than this come from corrupt packets.
MAX_SESSION_SECONDS = 366 * DAY


def _valid_byte_count(column: str) -> Column:
    """Replace negative and null byte counts, which devices report for unknown values, with 0."""
    return F.greatest(column, F.lit(0))


def _traffic_aggregates() -> list[Column]:
    return [
        F.count("*").alias("accesses"),
        F.sum(_valid_byte_count("input_bytes")).alias("input_total"),
        F.sum(_valid_byte_count("output_bytes")).alias("output_total"),
    ]


def with_valid_stop(accesses: DataFrame) -> DataFrame:
    """Parse the stop time into a ``stopped_at`` timestamp and drop records where it is invalid."""
    return with_column_evaluated_once(
        accesses, "stopped_at", access_time("stop_time")
    ).dropna(subset="stopped_at")


def get_latest_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the latest record per ``user_id``. Corrections are appended to the extract, so the last row is current."""
    return get_latest_per_key(
        subscribers.filter(F.col("user_id").isNotNull()), ["user_id"], ["row_no"]
    ).drop("row_no")


def count_by_hour_of_day(
    accesses: DataFrame, client_ip: str, start_epoch: int, end_epoch: int
) -> DataFrame:
    """Count one IP's ``accesses`` by two-digit ``hour_of_day`` of the stop time, within an inclusive time range."""
    ip_accesses = with_valid_stop(accesses.filter(F.col("client_ip") == client_ip))
    in_range = ip_accesses.filter(
        F.unix_seconds("stopped_at").between(start_epoch, end_epoch)
    )
    return count_by(
        in_range, F.lpad(utc_hour("stopped_at"), 2, "0"), "hour_of_day", "accesses"
    )


def count_by_month(accesses: DataFrame) -> DataFrame:
    """Count ``accesses`` per ``stop_month``, formatted as ``yyyyMM``."""
    return count_by(
        with_valid_stop(accesses),
        F.substring("stop_time", 1, 6),
        "stop_month",
        "accesses",
    )


def sessionize_visits(accesses: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessionize each subscriber's accesses into chronologically numbered visits with time span and traffic totals.

    A visit ends when the subscriber has had no open access for more than ``idle_seconds``. Records are deduplicated,
    and those with no subscriber, invalid timestamps or a start time after the stop time are dropped.
    """
    deduplicated = accesses.dropna(subset="called_st_id").distinct()
    epochs = F.struct(
        *[
            F.unix_seconds(access_time(f"{bound}_time")).alias(bound)
            for bound in ("start", "stop")
        ]
    )
    spans = with_column_evaluated_once(deduplicated, "_epochs", epochs).select(
        "called_st_id",
        "_epochs.*",
        F.lit(1).alias("accesses"),
        *[
            _valid_byte_count(f"{direction}_bytes").alias(f"{direction}_total")
            for direction in ("input", "output")
        ],
    )
    merged = intervals.merge_intervals(
        spans.filter("start <= stop"), "called_st_id", "start", "stop", idle_seconds
    )
    visits = merged.withColumns(
        {bound: F.timestamp_seconds(bound) for bound in ("start", "stop")}
    )
    return visits.withColumnsRenamed(
        {"run_no": "visit_no", "start": "visit_start", "stop": "visit_stop"}
    )


def aggregate_hourly_traffic(accesses: DataFrame) -> DataFrame:
    """Aggregate accesses and bytes per hour and access point (batch or streaming). Null names become empty strings."""
    unit = F.coalesce("access_unit", F.lit("")).alias("access_unit")
    return (
        with_valid_stop(accesses)
        .groupBy(truncate_to_hour("stopped_at").alias("hour_start"), unit)
        .agg(*_traffic_aggregates())
    )


def aggregate_usage_by_birth_decade(
    accesses: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Aggregate distinct accesses, subscribers and bytes per month and birth decade (-1 if unknown).

    Accesses are pre-aggregated per subscriber and month so that high-volume fleet accounts do not skew the join.
    """
    monthly_usage = (
        with_valid_stop(accesses.distinct())
        .groupBy(
            F.substring("stop_time", 1, 6).alias("stop_month"),
            F.col("called_st_id").alias("user_id"),
        )
        .agg(*_traffic_aggregates())
    )
    year = extract_leading_year("birth_date")
    decades = get_latest_subscribers(
        subscribers.select(
            "row_no", "user_id", (year - year % 10).alias("birth_decade")
        )
    )
    return (
        monthly_usage.join(decades, "user_id", "left")
        .fillna({"birth_decade": -1})
        .groupBy("stop_month", "birth_decade")
        .agg(
            F.sum("accesses").alias("accesses"),
            F.count("user_id").alias("subscriber_count"),
            F.sum("input_total").alias("input_total"),
            F.sum("output_total").alias("output_total"),
        )
    )


def top_subscribers_by_traffic(
    accesses: DataFrame, subscribers: DataFrame, k: int = 10
) -> DataFrame:
    """Return each access point's top ``k`` subscribers by total bytes over distinct accesses, with their names."""
    totals = (
        accesses.filter(
            F.col("called_st_id").isNotNull() & (F.col("access_unit") != "")
        )
        .distinct()
        .groupBy("access_unit", "called_st_id")
        .agg(
            F.sum(
                _valid_byte_count("input_bytes") + _valid_byte_count("output_bytes")
            ).alias("total_bytes")
        )
    )
    top_subscribers = top_k_per_group(
        totals, "access_unit", [F.desc("total_bytes"), F.asc("called_st_id")], k
    )
    names = get_latest_subscribers(subscribers.drop("birth_date")).withColumnRenamed(
        "user_id", "called_st_id"
    )
    enriched = lookup_join(top_subscribers, names, "called_st_id")
    return enriched.select(
        "access_unit", "place", "called_st_id", "full_name", "total_bytes"
    )


def compute_peak_concurrency(accesses: DataFrame) -> DataFrame:
    """Compute each server's distinct ``accesses``, its peak concurrency and the time the peak was first reached."""
    epochs = F.struct(
        *[
            F.unix_seconds(access_time(f"{bound}_time")).alias(bound)
            for bound in ("start", "stop")
        ]
    )
    spans = with_column_evaluated_once(
        accesses.filter(F.col("hostname").isNotNull()).distinct(), "span", epochs
    )
    valid_spans = spans.select("hostname", "span.*").filter(
        F.col("start") < F.col("stop")
    )
    return intervals.compute_peak_overlap(
        valid_spans, "hostname", "start", "stop"
    ).select(
        "hostname",
        F.col("intervals").alias("accesses"),
        F.col("peak").alias("peak_open"),
        F.timestamp_seconds("peak_epoch").alias("peak_at"),
    )


def attribute_to_sessions(accesses: DataFrame, sessions: DataFrame) -> DataFrame:
    """Match each access to the session that held its IP address at its start time, and to that session's MSISDN.

    A newer session takes over the IP address, so the as-of join considers only the most recently started one.
    """
    access_starts = accesses.select(
        "session_id",
        "client_ip",
        "start_time",
        F.unix_seconds(access_time("start_time")).alias("moment"),
    )
    leases = sessions.select(
        F.col("ip").alias("client_ip"),
        F.col("start_epoch").alias("moment"),
        F.struct("session_id", "stop_epoch", "msisdn").alias("holder"),
    )
    is_active = F.col("holder.stop_epoch") >= F.col("moment")
    return intervals.as_of_join(
        access_starts, leases, "client_ip", "moment", "holder"
    ).select(
        "session_id",
        "client_ip",
        "start_time",
        F.when(is_active, F.col("holder.session_id")).alias("holder_session_id"),
        F.when(is_active, F.col("holder.msisdn")).alias("holder_msisdn"),
    )


def compute_daily_online_time(sessions: DataFrame) -> DataFrame:
    """Compute session count, total session seconds and online seconds (overlaps counted once) per MSISDN and day."""
    start = F.col("start_epoch")
    stop = F.col("stop_epoch")
    is_valid = (
        (start >= 0)
        & (stop <= END_OF_CALENDAR)
        & F.try_subtract(stop, start).between(1, MAX_SESSION_SECONDS)
    )
    valid_sessions = sessions.filter(F.col("msisdn").isNotNull() & is_valid)
    coverage = intervals.compute_daily_coverage(
        valid_sessions, "msisdn", "start_epoch", "stop_epoch"
    )
    return coverage.toDF(
        "msisdn", "usage_day", "session_count", "session_seconds", "online_seconds"
    )


def address_groups(accesses: DataFrame, max_subscribers_per_ip: int = 20) -> DataFrame:
    """Group subscribers into connected components by shared IP address, using the lowest id as the group id.

    An address with more than ``max_subscribers_per_ip`` subscribers is treated as a gateway and ignored. For other
    addresses, each subscriber is linked to the lowest id, which connects them without generating all pairs.
    """
    subscriber_ips = accesses.select(
        "called_st_id", null_if_empty("client_ip").alias("address")
    )
    subscriber_ips = ScratchDirectory(accesses.sparkSession).keep(
        subscriber_ips.filter(F.col("called_st_id").isNotNull()).distinct()
    )
    shared_ips = (
        subscriber_ips.dropna()
        .groupBy("address")
        .agg(F.min("called_st_id").alias("lowest"), F.count("*").alias("sharers"))
        .filter(F.col("sharers").between(2, max_subscribers_per_ip))
    )
    edges = lookup_join(subscriber_ips, shared_ips, "address", "inner").select(
        "called_st_id", "lowest"
    )
    components = graphs.connected_components(edges).toDF("called_st_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = distinct_values(subscriber_ips, "called_st_id").join(
        components, "called_st_id", "left"
    )
    members = members.withColumn("group_id", F.coalesce("group_id", "called_st_id"))
    return (
        lookup_join(members, group_sizes, "group_id")
        .fillna({"group_size": 1})
        .select(*members.columns, "group_size")
    )


def sketch_daily_activity(accesses: DataFrame) -> DataFrame:
    """Count ``accesses`` and build a distinct-count sketch of ``subscribers`` per ``day``, ignoring null ids."""
    valid_accesses = with_valid_stop(accesses.filter(F.col("called_st_id").isNotNull()))
    return valid_accesses.groupBy(utc_date("stopped_at").alias("day")).agg(
        F.count("*").alias("accesses"),
        sketches.distinct_sketch("called_st_id").alias("subscribers"),
    )


def estimate_active_subscribers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up :func:`sketch_daily_activity` into accesses and estimated distinct subscribers by day, month and overall."""
    periods = F.create_map(
        *(F.lit("day"), F.date_format("day", "yyyyMMdd")),
        *(F.lit("month"), F.date_format("day", "yyyyMM")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        daily_sketches.select(
            F.explode(periods).alias("grain", "time_period"), "accesses", "subscribers"
        )
        .groupBy("grain", "time_period")
        .agg(
            F.sum("accesses").alias("accesses"),
            sketches.distinct_estimate("subscribers").alias("subscriber_estimate"),
        )
    )


def build_hourly_usage_profiles(
    accesses: DataFrame, min_accesses: int = 10
) -> DataFrame:
    """Build a ``profile`` of the fraction of accesses per hour of day for subscribers with at least ``min_accesses``."""
    valid_accesses = with_valid_stop(accesses.filter(F.col("called_st_id").isNotNull()))
    hourly_counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in range(24)])
    return (
        valid_accesses.withColumn("hour", utc_hour("stopped_at"))
        .groupBy("called_st_id")
        .agg(F.count("*").alias("accesses"), hourly_counts.alias("profile"))
        .filter(F.col("accesses") >= min_accesses)
        .withColumn(
            "profile", F.transform("profile", lambda count: count / F.col("accesses"))
        )
    )


def with_subscriber_details(accesses: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Left join accesses to the subscriber details returned by :func:`get_latest_subscribers`."""
    return lookup_join(
        accesses, subscribers, F.col("called_st_id") == F.col("user_id")
    ).drop("user_id")
