"""Skew-resistant operations on time intervals, in epoch seconds.

Rows for a hot key are pre-aggregated to one per second and then processed by day. Each window partition therefore
holds at most one row per second of a day, or one row per day of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import DAY, period_index
from logloom.operators import skew
from logloom.operators.aggregates import distinct_values
from logloom.storage import ScratchDirectory

_FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    min_hot_rows: int = skew.MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``value_col`` from the latest ``history_df`` row with the same key at or before each row's time.

    Both inputs must contain ``key`` and ``time_col``. Ties on time are broken by the greatest value. Rows with a null
    key, a null time or no prior history get null. Regular keys need a single sort; hot keys are partitioned by day.
    """
    entries_df = history_df.dropna(subset=[key, time_col]).select(
        key, time_col, F.struct(time_col, value_col).alias("_entry")
    )
    hot_keys = skew.find_hot_keys(
        df.select(key).union(entries_df.select(key)), key, min_hot_rows
    )
    if hot_keys:
        is_hot = F.coalesce(
            F.col(key).isin([hot_key for hot_key in hot_keys if hot_key is not None]),
            F.lit(False),
        )
        is_hot |= F.col(key).isNull()
        regular_df = _forward_fill_entries(
            df.filter(~is_hot), entries_df.filter(~is_hot), [key], time_col
        )
        filled_df = regular_df.unionByName(
            _forward_fill_entries_by_day(
                df.filter(is_hot), entries_df.filter(is_hot), key, time_col
            )
        )
    else:
        filled_df = _forward_fill_entries(df, entries_df, [key], time_col)
    return filled_df.select(*df.columns, f"_entry.{value_col}")


def _forward_fill_entries(
    df: DataFrame, entries_df: DataFrame, partition_cols: list[str], time_col: str
) -> DataFrame:
    """Union the rows with the history entries and forward-fill ``_entry`` as a running maximum per partition."""
    is_input_row = F.col("_is_row")
    timeline_df = df.withColumn("_is_row", F.lit(True)).unionByName(
        entries_df, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(time_col, is_input_row.asc_nulls_first())
        .rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
    )
    return (
        timeline_df.withColumn("_entry", F.max("_entry").over(running_window))
        .filter(is_input_row)
        .drop("_is_row")
    )


def _forward_fill_entries_by_day(
    df: DataFrame, entries_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Forward-fill each distinct key and timestamp within daily partitions, then join the results back to the rows."""
    day = period_index(time_col, DAY)
    latest_entry = F.max("_entry").alias("_entry")
    scratch = ScratchDirectory(df.sparkSession)
    timestamps_df = scratch.keep(distinct_values(df, key, time_col)).withColumn(
        "_day", day
    )
    entries_df = scratch.keep(
        entries_df.groupBy(key, time_col).agg(latest_entry)
    ).withColumn("_day", day)

    # Each day's last entry carries over to later days. It is added to a day with a null timestamp, so it sorts first.
    end_of_day_df = entries_df.groupBy(key, (F.col("_day") + 1).alias("_day")).agg(
        latest_entry
    )
    carryover_df = _forward_fill_entries(
        distinct_values(timestamps_df, key, "_day"), end_of_day_df, [key], "_day"
    )
    filled_df = _forward_fill_entries(
        timestamps_df,
        entries_df.unionByName(carryover_df, allowMissingColumns=True),
        [key, "_day"],
        time_col,
    )
    return df.join(
        skew.broadcast_if_small(filled_df.drop("_day"), store=True),
        [key, time_col],
        "left",
    )


def compute_peak_overlap(
    intervals_df: DataFrame, key: str, start_col: str, stop_col: str
) -> DataFrame:
    """Compute each key's count of ``intervals``, ``peak`` concurrency, and the time it first peaked (``peak_epoch``).

    Intervals are half-open, ``[start, stop)``, and each stop must be after its start.
    """
    boundary_events = F.array(
        F.struct(F.col(start_col).alias("second"), F.lit(1).alias("change")),
        F.struct(F.col(stop_col).alias("second"), F.lit(-1).alias("change")),
    )
    intraday_window = (
        Window.partitionBy(key, "day")
        .orderBy("second")
        .rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
    )
    prior_days_window = (
        Window.partitionBy(key).orderBy("day").rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
    )
    earliest_peak = F.max(
        F.struct("level", (-F.col("second")).alias("earliness"))
    ).alias("top")
    peak_fields = {"level": F.col("top.level"), "second": -F.col("top.earliness")}
    return (
        intervals_df.select(key, F.inline(boundary_events))
        .groupBy(key, "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") == 1).alias("intervals"),
        )
        .withColumn("day", period_index("second", DAY))
        .withColumn("level", F.sum("change").over(intraday_window))
        .groupBy(key, "day")
        .agg(
            F.sum("change").alias("change"),
            F.sum("intervals").alias("intervals"),
            earliest_peak,
        )
        .withColumns(peak_fields)
        .withColumn(
            "level",
            F.col("level")
            + F.coalesce(F.sum("change").over(prior_days_window), F.lit(0)),
        )
        .groupBy(key)
        .agg(F.sum("intervals").alias("intervals"), earliest_peak)
        .select(
            key,
            "intervals",
            peak_fields["level"].alias("peak"),
            peak_fields["second"].alias("peak_epoch"),
        )
    )


def compute_daily_coverage(
    intervals_df: DataFrame, key: str, start_col: str, stop_col: str
) -> DataFrame:
    """Compute the count of ``intervals``, ``total_seconds`` and ``covered_seconds`` per key and UTC ``day``.

    Intervals are split at midnight. Overlaps count once in ``covered_seconds``. Each stop must be after its start.
    """
    days = F.sequence(
        period_index(start_col, DAY), period_index(F.col(stop_col) - 1, DAY)
    )
    midnight = F.col("day") * DAY
    begin = F.col("begin")
    end = F.col("end")
    covered_until = F.max("end").over(
        Window.partitionBy(key, "day")
        .orderBy("begin")
        .rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
    )
    return (
        intervals_df.withColumn("day", F.explode(days))
        .select(
            key,
            "day",
            F.greatest(start_col, midnight).alias("begin"),
            F.least(stop_col, midnight + DAY).alias("end"),
        )
        .groupBy(key, "day", "begin")
        .agg(
            F.count("*").alias("intervals"),
            F.sum(end - begin).alias("seconds"),
            F.max("end").alias("end"),
        )
        .withColumn(
            "added", F.greatest(end - F.greatest(begin, covered_until), F.lit(0))
        )
        .groupBy(key, "day")
        .agg(
            F.sum("intervals").alias("intervals"),
            F.sum("seconds").alias("total_seconds"),
            F.sum("added").alias("covered_seconds"),
        )
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
    )


def merge_intervals(
    intervals_df: DataFrame, key: str, start_col: str, stop_col: str, max_gap: int
) -> DataFrame:
    """Merge each key's intervals into runs, starting a new run after a gap of more than ``max_gap`` seconds.

    Each run has a 1-based ``run_no``, its earliest start, its latest stop, and the sums of all other columns. No start
    may be after its stop. Intervals that start in the same ``max_gap``-second bucket always belong to the same run, so
    they are pre-aggregated map-side and a key's window holds one row per bucket regardless of its interval count.
    """
    if max_gap < 0:
        raise ValueError("the gap must not be negative")
    sum_cols = intervals_df.drop(key, start_col, stop_col).columns
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(stop_col).alias(stop_col),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    window = Window.partitionBy(key).orderBy(start_col)
    is_run_start = F.coalesce(
        F.col(start_col)
        - F.max(stop_col).over(window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW))
        > max_gap,
        F.lit(True),
    )
    return (
        intervals_df.groupBy(key, period_index(start_col, max_gap + 1))
        .agg(*agg_exprs)
        .withColumn("_opens_run", is_run_start)
        .withColumn(
            "run_no",
            F.count_if("_opens_run").over(
                window.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
            ),
        )
        .groupBy(key, "run_no")
        .agg(*agg_exprs)
    )
