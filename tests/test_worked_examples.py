"""Tests comparing the built-in queries with hand-computed results. All records are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from logloom import schemas
from logloom.functions.times import DAY
from logloom.plans import access, accounting
from tests.support import assert_same_rows


def make_data_dir(data_dir, table_name, column_names, rows):
    """Write one Parquet table to the data directory and return the directory path. Unlisted columns are null."""
    records = [dict(zip(column_names.split(), row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schemas.TABLES[table_name])),
        data_dir / f"{table_name}.parquet",
    )
    return str(data_dir)


def test_daily_traffic_is_delta_of_running_max_per_session(spark, tmp_path):
    events = [
        ("Start", "a", "s1", 10, 999, 999),
        ("Interim-Update", "a", "s1", 20, 100, 10),
        ("interim-update", "a", "s1", DAY - 1, 150, None),
        ("Interim-Update", "a", "s1", DAY, 120, 30),
        ("STOP", "a", "s1", 3 * DAY, 400, -1),
        ("STOP", "a", "s1", 3 * DAY, 400, -1),
        ("Stop", "a", "s2", DAY + 5, 7, 8),
        ("Stop", "b", "s1", DAY + 5, None, -1),
        *[("Stop", "a", session_id, 20, 5, 5) for session_id in (None, "", "NA")],
        *[
            ("Stop", None, "s3", 20, 5, 5),
            ("Stop", "a", "s3", 0, 5, 5),
            (" Stop", "a", "s3", 20, 5, 5),
        ],
    ]
    column_names = "status msisdn session_id event_epoch input_octets output_octets"
    expected = [
        ("a", 1, 1, 150, 10),
        ("a", 2, 2, 7, 28),
        ("a", 4, 1, 250, 0),
        ("b", 2, 1, 0, 0),
    ]
    assert_same_rows(
        accounting.subscriber_daily_traffic(
            spark, make_data_dir(tmp_path, "accounting_events", column_names, events)
        ),
        [(msisdn, date(1970, 1, day), *totals) for msisdn, day, *totals in expected],
    )


def test_hourly_counts_are_summed_across_both_halves_of_july(spark, tmp_path):
    timestamps = [
        "20240701000000",
        "20240715235959",
        "20240715235959",
        "20240716000000",
        "20240720091500",
        "20240731235959",
    ]
    lines = [
        f"{timestamp},,{access.GATEWAY}"
        for timestamp in [
            *timestamps,
            "20240630235959",
            "20240801000000",
            "20240732090000",
        ]
    ]
    lines += [
        f'20240702090000,,"{access.GATEWAY}"{suffix}' for suffix in ("", "x", "," * 8)
    ]
    lines += [
        f"20240702100000,,{access.GATEWAY}1",
        f"20240718110000,,{access.GATEWAY},u",
    ]
    rows = [(line_no % 2, line_no, line) for line_no, line in enumerate(lines)]
    data_dir = make_data_dir(
        tmp_path, "access_lines", "file_id line_no line_text", rows
    )
    counts_df = access.hourly_counts_exchange(spark, data_dir)
    assert_same_rows(
        counts_df, [("00", 2, 2), ("09", 2, 2), ("11", 1, 1), ("23", 3, 2)]
    )


def test_visit_ends_only_when_inactivity_gap_exceeds_thirty_minutes(spark, tmp_path):
    access_records = [
        (1, "20240101220000", "20240102020000", 10, 1),
        (1, "20240101220000", "20240102020000", 10, 1),
        (1, "20240101221000", "20240101221100", -1, 2),
        (1, "20240102023000", "20240102023000", None, 4),
        (1, "20240102030001", "20240102030100", 5, 8),
        (2, "20240102024500", "20240102024600", None, None),
        (1, "20240102025000", "20240102024500", 9, 9),
        (1, "20240102024500", "20240102246000", 9, 9),
        (None, "20240102024500", "20240102024600", 9, 9),
    ]
    column_names = "called_st_id start_time stop_time input_bytes output_bytes"
    assert_same_rows(
        access.subscriber_visits(
            spark,
            make_data_dir(tmp_path, "access_records", column_names, access_records),
        ),
        [
            (1, 1, datetime(2024, 1, 1, 22), datetime(2024, 1, 2, 2, 30), 3, 10, 7),
            (1, 2, datetime(2024, 1, 2, 3, 0, 1), datetime(2024, 1, 2, 3, 1), 1, 5, 8),
            (2, 1, datetime(2024, 1, 2, 2, 45), datetime(2024, 1, 2, 2, 46), 1, 0, 0),
        ],
    )
