"""Tests for streaming jobs across restarts and crashes before a commit. All events are synthetic."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from logloom import schemas, storage
from logloom.sinks.keyed_table import KeyedTable
from logloom.sources.datasets import read_access_records
from logloom.streaming import access, accounting, calls, forum
from logloom.streaming.runner import StreamConfig
from tests.support import collect_sorted_rows, write_files

NOON = datetime(2024, 1, 1, 12)


class StreamHarness:
    """Landing directory, output table and checkpoint for a stream under test."""

    def __init__(self, root: Path) -> None:
        self.landing = write_files(root / "landing", {})
        self.table = str(root / "table")
        self.run = StreamConfig(
            str(root / "checkpoint"),
            files_per_batch=1,
            state_partitions=1,
            compact_every=2,
        )

    def land(self, content, schema=None, days_old=0):
        file_index = len(os.listdir(self.landing))
        path = Path(self.landing, f"file-{file_index}")
        if schema is None:
            path.write_text(content)
        else:
            rows = [dict(zip(schema.names, row, strict=True)) for row in content]
            pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
        os.utime(path, (0, 1_700_000_000 + file_index - days_old * 86_400))

    def crash_before_last_commit(self):
        """Simulate a crash after the last micro-batch wrote its output but before it was committed."""
        commits_dir = Path(self.run.checkpoint_path, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def site(tmp_path):
    return StreamHarness(tmp_path)


def make_event(event_id, offset_hours, status, session_id, epoch=None, duration=None):
    return (
        event_id,
        NOON + timedelta(hours=offset_hours),
        status,
        epoch,
        duration,
        f"h{event_id}",
        *[None] * 5,
        session_id,
    )


def record(stop_time, address="192.0.2.1", subscriber=1):
    return stop_time, None, address, None, None, 5, -1, subscriber, None, "20240101"


def test_late_events_update_and_delete_stored_sessions(spark, site):
    def run_stream():
        accounting.stream_sessions(spark, site.landing, site.table, site.run)
        return [
            row[:3]
            for row in collect_sorted_rows(KeyedTable.open(spark, site.table).read())
        ]

    initial_events = [
        make_event(1, 0, "Stop", "a", 1000, 60),
        make_event(2, 0, "Stop", "b", 500, 5),
        make_event(3, 0, "Start", "c", 70),
    ]
    site.land(initial_events, schemas.ACCOUNTING_EVENTS)
    assert run_stream() == [("a", 940, 1000), ("b", 495, 500)]
    site.crash_before_last_commit()
    late_events = [
        make_event(4, 999, "Start", "a", 900),
        make_event(5, 999, "Stop", "b", 501),
        make_event(6, 999, "Stop", "c", 0, 7),
    ]
    site.land(late_events, schemas.ACCOUNTING_EVENTS)
    assert run_stream() == [("a", 900, 1000), ("c", 70, 77)]


def test_alert_is_emitted_once_when_event_time_passes_deadline(spark, site):
    def run_stream(*events):
        site.land(events, schemas.ACCOUNTING_EVENTS)
        alerts_df = accounting.alert_open_sessions(
            spark, site.landing, site.table, site.run
        ).rows
        return collect_sorted_rows(
            alerts_df.select("session_id", "opened_at", "hostname")
        )

    start_events = [
        make_event(5, 0, "Start", "lost"),
        make_event(4, 0, "Start", "lost"),
        make_event(2, 0, "Start", "just in time"),
    ]
    assert (
        run_stream(
            make_event(1, 0, "Stop", "stop first"),
            *start_events,
            make_event(6, 24, None, None),
        )
        == []
    )
    expected = [("lost", NOON, "h4")]
    assert (
        run_stream(
            make_event(7, 24, "Stop", "just in time"),
            make_event(8, 25, "Start", "stop first"),
        )
        == expected
    )
    site.crash_before_last_commit()
    assert (
        run_stream(
            make_event(9, 26, "Start", "lost"),
            make_event(10, 27, "Stop", "lost"),
            make_event(11, 99, "Start", "new"),
        )
        == expected
    )

    expected_with_late = [("landed late", NOON, "h12"), *expected]
    assert run_stream(make_event(12, 0, "Start", "landed late")) == expected_with_late
    site.crash_before_last_commit()
    assert run_stream(make_event(13, -1, "Start", "landed late")) == expected_with_late


def test_alerts_are_reread_only_for_out_of_order_starts_or_batches(
    spark, site, monkeypatch
):
    excluded_loads = []
    original_read_loads = accounting.read_loads

    def spy_read_loads(*args, without=None):
        excluded_loads.append(without)
        return original_read_loads(*args, without=without)

    monkeypatch.setattr(accounting, "read_loads", spy_read_loads)
    for events in (
        [
            make_event(1, 0, "Start", "lost"),
            make_event(2, 0, "Start", "stopped"),
            make_event(3, 20, "Stop", "stopped"),
        ],
        [
            make_event(4, -1, "Start", "lost"),
            make_event(5, 30, "Start", "late"),
            make_event(6, 31, "Stop", "never started"),
        ],
        [
            make_event(7, 40, "Start", "lost"),
            make_event(4, -1, "Start", "lost"),
            make_event(8, 60, "Interim-Update", "late"),
        ],
        [make_event(9, -5, "Start", "stopped"), make_event(10, -5, "Start", "lost")],
    ):
        site.land(events, schemas.ACCOUNTING_EVENTS)
    alerts_df = accounting.alert_open_sessions(
        spark, site.landing, site.table, site.run
    ).rows
    assert collect_sorted_rows(alerts_df.select("session_id", "hostname")) == [
        ("late", "h5"),
        ("lost", "h4"),
        ("stopped", "h9"),
    ]
    assert excluded_loads == ["batch-3", None]

    # Date the last batch far in the future to simulate a system clock that has since been set back.
    clock_path = f"{site.run.checkpoint_path}/waiting/1/_clock.json"
    storage.write_settings(
        spark, clock_path, storage.read_settings(spark, clock_path) | {"batch": 2**62}
    )
    site.land(
        [make_event(11, 61, "Start", "lost"), make_event(12, 0, "Start", "new")],
        schemas.ACCOUNTING_EVENTS,
    )
    assert (
        accounting.alert_open_sessions(
            spark, site.landing, site.table, site.run
        ).rows.count()
        == 4
    )
    assert excluded_loads[2:] == ["batch-4", None]


def test_lines_are_deduplicated_regardless_of_lateness(spark, site):
    site.land('20240101000000,,a\n20240101000000,,a\n\nbroken"\n')
    access.stream_access_files(spark, site.landing, site.table, site.run)
    site.crash_before_last_commit()
    site.land('20240101000000,,a\nbroken"\n,,b\n', days_old=30)
    loaded_df = access.stream_access_files(
        spark, site.landing, site.table, site.run
    ).rows
    assert collect_sorted_rows(loaded_df.select("client_ip", "reject_reason")) == [
        ("a", None),
        ("b", None),
        (None, "broken_quoting"),
    ]
    access_df = read_access_records(spark, site.table).select("stop_time", "client_ip")
    assert collect_sorted_rows(access_df) == [("20240101000000", "a"), (None, "b")]


def test_late_record_updates_hourly_aggregate(spark, site):
    site.land([record("20240101120000"), record("20240601000000")], schemas.ACCESS)
    access.stream_traffic(spark, site.landing, site.table, site.run)
    site.crash_before_last_commit()
    site.land([record("20240101125959"), record("invalid")], schemas.ACCESS)
    hourly_df = access.stream_traffic(spark, site.landing, site.table, site.run).rows
    assert collect_sorted_rows(hourly_df) == [
        (NOON, "", 2, 10, 0),
        (datetime(2024, 6, 1), "", 1, 5, 0),
    ]


def test_monitored_ip_records_are_emitted_exactly_once(spark, site, tmp_path):
    subscribers_path = write_files(
        tmp_path / "subscribers", {"extract.csv": "1,old name,\n1,new name,\n"}
    )
    args = spark, site.landing, subscribers_path, site.table, "192.0.2.1", site.run
    site.land(
        [record("1"), record("1"), record("2", address="192.0.2.2")], schemas.ACCESS
    )
    access.monitor_ip_address(*args)
    site.crash_before_last_commit()
    site.land([record("3", subscriber=None)], schemas.ACCESS)
    emitted_df = access.monitor_ip_address(*args).rows.select("stop_time", "full_name")
    assert collect_sorted_rows(emitted_df) == [
        ("1", "new name"),
        ("1", "new name"),
        ("3", None),
    ]


def test_sms_counts_are_published_after_each_batch(spark, site):
    site.land("1;1;a;b;6\n2;2;a;b;6\n")
    assert collect_sorted_rows(
        calls.stream_sms_counts(spark, site.landing, site.table, site.run).rows
    ) == [("6", 1, 1.0)]
    site.crash_before_last_commit()
    site.land("3;1;a;b;6\n3;1;a;b;6\n4;1;a;b;0\n")
    counts_df = calls.stream_sms_counts(spark, site.landing, site.table, site.run).rows
    assert collect_sorted_rows(counts_df) == [("0", 1, 0.25), ("6", 3, 0.75)]
    with pytest.raises(FileExistsError, match="new checkpoint"):
        calls.stream_sms_counts(
            spark,
            site.landing,
            site.table,
            StreamConfig(f"{site.run.checkpoint_path}-new"),
        )


def test_redelivered_comment_is_deduplicated_after_restart(spark, site):
    comment = (1, None, None, None, "2024-01-01T12:00:00.000", 7)
    site.land([comment, comment], schemas.COMMENTS)
    forum.stream_comment_spans(spark, site.landing, site.table, site.run)
    site.crash_before_last_commit()
    site.land(
        [comment, (2, None, None, None, "2001-01-01T00:00:00.000", 7)], schemas.COMMENTS
    )
    spans_df = forum.stream_comment_spans(
        spark, site.landing, site.table, site.run
    ).rows
    assert collect_sorted_rows(spans_df) == [(7, datetime(2001, 1, 1), NOON, 2)]
