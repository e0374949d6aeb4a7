"""Test the on-disk layout of sorted, shuffled and merged output files. All records are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from logloom import cli
from logloom.jobs import access, files
from logloom.operators import file_cuts, ordering
from logloom.plans.files import MERGED_RECORDS_SQL, raw_log_archive
from logloom.session import configured
from logloom.sinks import numbered_files
from tests.support import assert_matches_sql, connect_duckdb, in_order, write_files

ADJACENT_HOT_KEY_COUNTS = [2, 1, 1, 2, 4, 1, 4, 5, 1, 1, 10, 9, 1]
COUNTS = st.lists(st.integers(1, 12) | st.integers(1, 10**12), min_size=1, max_size=40)


@pytest.fixture
def wide(spark):
    """Configure more shuffle partitions than output files, and a record limit at which Spark would split files."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(
        spark, {**shuffle_conf, "spark.sql.files.maxRecordsPerFile": "100"}
    ):
        yield


def assert_files_balanced(counts_by_file):
    total_rows = sum(map(sum, counts_by_file))
    num_keys = sum(map(len, counts_by_file))
    assert len(counts_by_file) == min(num_keys, 10)
    assert all(
        100 * (sum(counts) - max(counts)) <= 15 * total_rows
        for counts in counts_by_file
    )


def cut(counts, split_points):
    return [
        counts[start:end] for start, end in pairwise([0, *split_points, len(counts)])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(COUNTS)
@example(ADJACENT_HOT_KEY_COUNTS)
def test_splits_produce_non_empty_files_within_size_limit(counts):
    assert_files_balanced(
        cut(counts, file_cuts.choose_balanced_splits(counts, counts, 10))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=4, max_size=10))
def test_splits_are_optimally_balanced_within_size_limit(counts):
    layouts = [
        cut(counts, split_points)
        for split_points in combinations(range(1, len(counts)), 3)
    ]
    valid_layouts = [
        layout
        for layout in layouts
        if all(4 * (sum(group) - max(group)) <= 1.5 * sum(counts) for group in layout)
    ]
    actual = cut(counts, file_cuts.choose_balanced_splits(counts, counts, 4))
    assert sum(sum(group) ** 2 for group in actual) == min(
        sum(sum(group) ** 2 for group in layout) for layout in valid_layouts
    )


@pytest.mark.parametrize(
    "counts",
    [
        ADJACENT_HOT_KEY_COUNTS,
        [100_000, *[1] * 9],
        [*[1] * 12, 100_000],
        [*[1] * 3000, 900, 800, *[2] * 700, 1, 1200, 1, 1200],
        [int(random.Random(key).paretovariate(0.9)) for key in range(4000)],
    ],
    ids=len,
)
def test_total_order_sort_produces_non_empty_files_within_size_limit(
    spark, wide, counts
):
    keys_df = spark.createDataFrame(enumerate(counts), "k int, n int").coalesce(2)
    df = keys_df.selectExpr("nullif(k, 0) AS k", "explode(sequence(1, n)) AS copy")
    key_counts = (
        ordering.total_order_sort(df, "k", 10)
        .groupBy("k", "file_no")
        .count()
        .orderBy("k")
        .collect()
    )
    file_numbers = [row.file_no for row in key_counts]
    assert [row["count"] for row in key_counts] == counts and file_numbers == sorted(
        file_numbers
    )
    assert_files_balanced(
        [
            [row["count"] for row in key_counts if row.file_no == file_no]
            for file_no in range(10)
        ]
    )


def list_output_files(output_dir):
    """Return the ten part files, asserting that the directory has no other non-hidden entries."""
    paths = sorted(
        path for path in Path(output_dir).iterdir() if path.name[0] not in "._"
    )
    assert [path.is_file() and path.name[:10] for path in paths] == [
        f"part-{file_no:05}" for file_no in range(10)
    ]
    return paths


def read_csv_rows(paths):
    return [
        row
        for path in paths
        for row in csv.reader(path.open(newline="", encoding="utf-8"))
    ]


def read_csv_rows_by_partition(output_dir):
    return [
        read_csv_rows(sorted(output_dir.glob(f"file_no={file_no}/part-*")))
        for file_no in range(10)
    ]


def test_sort_writes_ten_files_or_equivalent_partitioned_output(
    spark, data_root, tmp_path, wide
):
    input_path = str(data_root / "sf0.001" / "access_records.parquet")
    access.sort_access(spark, input_path, str(tmp_path / "parquet"))
    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in list_output_files(tmp_path / "parquet")
    ]
    assert in_order(sum(rows_by_file, [])) == in_order(
        pq.read_table(input_path).to_pylist()
    )
    stop_times = [[row["stop_time"] or "" for row in rows] for rows in rows_by_file]
    assert sum(stop_times, []) == sorted(sum(stop_times, []), key=str.encode)

    assert cli.main(["sort-access", input_path, str(tmp_path / "csv"), "--as-csv"]) == 0
    assert [
        [row[0] for row in read_csv_rows([path])]
        for path in list_output_files(tmp_path / "csv")
    ] == stop_times
    access.sort_access(
        spark, input_path, str(tmp_path / "parts"), as_csv=True, in_parts=True
    )
    assert [
        [row[0] for row in rows]
        for rows in read_csv_rows_by_partition(tmp_path / "parts")
    ] == stop_times
    assert len(list(tmp_path.glob("parts/*/part-*"))) > 20
    assert cli.main(["sort-access", input_path, str(tmp_path / "csv")]) == 2
    assert (
        cli.main(["sort-access", input_path, str(tmp_path / "none"), "--files", "0"])
        == 2
    )


def test_anonymize_writes_ten_files_with_order_determined_by_seed(
    spark, data_root, tmp_path, wide
):
    def anonymize(output_dir, seed, **kwargs):
        access.anonymize_access(
            spark,
            str(data_root / "sf0.001" / "access_records.parquet"),
            output_dir,
            seed,
            **kwargs,
        )
        return Path(output_dir)

    baseline = [
        read_csv_rows([path])
        for path in list_output_files(anonymize(f"{tmp_path}/first", 42))
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert [
            read_csv_rows([path])
            for path in list_output_files(anonymize(f"{tmp_path}/again", 42))
        ] == baseline
    assert (
        read_csv_rows_by_partition(anonymize(f"{tmp_path}/parts", 42, in_parts=True))
        == baseline
    )
    assert len(list(tmp_path.glob("parts/*/part-*"))) == 30
    reseeded_rows = read_csv_rows(list_output_files(anonymize(f"{tmp_path}/other", 43)))
    assert reseeded_rows != sum(baseline, []) and sorted(reseeded_rows) == sorted(
        sum(baseline, [])
    )


def test_archive_query_matches_reference_sql_and_balances_files(spark, awkward_dir):
    merged_df = raw_log_archive(spark, awkward_dir)
    assert_matches_sql(merged_df.drop("file_no"), MERGED_RECORDS_SQL, awkward_dir)
    rows = sorted(merged_df.drop("record_text").collect())
    for feed in ("access", "accounting"):
        assignments = [(row.file_no, row.sort_key) for row in rows if row.feed == feed]
        assert [file_no for file_no, _ in assignments] == sorted(
            file_no for file_no, _ in assignments
        )
        assert len(set(assignments)) == len({key for _, key in assignments})
        assert_files_balanced(
            [
                [*Counter(key for file_no, key in assignments if file_no == n).values()]
                for n in range(10)
            ]
        )


def test_merges_compressed_logs_into_ten_uncompressed_files(spark, data_root, tmp_path):
    conn = connect_duckdb(data_root / "sf0.01")
    logs_sql = "SELECT file_id, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM accounting_lines GROUP BY 1"
    codecs = [(".gz", gzip.compress), (".bz2", bz2.compress)]
    compressed = {
        f"{n}{codecs[n % 2][0]}": codecs[n % 2][1](text.encode())
        for n, text in conn.sql(logs_sql).fetchall()
    }
    result = files.merge_logs(
        spark,
        write_files(tmp_path / "in", compressed),
        str(tmp_path / "out"),
        "accounting",
    )
    expected_sql = f"SELECT record_text FROM ({MERGED_RECORDS_SQL}) WHERE feed = 'accounting' ORDER BY sort_position"
    expected = [
        f"{record}\n\n".encode() for (record,) in conn.sql(expected_sql).fetchall()
    ]
    assert b"".join(
        path.read_bytes() for path in list_output_files(tmp_path / "out")
    ) == b"".join(expected)
    assert result.counters["records"] == len(expected)


def test_merge_writes_records_verbatim_including_bom(spark, tmp_path):
    input_dir, output_dir = write_files(
        tmp_path / "in", {"a": '2,x##﻿1##"1",y####2,a\nb\n'}
    ), str(tmp_path / "out")
    assert (
        cli.main(["merge-logs", input_dir, output_dir, "access", "--delimiter", "##"])
        == 0
    )
    contents = [
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    ]
    assert contents == ["##", '"1",y##', "2,a\nb##2,x##", "﻿1##"]
    records = sorted(
        map(
            tuple,
            numbered_files.read_ordered_records(spark, output_dir, "##", "n").collect(),
        )
    )
    assert records == [
        (1, 0, ""),
        (2, 1, '"1",y'),
        (3, 2, "2,a\nb"),
        (4, 2, "2,x"),
        (5, 3, "﻿1"),
    ]


def test_merge_rejects_invalid_arguments_and_delimiter_collisions(spark, tmp_path):
    input_dir, output_dir = write_files(tmp_path / "in", {"a": "1##2#"}), str(
        tmp_path / "out"
    )
    for args in (
        [output_dir, "sms"],
        [f"{input_dir}/out", "access"],
        [output_dir, "access", "--delimiter="],
    ):
        assert cli.main(["merge-logs", input_dir, *args]) == 2
    with pytest.raises(Exception, match="runs into its delimiter: 2#"):
        files.merge_logs(spark, input_dir, output_dir, "access", "##")
