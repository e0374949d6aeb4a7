"""Test that multipart files read the same as single files and that a leading byte order mark (BOM) is preserved."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pytest

from logloom.jobs import files as jobs
from logloom.jobs import index, membership
from logloom.sinks.text import write_csv, write_lines
from logloom.sources import records
from logloom.sources.files import FileFilter
from logloom.sources.lines import read_lines
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    write_files,
    write_in_parts,
)

BOM = "\N{BOM}"
EDGE_CASE_PATHS = [
    "_x",
    ".x/y",
    "a:b",
    "a b/+~2F%41*/part-0.gz",
    "in1=-/\xe9.bz2",
    "/".join(["\u4e2d" * 60] * 2),
    "../up",
]


def test_edge_case_paths_round_trip_and_can_be_filtered(spark, tmp_path):
    root = write_in_parts(
        spark, tmp_path, {name: [name, ""] for name in EDGE_CASE_PATHS}
    )
    assert_same_rows(
        read_lines(spark, root),
        [(name, line) for name in EDGE_CASE_PATHS for line in (name, "")],
    )
    filtered_df = (
        read_lines(spark, root, FileFilter(r"[_.]x.*|.:.")).select("file").distinct()
    )
    assert_same_rows(filtered_df, [(name,) for name in EDGE_CASE_PATHS[:3]])


@pytest.mark.parametrize("in_order", [True, False])
def test_skewed_file_is_written_by_multiple_tasks(spark, tmp_path, in_order):
    files = {"hot": ["line"] * 1000, **{f"cold{i}": ["line"] * 500 for i in range(4)}}
    sizes = [
        part.stat().st_size
        for part in Path(write_in_parts(spark, tmp_path, files, in_order)).glob(
            "*hot/part-*"
        )
    ]
    assert sum(sizes) == 5000 and max(sizes) < 2500


def test_records_and_offsets_span_part_files(spark, tmp_path):
    rng = random.Random(1)
    files = {
        name: rng.choices(["", "", "H", "a#", f"{BOM}\xe9", "#b"], k=60)
        for name in ("f", "g.gz")
    }
    root = write_in_parts(spark, tmp_path, files)
    for delimiter in ("\n", "\n\n", "#\n#"):
        expected = []
        for name, lines in files.items():
            segments = "\n".join([*lines, ""]).split(delimiter)
            offsets = itertools.accumulate(
                (len((segment + delimiter).encode()) for segment in segments), initial=0
            )
            expected += [
                (name, *pair)
                for pair in zip(offsets, segments if segments[-1] else segments[:-1])
            ]
        assert_same_rows(records.read_with_offsets(spark, root, delimiter), expected)
    record_texts = [
        "\n".join(group)
        for is_header, group in itertools.groupby(files["f"], "H".__eq__)
        if not is_header
    ]
    records_df = records.read_pattern_records(spark, root, "H", numbered=True).filter(
        "file = 'f'"
    )
    assert_same_rows(
        records_df.select("record_no", "record"),
        enumerate(filter(None, record_texts), 1),
    )


def test_csv_preserves_bom_at_start_of_part_file(spark, tmp_path):
    texts = [
        BOM + suffix for suffix in ("", "a", BOM, "a,b", 'a"b', "a\nb", "a\rb", " a ")
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([(text, 1) for text in texts], len(texts))
    )
    assert_same_rows(
        write_csv(df, str(tmp_path / "out")), [(text, 1) for text in texts]
    )


def test_jobs_preserve_leading_bom_in_single_line_input(spark, tmp_path):
    root = write_in_parts(spark, tmp_path / "in", {"f": [f"{BOM}a"]})
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(jobs.grep(spark, root, f"{output_dir}/grep").rows) == [
        (f"{BOM}a",)
    ]
    assert collect_sorted_rows(
        jobs.count_tokens(spark, root, f"{output_dir}/tokens").rows
    ) == [(f"{BOM}a", 1)]
    assert collect_sorted_rows(
        index.scan_lookup(spark, root, f"{output_dir}/scan", 0, f"{BOM}a").rows
    ) == [(f"{BOM}a",)]

    write_lines(
        read_lines(spark, root), "line", f"{output_dir}/words", compression="gzip"
    )
    membership.build_filter(
        spark, f"{output_dir}/words", f"{output_dir}/filter", false_positive_rate=1e-4
    )
    comments_dir = write_files(
        tmp_path / "comments", {"f": f'<row Id="1" Text="a {BOM}a" />'}
    )
    assert membership.screen_comments(
        spark, comments_dir, f"{output_dir}/filter", f"{output_dir}/hits"
    ).rows.first()[-1] == [f"{BOM}a"]
