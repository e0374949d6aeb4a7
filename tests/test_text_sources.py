"""Tests comparing the raw file readers with splitting the full text in Python. The corrupt archives are synthetic."""

from __future__ import annotations

import bz2
import gzip
import itertools
import os
import random
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from logloom.cli import build_parser
from logloom.jobs import files as jobs
from logloom.jobs import tables
from logloom.session import configured
from logloom.sources import archive, records
from logloom.sources.files import FILE_ORDER, FileFilter, with_row_numbers
from logloom.sources.lines import read_key_value_text, read_lines, scan_text
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    write_files,
    read_output_lines,
)

COMPRESSORS = {".gz": gzip.compress, ".bz2": bz2.compress}


def write_text_files(root, texts):
    contents = {
        name: COMPRESSORS.get(Path(name).suffix, bytes)(text.encode())
        for name, text in texts.items()
    }
    return write_files(root, contents)


def random_texts(fragments, count=12):
    rng = random.Random(7)
    return {
        f"f{index}": "".join(rng.choices(fragments, k=rng.choice([1, 3, 40, 150])))
        for index in range(count)
    }


@pytest.fixture
def tiny_batches(spark):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


@pytest.mark.parametrize("delimiter", ["\n", "\n\n", "##", "#\xe9#", "<>"])
def test_delimited_records_and_offsets_are_independent_of_block_boundaries(
    spark, tmp_path, tiny_blocks, tiny_batches, delimiter
):
    texts = random_texts(
        [
            *delimiter,
            delimiter,
            delimiter,
            "a",
            "\xe9",
            "\n",
            "a long stretch without any cut " * 2,
        ]
    )
    texts |= {
        "run": delimiter[0] * 201,
        "whole.gz": f"a{delimiter * 2}b",
        "split.bz2": f"a{delimiter * 2}b\n",
    }
    texts |= {"closed.bz2": f"a{delimiter}b{delimiter}", "open.bz2": f"a{delimiter}b"}
    expected = []
    for name, text in texts.items():
        segments = text.split(delimiter)
        offsets = itertools.accumulate(
            (len((segment + delimiter).encode()) for segment in segments), initial=0
        )
        expected += [
            (name, *offset_and_record)
            for offset_and_record in zip(
                offsets, segments if segments[-1] else segments[:-1]
            )
        ]
    assert_same_rows(
        records.read_with_offsets(spark, write_text_files(tmp_path, texts), delimiter),
        expected,
    )


def test_records_may_span_lines(spark, tmp_path):
    root = write_files(tmp_path / "in", {"f": "a\nb##c\nd##"})
    records_df = jobs.split_at_delimiter(
        spark, root, str(tmp_path / "records"), "##"
    ).rows
    assert [row.record for row in records_df.orderBy(*FILE_ORDER).collect()] == [
        "a\nb",
        "c\nd",
    ]
    offsets_df = jobs.list_offsets(spark, root, str(tmp_path / "offsets"), "##").rows
    assert collect_sorted_rows(offsets_df) == [("f", 0, "a\nb"), ("f", 5, "c\nd")]


def test_pattern_records_are_independent_of_block_boundaries(
    spark, tmp_path, tiny_blocks, tiny_batches
):
    long_line = "a line longer than one block " * 2 + "\n"
    texts = random_texts(
        ["H1\n", "H22\n", "\n", "\n", "xH1\n", "\xe9 = 1\n", long_line]
    )
    texts |= {
        "no header": "line\n" * 30,
        "only headers": "H1\n" * 30,
        "cut off": "H1\nlast",
        "z.gz": "a\nH1\nb\n",
    }
    expected = []
    for name, text in texts.items():
        line_groups = itertools.groupby(
            text.splitlines(), lambda line: line.startswith("H")
        )
        file_records = filter(
            None,
            ("\n".join(lines) for is_header, lines in line_groups if not is_header),
        )
        expected += [
            (name, record_no, record.count("\n") + 1, record)
            for record_no, record in enumerate(file_records, 1)
        ]
    result = jobs.split_records(
        spark, write_text_files(tmp_path / "in", texts), str(tmp_path / "out"), r"H\d+"
    )
    assert_same_rows(result.rows, expected)


def test_multi_block_bzip2_preserves_record_numbers_and_offsets(spark, tmp_path):
    rng = random.Random(3)
    texts = [f"{rng.getrandbits(200):x}\n{index}" for index in range(8000)]
    content = "".join(f"H\n{text}\n" for text in texts)
    root = write_files(
        tmp_path, {"f.bz2": bz2.compress(content.encode(), compresslevel=1)}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        records_df = records.read_pattern_records(spark, root, "H", numbered=True)
        offsets_df = records.read_with_offsets(spark, root).select(
            "byte_offset", "record"
        )
    assert records_df.select("block").distinct().count() > 3
    assert_same_rows(records_df.select("record_no", "record"), enumerate(texts, 1))
    lines = content.splitlines()
    assert_same_rows(
        offsets_df,
        zip(itertools.accumulate((len(line) + 1 for line in lines), initial=0), lines),
    )


@pytest.mark.parametrize("delimiter", ["\n\n", "###", "#\xe9#", "<>"])
def test_multi_block_bzip2_records_match_uncompressed_text(spark, tmp_path, delimiter):
    rng, texts = random.Random(4), {}
    endings = [
        "x",
        delimiter,
        delimiter[-1],
        delimiter[:-1],
        delimiter + delimiter[1:],
        delimiter + delimiter[1:-1],
    ]
    for index, ending in enumerate(endings):
        segments = rng.choices([*delimiter, delimiter, "a", "bc", "def"], k=200_000)
        texts[f"{index}.bz2"] = "".join(segments) + "x" + ending
    root = write_files(
        tmp_path,
        {
            name: bz2.compress(text.encode(), compresslevel=1)
            for name, text in texts.items()
        },
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "15000",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        records_pdf = (
            records.read_delimited_records(spark, root, delimiter)
            .toPandas()
            .sort_values(FILE_ORDER)
        )
    for name, text in texts.items():
        file_pdf = records_pdf[records_pdf["file"] == name]
        segments = text.split(delimiter)
        assert file_pdf["block"].nunique() > 2
        assert file_pdf["record"].tolist() == (
            segments if segments[-1] else segments[:-1]
        ), name


def test_invalid_utf8_preserves_records_and_offsets(spark, tmp_path, tiny_blocks):
    root = write_files(tmp_path, {"f": b"H\ncaf\xe9 au lait\nH\n\xff\xfe\n" * 10})
    hex_records_df = records.read_pattern_records(spark, root, "H").selectExpr(
        "hex(record)"
    )
    assert (
        collect_sorted_rows(hex_records_df)
        == [(b"caf\xe9 au lait".hex().upper(),)] * 10 + [("FFFE",)] * 10
    )
    assert (
        max(row.byte_offset for row in records.read_with_offsets(spark, root).collect())
        == 197
    )


def test_line_numbers_and_first_last_lines_are_independent_of_block_boundaries(
    spark, tmp_path, tiny_blocks
):
    texts = {
        "a": "\n" * 90 + " \n" + "".join(f"{n}\n" for n in range(99, 0, -1)),
        "b": "\n\n",
        "c/d": "only",
        "e": "",
    }
    root = write_text_files(tmp_path, texts)
    numbered_df = with_row_numbers(scan_text(spark, root), "number").select(
        "number", "line"
    )
    assert_same_rows(
        numbered_df,
        enumerate((line for text in texts.values() for line in text.splitlines()), 1),
    )
    first_last_df = jobs.first_last_lines(spark, root).rows
    assert collect_sorted_rows(first_last_df) == [
        ("a", " ", "1"),
        ("b", None, ""),
        ("c/d", "only", "only"),
    ]


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    files = {"a b+%/new.log": "new\n", "edge.gz": b"not gzip", "old.log": "old\n"}
    root = write_files(tmp_path / "the root", files)
    for name, mtime_parts in zip(
        files, [(7, 31, 0, 0, 0), (7, 30, 23, 59, 59), (7, 29, 23, 59, 59)]
    ):
        os.utime(
            f"{root}/{name}",
            (0, datetime(2024, *mtime_parts, tzinfo=timezone.utc).timestamp()),
        )
    new_row = ("a b+%/new.log", "new")
    old_row = ("old.log", "old")
    today = date(2024, 8, 1)
    assert collect_sorted_rows(read_lines(spark, root, FileFilter(r"a b\+%/.*"))) == [
        new_row
    ]
    assert collect_sorted_rows(read_lines(spark, root, FileFilter("old"))) == []
    assert collect_sorted_rows(
        read_lines(spark, root, FileFilter(newer_than_days=2, today=today))
    ) == [new_row]
    assert collect_sorted_rows(
        read_lines(spark, root, FileFilter(older_than_days=2, today=today))
    ) == [old_row]
    assert (
        collect_sorted_rows(read_lines(spark, f"{root}/old.log"))
        == collect_sorted_rows(read_lines(spark, f"{root}/o*"))
        == [old_row]
    )
    with pytest.raises(Exception, match="edge.gz"):
        read_lines(spark, root).collect()


def test_grep_matches_whole_lines_and_overwrites_output(spark, tmp_path):
    root = write_files(tmp_path / "in", {"a": "ab\nab\nxab\n"})
    output_path = str(tmp_path / "out")
    jobs.grep(spark, root, output_path)
    assert sorted(read_output_lines(output_path)) == ["ab", "xab"]
    jobs.grep(spark, root, output_path, "ab|x", keep_repeats=True)
    assert read_output_lines(output_path) == ["ab", "ab"]


def test_grep_matches_and_writes_whole_records(spark, tmp_path):
    root = write_files(
        tmp_path / "in", {"a": "x\nStop\n\nx\nStart\n\nx\nStop\n\n", "b": "y\nStop"}
    )
    result = jobs.grep(
        spark, root, str(tmp_path / "out"), ".*Stop", path_pattern="a", delimiter="\n\n"
    )
    assert collect_sorted_rows(result.rows) == [("x\nStop",)] and read_output_lines(
        tmp_path / "out"
    ) == ["x", "Stop", ""]


def test_oversized_lines_are_reported_with_their_sizes(spark, tmp_path):
    root = write_files(tmp_path / "in", {"a": "abc\nabcd\n\xe9\xe9\xe9\n"})
    result = jobs.drop_oversized(spark, root, str(tmp_path / "out"), 5)
    assert collect_sorted_rows(result.rows) == [("a", "abc")]
    assert collect_sorted_rows(result.report) == [("a", 5), ("a", 7)]
    assert result.counters == {"skipped_lines": 2}


def test_line_without_tab_is_parsed_as_key_with_empty_value(spark, tmp_path):
    key_value_df = read_key_value_text(
        spark, write_files(tmp_path, {"a": "key\n\tv\tw\n"})
    )
    assert collect_sorted_rows(key_value_df) == [("", "v\tw"), ("key", "")]


def test_restoring_whole_files_preserves_names_and_compression(spark, tmp_path):
    names = ["a.log", "b/c.gz", "b/d.bz2"]
    lines = [f"\ufeffline {index}" for index in range(50)]
    rows = [
        (file_id, 3 * index - 20, line)
        for file_id in range(4)
        for index, line in enumerate(lines)
    ]
    lines_df = spark.createDataFrame(
        rows[::-1], "file_id long, line_no long, line_text string"
    )
    listing_df = spark.createDataFrame(
        [*enumerate(names), (9, "no lines")], "file_id long, file_path string"
    )
    archive.restore_files(lines_df, listing_df, str(tmp_path))
    for name, decompress in zip(names, [bytes, gzip.decompress, bz2.decompress]):
        assert (
            decompress((tmp_path / name).read_bytes()).decode("utf-8-sig").splitlines()
            == lines
        )
    assert_same_rows(read_lines(spark, str(tmp_path)), itertools.product(names, lines))
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == ["a.log", "b"]
    with pytest.raises(ValueError, match="not a plain relative path"):
        archive.restore_files(
            lines_df, listing_df.replace("a.log", "../a.log"), str(tmp_path / "inner")
        )


def test_archive_round_trip_preserves_content_and_modification_times(spark, tmp_path):
    texts = {"b/x.log": "one\n\nthree\n", "a.log": "\xe9\n"}
    root = write_text_files(tmp_path / "in", texts)
    listing_path = str(tmp_path / "listing")
    lines_path = str(tmp_path / "lines")
    os.utime(f"{root}/a.log", (0, 1_700_000_000))
    tables.archive_files(spark, root, "access", listing_path, lines_path)
    tables.restore_files(
        spark, listing_path, lines_path, str(tmp_path / "out"), in_parts=False
    )
    assert {
        name: (tmp_path / "out" / name).read_text("utf-8") for name in texts
    } == texts
    assert (tmp_path / "out" / "a.log").stat().st_mtime == 1_700_000_000


def test_archived_files_are_restored_as_part_files_by_default(spark, tmp_path):
    root = write_text_files(tmp_path / "in", {"a.log": "one\ntwo\n"})
    listing_path = str(tmp_path / "l")
    lines_path = str(tmp_path / "t")
    tables.archive_files(spark, root, "access", listing_path, lines_path)
    tables.restore_files(spark, listing_path, lines_path, str(tmp_path / "out"))
    assert (
        "".join(part.read_text() for part in sorted(tmp_path.glob("out/*a.log/part-*")))
        == "one\ntwo\n"
    )
    command = ["restore-files", listing_path, lines_path, "out"]
    flag_variants = ([], ["--in-parts"], ["--no-in-parts"])
    assert [
        build_parser().parse_args(command + flags).in_parts for flags in flag_variants
    ] == [True, True, False]
