"""Test the field index lifecycle: build, lookup, staleness detection, refresh and rebuild."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

import pytest

from logloom.jobs import index as jobs
from logloom.operators.index import FieldIndex, StaleIndexError
from tests.support import (
    collect_sorted_rows,
    write_files,
    write_in_parts,
    read_output_lines,
)

FILES = {
    "a [1].csv": '1,x\n2,"x"\n1,x\n3,\n',
    "sub/b.csv": '4,y\n5,x,more\n6,x"\n7\n',
    "c.csv.gz": gzip.compress(b"8,z\n"),
}


@pytest.fixture
def folders(tmp_path):
    return (
        write_files(tmp_path / "data", FILES),
        str(tmp_path / "index"),
        str(tmp_path / "out"),
    )


def corrupt_preserving_metadata(path):
    """Corrupt a test file while preserving its size and mtime, so that only reading it fails."""
    original_stat = os.stat(path)
    Path(path).write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_lookup_reads_only_files_containing_value(spark, folders):
    data_dir, index_dir, output_dir = folders
    jobs.rebuild_index(spark, data_dir, index_dir, 1)
    assert collect_sorted_rows(
        FieldIndex.open(spark, index_dir).lookup(data_dir, "")
    ) == [("3,",)]
    corrupt_preserving_metadata(f"{data_dir}/c.csv.gz")
    write_files(Path(output_dir), {"x/part-00000": "from an earlier run\n"})
    jobs.indexed_lookup(spark, data_dir, index_dir, output_dir, 1, "x")
    assert sorted(read_output_lines(f"{output_dir}/x")) == ["1,x", '2,"x"', "5,x,more"]
    assert (
        jobs.indexed_lookup(
            spark, data_dir, index_dir, output_dir, 1, "../nowhere"
        ).rows.collect()
        == []
    )
    assert len(os.listdir(output_dir)) == 2
    with pytest.raises(ValueError, match="covers field 1"):
        jobs.indexed_lookup(spark, data_dir, index_dir, output_dir, 0, "1")


def test_stale_index_raises_until_refreshed(spark, folders):
    data_dir, index_dir, _ = folders
    stale_index = FieldIndex.build(spark, data_dir, index_dir, 1)
    corrupt_preserving_metadata(f"{data_dir}/c.csv.gz")
    os.remove(f"{data_dir}/a [1].csv")
    write_files(Path(data_dir), {"sub/b.csv": "4,y\n9,w\n", "d.csv": "10,x\n"})
    with pytest.raises(StaleIndexError):
        stale_index.lookup(data_dir, "x")

    # Simulate the partial output of an interrupted refresh.
    write_files(
        Path(index_dir),
        {
            "entries/generation-1/part-0.parquet": "half",
            "files/generation-1/_temporary/x": "",
        },
    )
    assert collect_sorted_rows(jobs.refresh_index(spark, data_dir, index_dir).rows) == [
        ("w", "sub/b.csv", "added"),
        ("x", "a [1].csv", "removed"),
        ("x", "d.csv", "added"),
        ("x", "sub/b.csv", "removed"),
        ("y", "sub/b.csv", "kept"),
        ("z", "c.csv.gz", "kept"),
    ]
    assert [
        change_kind
        for *_, change_kind in collect_sorted_rows(
            jobs.refresh_index(spark, data_dir, index_dir).rows
        )
    ] == ["kept"] * 4
    assert collect_sorted_rows(
        FieldIndex.open(spark, index_dir).lookup(data_dir, "x")
    ) == [("10,x",)]


def test_rebuild_replaces_existing_index(spark, folders):
    data_dir, index_dir, _ = folders
    jobs.rebuild_index(spark, data_dir, index_dir, 1)
    result = jobs.rebuild_index(spark, data_dir, index_dir, 2)
    assert collect_sorted_rows(FieldIndex.open(spark, index_dir).entries()) == [
        ("more", "sub/b.csv")
    ]
    assert len(result.counters["obsolete_folders"]) == 2


def test_block_index_finds_all_matching_lines_in_unsplit_files(
    spark, tmp_path, tiny_blocks
):
    lines = [f"{'é' * (n % 7)}{n},{'hit' if n % 9 == 0 else 'off'}" for n in range(100)]
    files = {"lf": "\n".join(lines[:50]), "marked": "\N{BOM}" + "\r\n".join(lines[54:])}
    data_dir = write_files(
        tmp_path / "data", {**files, "z.gz": gzip.compress(b"z,hit\n")}
    )
    index = FieldIndex.build(spark, data_dir, str(tmp_path / "index"), 1, block_size=8)
    matched_lines = {line for (line,) in index.lookup(data_dir, "hit").collect()}
    assert matched_lines == {line for line in lines if line.endswith("hit")} | {"z,hit"}


def test_block_index_reads_only_part_files_containing_value(spark, tmp_path):
    data_dir = write_in_parts(
        spark, tmp_path / "data", {"big.gz": [f"{n},{n // 3}" for n in range(900)]}
    )
    index = FieldIndex.build(spark, data_dir, str(tmp_path / "index"), 1, block_size=64)
    unmatched_parts = [
        part
        for part in Path(data_dir).rglob("part-*")
        if b",100\n" not in gzip.decompress(part.read_bytes())
    ]
    assert len(unmatched_parts) >= 6
    for part in unmatched_parts:
        corrupt_preserving_metadata(part)
    assert collect_sorted_rows(index.lookup(data_dir, "100")) == [
        ("300,100",),
        ("301,100",),
        ("302,100",),
    ]


def test_record_lookup_reads_full_records_from_matching_files_only(spark, tmp_path):
    logs = {
        "a": "h\n Id = 1\n Id = 2 0\n\nId=1\n\nOld-Id=20\n\nId=NA\n\nId=20\n",
        "b.gz": gzip.compress(b"Id=3\n"),
    }
    data_dir = write_files(tmp_path / "data", logs)
    index_dir = str(tmp_path / "index")
    output_dir = str(tmp_path / "out")
    entries_df = jobs.index_records(spark, data_dir, index_dir, "\n\n", "Id").rows
    assert collect_sorted_rows(entries_df) == [("1", "a"), ("20", "a"), ("3", "b.gz")]
    corrupt_preserving_metadata(f"{data_dir}/b.gz")
    records_df = jobs.look_up_records(
        spark, data_dir, index_dir, output_dir, "\n\n", "Id", "20"
    ).rows
    assert collect_sorted_rows(records_df) == [("Id=20\n",), ("h\n Id = 1\n Id = 2 0",)]


def test_rerunning_fetch_or_scan_overwrites_previous_results(spark, folders):
    data_dir, index_dir, output_dir = folders
    jobs.rebuild_index(spark, data_dir, index_dir, 1)
    assert (
        jobs.fetch_locations(
            spark, index_dir, output_dir, ["x", "y", "z", "none"]
        ).rows.count()
        == 4
    )
    jobs.scan_lookup(spark, data_dir, f"{output_dir}-lines", 1, "x")
    write_files(Path(data_dir), {"a [1].csv": "9,w\n", "sub/b.csv": "10,x\n"})
    jobs.rebuild_index(spark, data_dir, index_dir, 1)
    assert collect_sorted_rows(
        jobs.fetch_locations(spark, index_dir, output_dir, ["x", "y"]).rows
    ) == [("x", "sub/b.csv")]
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        ("x", "sub/b.csv", "x"),
        ("z", "c.csv.gz", "z"),
    ]
    jobs.scan_lookup(spark, data_dir, f"{output_dir}-lines", 1, "x")
    assert read_output_lines(f"{output_dir}-lines/x") == ["10,x"]


def test_rejects_invalid_arguments(spark, folders):
    data_dir, index_dir, _ = folders
    for args in [
        (data_dir, index_dir, -1),
        (data_dir, index_dir, 1, 0),
        (data_dir, f"{data_dir}/index", 1),
        ("", index_dir, 1),
    ]:
        with pytest.raises(ValueError):
            jobs.rebuild_index(spark, *args)
    with pytest.raises(FileNotFoundError):
        FieldIndex.open(spark, index_dir)
