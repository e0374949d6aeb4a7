"""Tests for keyed tables, loads, overwrite protection and scratch directories."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logloom import storage
from logloom.jobs import files, tables
from logloom.session import configured
from logloom.sinks.keyed_table import KeyedTable
from logloom.sinks.text import write_csv, write_key_value_text, write_sequence_file
from logloom.sources.sequence_files import read_sequence_file
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    write_files,
    read_output_lines,
)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "id long, value string").coalesce(1)


def test_keyed_table_is_consistent_across_upserts_crash_and_compaction(spark, tmp_path):
    initial_df = pairs(
        spark, (1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (5, "gone")
    )
    table = KeyedTable.declare(spark, str(tmp_path), initial_df.schema, ["id"])
    assert table.read().collect() == []
    table.start_from(initial_df)
    table.upsert(pairs(spark, (1, "e"), (3, "f")))
    table.upsert(pairs(spark, (3, None), (5, "")), remove=F.col("id") == 5)
    expected = [(1, "e"), (2, "c"), (2, "c"), (3, None), (None, "d")]

    # Simulate the partial output of a load that crashed before committing.
    write_files(tmp_path, {"changes/version-0000000003/part-0.parquet": "half"})
    assert_same_rows(KeyedTable.open(spark, str(tmp_path)).read(), expected)
    assert (
        len(tables.compact_table(spark, str(tmp_path)).counters["obsolete_folders"])
        == 3
    )
    table.upsert(pairs(spark, (4, "g")))
    assert_same_rows(table.read(), [*expected, (4, "g")])
    with pytest.raises(ValueError):
        KeyedTable.declare(spark, str(tmp_path), initial_df.schema, ["value"])
    with pytest.raises(FileExistsError):
        table.start_from(initial_df)


def test_csv_output_round_trips(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, '"', '""', "\r", "#remark", '\\"', "a\\"]
    rows = [(first, last) for first in texts for last in texts]
    assert_same_rows(
        write_csv(
            spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out")
        ),
        rows,
    )


def test_sequence_file_round_trips_int_and_long_values(spark, tmp_path):
    rows = [(1, 2**40), (-2, 3)]
    write_sequence_file(
        spark.createDataFrame(rows, "k int, v long").coalesce(1),
        "k",
        "v",
        str(tmp_path / "out"),
    )
    assert next((tmp_path / "out").glob("part-*")).read_bytes().startswith(b"SEQ")
    assert_same_rows(
        read_sequence_file(spark, str(tmp_path / "out"), "k int, v long"), rows
    )


def test_existing_output_is_overwritten_only_on_request(spark, tmp_path):
    output_path = str(tmp_path / "out")
    write_key_value_text(pairs(spark, (1, "old")), output_path)
    with pytest.raises(AnalysisException):
        write_key_value_text(pairs(spark, (2, "new")), output_path)
    write_key_value_text(pairs(spark, (None, "new\nline")), output_path, replace=True)
    assert read_output_lines(output_path) == ["\tnew line"]


def test_only_job_output_directories_can_be_overwritten(spark, tmp_path):
    logs_dir = write_files(tmp_path / "logs", {"part-1": "a\n"})
    unrelated_dir = write_files(tmp_path / "other", {"keep.log": "b\n"})
    for output_path in (unrelated_dir, f"{unrelated_dir}/keep.log"):
        with pytest.raises(FileExistsError):
            files.count_tokens(spark, logs_dir, output_path)
    for output_path in (logs_dir, f"{logs_dir}/out", str(tmp_path)):
        with pytest.raises(ValueError):
            files.count_tokens(spark, logs_dir, output_path)
    assert os.listdir(logs_dir) == ["part-1"] and os.listdir(unrelated_dir) == [
        "keep.log"
    ]


def test_scratch_directory_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    write_files(tmp_path, {"someone else's": "x"})
    spark_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with configured(spark, spark_conf), storage.ScratchDirectory(spark) as scratch:
        scratch_path = Path(scratch.root.removeprefix("file:"))
        scratch.keep(spark.range(1))
        retained_df = scratch.keep(spark.range(2))
        scratch.retain(retained_df)
        assert scratch_path.parent == tmp_path and len(os.listdir(scratch_path)) == 1
        assert collect_sorted_rows(retained_df) == [(0,), (1,)]
        with pytest.raises(ZeroDivisionError), storage.scratch_scope():
            storage.ScratchDirectory(spark).keep(retained_df)
            raise ZeroDivisionError
        assert len(os.listdir(tmp_path)) == 2
    assert os.listdir(tmp_path) == ["someone else's"]


def test_scratch_directory_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.ScratchDirectory(SimpleNamespace(conf={}, sparkContext=spark_context))
