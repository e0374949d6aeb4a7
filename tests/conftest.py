"""Shared fixtures for the Spark session and the sample data directories."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logloom.session import build_session, configured
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # collect() converts timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("logloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables plus the edge-case rows from ``tests.awkward``."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def tiny_blocks(spark: SparkSession) -> Iterator[None]:
    """Read files in 37-byte splits so that nearly every record crosses a split boundary."""
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "37",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        yield


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
