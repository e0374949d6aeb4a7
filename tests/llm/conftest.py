"""Spark configuration for test corpora of a few hundred rows."""

from __future__ import annotations

import pytest

from logloom.session import configured


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield
