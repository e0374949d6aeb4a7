"""Job entry points that read input paths and write output paths. Run them with ``python -m logloom``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from logloom import storage


@dataclass(frozen=True)
class Outcome:
    """The result of a job: its output ``rows``, any metrics in ``counters``, and a short ``report`` for the user."""

    rows: DataFrame | None = None
    counters: Mapping[str, object] = field(default_factory=dict)
    report: DataFrame | None = None


def validate_paths_disjoint(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ValueError if the output would overwrite the input or be read as input by the next run."""
    input_prefix = storage.glob_prefix(input_path)
    if storage.is_subpath(spark, output_path, input_path) or storage.is_subpath(
        spark, input_prefix, output_path
    ):
        raise ValueError(
            f"the output {output_path} and the input {input_path} must not contain each other"
        )
