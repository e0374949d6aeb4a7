"""Metrics collected while a job writes, without an extra pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


class Counters:
    """Named aggregates observed at one point in a query plan.

    Observe after the plan's last shuffle where possible. Spark counts final-stage tasks once, but tasks in earlier
    stages are counted again if they are rerun after an executor is lost.
    """

    def __init__(self, **metrics: Column) -> None:
        self._measures = metrics
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df`` so that its next action collects the metrics."""
        return df.observe(
            self._observation,
            *[metric.alias(name) for name, metric in self._measures.items()],
        )

    def read(self) -> dict[str, float]:
        """Return the metric values once the action has finished. They are 0 if no rows were observed."""
        values = self._observation.get
        return {name: values.get(name) or 0 for name in self._measures}
