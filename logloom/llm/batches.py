"""Run NumPy transforms inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.shipping import ship_package

SLICE_BYTES = 1 << 20
_MAX_PENDING_ROWS = 1 << 19

Batches = Iterable[pa.RecordBatch]
BatchTransform = Callable[[pa.RecordBatch], Sequence[Any]]


def _slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices of about ``slice_bytes``, exceeding that size by at most one row."""
    for batch in filter(len, batches):
        if large_columns := [
            field.name
            for field in batch.schema
            if field.name == "text" or field.type == pa.binary()
        ]:
            row_bytes = sum(
                pc.binary_length(batch[name]).fill_null(0).to_numpy()
                for name in large_columns
            )
        else:
            row_bytes = np.full(len(batch), batch.nbytes // len(batch))
        split_points = np.flatnonzero(np.diff(np.cumsum(row_bytes) // slice_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def map_in_arrow(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after shipping this package to the executors, so that ``func`` can use it."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each batch slice. It must return the columns of ``schema``, with any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for batch in _slice_batches(batches, slice_bytes):
            yield pa.record_batch(list(transform(batch)), schema=arrow_schema)

    return map_in_arrow(df, apply, schema)


def map_texts(text_col: Column, transform: BatchTransform, schema: str) -> Column:
    """Apply ``transform`` to batch slices with a single ``text`` column, returning one struct per input row."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def apply(texts: pa.Array) -> pa.Array:
        slices = _slice_batches([pa.record_batch({"text": texts})])
        results = [
            pa.record_batch(list(transform(batch)), schema=arrow_schema)
            for batch in slices
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in results])

    ship_package(SparkSession.active())
    return apply(text_col)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Expand each row, such as a whole file, into zero or more rows, streaming the output in small batches."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def apply(batches: Batches) -> Batches:
        pending, pending_bytes = [], 0
        for row in (row for batch in batches for row in zip(*batch.columns)):
            for output_row in func(*(value.as_py() for value in row)):
                pending.append(output_row)
                pending_bytes += sum(map(sys.getsizeof, output_row))
                if pending_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(pending, struct_type)
                    )
                    pending, pending_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(pending, struct_type))

    return map_in_arrow(df, apply, schema)


def map_and_sum_batches(
    df: DataFrame, transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` as in :func:`map_batches`, then sum the last column grouped by the others.

    Results are pre-aggregated within each task before the shuffle.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    *keys, sum_col = arrow_schema.names

    def pre_aggregate(partials: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partials, arrow_schema)
            .group_by(keys, use_threads=False)
            .aggregate([(sum_col, "sum")])
        )
        return (
            totals.select([*keys, f"{sum_col}_sum"])
            .rename_columns(arrow_schema.names)
            .to_batches()
        )

    def apply(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in _slice_batches(batches):
            pending.append(pa.record_batch(list(transform(batch)), schema=arrow_schema))
            if sum(map(len, pending)) > _MAX_PENDING_ROWS:
                pending = pre_aggregate(pending)
                if sum(map(len, pending)) > _MAX_PENDING_ROWS // 2:
                    yield from pending
                    pending = []
        yield from pre_aggregate(pending)

    return (
        map_in_arrow(df, apply, schema)
        .groupBy(keys)
        .sum(sum_col)
        .toDF(*arrow_schema.names)
    )
