"""Partitioned writers that create one output directory per bin.

Rows are not shuffled by bin. Each task writes its own part of every bin, so writing a skewed bin is still
parallelized across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from logloom import storage
from logloom.operators.skew import salt_hash
from logloom.sinks import write_table


def write_bins(
    df: DataFrame, partition_col: str, path: str, tab_separated: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet or TSV, partitioned by ``partition_col``, and return the written rows.

    If the partition values come from the data, derive the column with ``functions.text.folder_name``.
    """
    options = {"format": "csv", "sep": "\t"} if tab_separated else {"format": "parquet"}
    df.write.partitionBy(partition_col).save(path, **options)
    return df.sparkSession.read.load(path, schema=df.schema, **options).select(
        *df.columns
    )


def overwrite_bins(
    df: DataFrame, bin_expr: Column, bin_names: Sequence[str], path: str
) -> DataFrame:
    """Overwrite the Parquet partitions ``bin=<name>`` in a single write and return their rows.

    Other partitions are untouched. A partition in ``bin_names`` that receives no rows is truncated.
    """
    spark = df.sparkSession
    bin_dirs = [f"{path}/bin={name}" for name in bin_names]
    previous_files = {
        bin_dir: storage.list_child_names(spark, bin_dir) for bin_dir in bin_dirs
    }
    writer = (
        df.withColumn("bin", bin_expr)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("bin").parquet(path)
    for bin_dir, file_names in previous_files.items():
        if file_names and file_names == storage.list_child_names(spark, bin_dir):
            write_table(df.limit(0), bin_dir, replace=True)
    return spark.read.schema(df.schema).parquet(
        *[bin_dir for bin_dir in bin_dirs if storage.exists(spark, bin_dir)]
    )


def modulo_bucket(key: str, buckets: int) -> Column:
    """Return the bucket number of a numeric key, from 0 to ``buckets - 1`` even if the key is negative."""
    return F.pmod(F.col(key), F.lit(buckets)).cast("int")


def write_modulo_buckets(
    df: DataFrame, key: str, path: str, buckets: int = 10
) -> DataFrame:
    """Write rows with a non-null key to the partition ``bucket_no=<key modulo buckets>`` and return the written rows.

    Within a bucket, keys ascend across files taken in name order, so any tool can merge join the corresponding
    buckets of two inputs. Large buckets and hot keys are split across multiple files and tasks.
    """
    if buckets < 1 or not isinstance(df.schema[key].dataType, IntegralType):
        raise ValueError("modulo buckets need an integer key and at least one bucket")
    salted_df = df.filter(F.col(key).isNotNull()).withColumns(
        {"bucket_no": modulo_bucket(key, buckets), "_spread": salt_hash(df)}
    )
    partitioned_df = salted_df.repartitionByRange("bucket_no", key, "_spread").drop(
        "_spread"
    )
    return write_bins(
        partitioned_df.sortWithinPartitions("bucket_no", key), "bucket_no", path
    )
