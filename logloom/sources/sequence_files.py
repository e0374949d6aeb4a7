"""Reader for Hadoop SequenceFiles, used to exchange key-value pairs with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_sequence_file(
    spark: SparkSession, path: str, schema: str = "key_text string, value_text string"
) -> DataFrame:
    """Read the key-value pairs in ``path`` and cast them to ``schema``. Spark supports this format only via RDDs."""
    raw_df = spark.createDataFrame(
        spark.sparkContext.sequenceFile(path),
        "key string, value string",
        verifySchema=False,
    )
    fields = StructType.fromDDL(schema).fields
    return raw_df.select(
        *[
            raw_df[name].cast(field.dataType).alias(field.name)
            for name, field in zip(raw_df.columns, fields)
        ]
    )
