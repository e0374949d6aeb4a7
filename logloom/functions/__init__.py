"""Column expressions. All use only Spark's built-in functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, and return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many downstream filters use it.

    After a plain ``withColumn`` the optimizer inlines the expression into every predicate that it pushes down.
    It does not push predicates through a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
