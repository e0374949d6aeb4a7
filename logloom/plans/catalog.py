"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom.plans import (
    access,
    accounting,
    files,
    forum,
    forum_xml,
    index,
    joins,
    membership,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        accounting,
        access,
        joins,
        index,
        files,
        forum,
        forum_xml,
        membership,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if its result has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
