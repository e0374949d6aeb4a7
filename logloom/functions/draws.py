"""Deterministic random numbers that depend only on a seed and a row's key columns.

Unlike ``rand``, they are stable across repartitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions import ColumnOrName

_FRACTION_RESOLUTION = 2**53


def random_int64(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def random_below(limit: int, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed integer in ``[0, limit)``."""
    return F.pmod(random_int64(seed, *key_cols), F.lit(limit))


def random_fraction(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return random_below(_FRACTION_RESOLUTION, seed, *key_cols) / _FRACTION_RESOLUTION
