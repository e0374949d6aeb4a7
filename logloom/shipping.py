"""Distribute the package to executors so that tasks can import it without it being installed."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from logloom import storage

_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and add it to the SparkContext once. No-op if it was already supplied via ``--py-files``."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{storage.ScratchDirectory(spark, lasting=True).root}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)
