"""Path utilities and scratch storage on the cluster's shared file system.

This module handles only file names, small settings files and timestamps. Row data always goes through Spark.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count, takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from logloom.counters import Counters
from logloom.session import configured

SUCCESS_MARKER = "_SUCCESS"

# Once a table is written, its upstream shuffle files are never read again and can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system for ``path`` and the fully qualified Hadoop path."""
    if not path:
        raise ValueError("a path must not be empty")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and without relative segments, so that equivalent paths compare equal."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        qualify_path(spark, directory).rstrip("/") + "/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to ``directory`` completed, based on its success marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries in ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under ``directory``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_versions(spark: SparkSession, directory: str, prefix: str) -> list[int]:
    """Return the sorted version numbers ``n`` of the subdirectories named ``<prefix><n>``, using a single listing."""
    names = [
        name
        for name in list_child_names(spark, directory)
        if re.fullmatch(re.escape(prefix) + r"\d+", name)
    ]
    return sorted(int(name.removeprefix(prefix)) for name in names)


def glob_prefix(path: str) -> str:
    """Return the part of ``path`` before the first segment that contains a wildcard."""
    return (
        "/".join(
            takewhile(
                lambda segment: not re.search(r"[*?\[{]", segment), path.split("/")
            )
        )
        or "."
    )


def root_folder(spark: SparkSession, path: str) -> str:
    """Return the base directory for relative file names under ``path``, which may be a directory, file or glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, glob_prefix(path))
    return (
        hadoop_path.getParent() if file_system.isFile(hadoop_path) else hadoop_path
    ).toString()


def root_uri(spark: SparkSession, path: str) -> str:
    """Return :func:`root_folder` with a trailing slash, URI-encoded like the file paths in Spark scans."""
    root_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        root_folder(spark, path)
    )
    return root_path.toUri().toString().rstrip("/") + "/"


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of any one file at or under ``path`` that Spark would read, or None if there is none."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    for match in file_system.globStatus(hadoop_path) or ():
        if name := _find_first_visible_file(file_system, match):
            return name
    return None


def _find_first_visible_file(file_system: Any, status: Any) -> str | None:
    if status.isFile():
        return status.getPath().getName()
    children = file_system.listStatusIterator(status.getPath())
    while children.hasNext():
        child = children.next()
        is_hidden = child.getPath().getName().startswith(("_", "."))
        if not is_hidden and (name := _find_first_visible_file(file_system, child)):
            return name
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a newly written file to its final path, which must not exist yet."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}")


def change_part_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the newly written part files in ``directory`` so that their suffix matches their actual format."""
    for name in list_child_names(spark, directory):
        if name.startswith("part-") and name.endswith(old_suffix):
            rename(
                spark,
                f"{directory}/{name}",
                f"{directory}/{name.removesuffix(old_suffix)}{new_suffix}",
            )


def set_modification_times(
    spark: SparkSession, directory: str, mtimes: Iterable[tuple[str, int]]
) -> None:
    """Set modification times from (relative path, epoch milliseconds) pairs. Missing files are skipped."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    for name, epoch_millis in mtimes:
        file_path = hadoop_path.suffix(f"/{name}")
        if file_system.exists(file_path):
            file_system.setTimes(file_path, epoch_millis, -1)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether the file's content starts with ``prefix``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readNBytes(len(prefix)) == prefix
    finally:
        stream.close()


def write_settings(spark: SparkSession, path: str, settings: dict[str, Any]) -> None:
    """Write a table's settings to a small JSON file."""
    write_bytes(spark, path, json.dumps(settings).encode())


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by :func:`write_settings`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


class ScratchDirectory:
    """A new, private folder for intermediate data, under ``spark.checkpoint.dir`` or another ``parent``.

    The folder is removed when the application ends, or earlier: at the end of its own ``with`` block, or of the
    :func:`scratch_scope` that it was made in, unless it is ``lasting``.
    """

    def __init__(
        self, spark: SparkSession, lasting: bool = False, parent: str | None = None
    ) -> None:
        self._spark = spark
        name = f"logloom-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(
            spark, f"{parent or _get_scratch_root(spark)}/{name}"
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self._numbers = count()
        self._kept: dict[str, DataFrame] = {}
        self.root = self._location.toString()
        if not lasting and (scope := _SCRATCH_SCOPE.get()):
            scope.enter_context(self)

    def path(self, name: str) -> str:
        """Return a new, unique path inside the directory."""
        return f"{self.root}/{name}-{next(self._numbers)}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back, which truncates lineage and survives executor loss."""
        path = self.path("table")
        with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(path)
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        self._kept[path] = materialized_df
        return materialized_df

    def keep_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, float]]:
        """Materialize ``rows`` with :meth:`keep` and also return aggregate metrics collected in the same pass."""
        counters = Counters(**metrics)
        return self.keep(counters.watch(rows)), counters.read()

    def retain(self, *retained_dfs: DataFrame) -> None:
        """Delete all tables written by :meth:`keep` so far, except for ``retained_dfs``."""
        for path, df in list(self._kept.items()):
            if not any(df is retained_df for retained_df in retained_dfs):
                self._file_system.delete(
                    _resolve_hadoop_path(self._spark, path)[1], True
                )
                del self._kept[path]

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, even after a failure. Also works as a decorator.

    Use it for work that writes its result elsewhere, since DataFrames backed by scratch data are invalid after exit.
    """
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield
