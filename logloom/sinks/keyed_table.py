"""A merge-on-read Parquet table that supports upserts.

An upsert writes only the changed rows to a new version directory and is committed once that write completes. Reads
merge the changes with the latest snapshot. As a result, write cost scales with the batch rather than the table, a
failed write leaves the table unchanged, and writes never disrupt readers. Only one writer at a time is supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from logloom import storage
from logloom.operators.aggregates import get_latest_per_key
from logloom.operators.skew import lookup_join
from logloom.sinks import write_table

_METADATA_FILE = "_table.json"
_VERSION_PREFIX = "version-"
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` in which a newer row replaces all older rows with the same ``key``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: list[str]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a keyed table exists at ``path``."""
        return storage.exists(spark, f"{path}/{_METADATA_FILE}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at ``path``."""
        metadata = storage.read_settings(spark, f"{path}/{_METADATA_FILE}")
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["key"]
        )

    @classmethod
    def declare(
        cls, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        """Create an empty table, or open the existing one if its schema and key match."""
        if not cls.exists(spark, path):
            if storage.list_child_names(spark, path):
                raise FileExistsError(f"{path} is in use and is not a keyed table")
            storage.write_settings(
                spark,
                f"{path}/{_METADATA_FILE}",
                {"schema": schema.jsonValue(), "key": list(key)},
            )
        table = cls.open(spark, path)
        if table.schema.simpleString() != schema.simpleString() or table.key != list(
            key
        ):
            raise ValueError(f"the table at {path} has other columns or another key")
        return table

    def is_new(self) -> bool:
        """Return whether the table has no committed versions."""
        return self._latest_version() < 0

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot of a new table. Null and duplicate keys are allowed."""
        if not self.is_new():
            raise FileExistsError(f"the table at {self.path} already has rows")
        self._write_snapshot(df, 0)

    def upsert(
        self, df: DataFrame, version: int | None = None, remove: Column | None = None
    ) -> DataFrame:
        """Upsert rows with unique, non-null keys and return them as written.

        Rows for which ``remove`` is true become tombstones that delete their key. Streaming jobs pass the batch ID
        as ``version``, so a retried batch idempotently overwrites its previous output.
        """
        batch_df = df.select(
            *self.schema.names,
            (F.lit(False) if remove is None else remove).alias(_TOMBSTONE_COLUMN),
        )
        path = self._folder(
            "changes", self._latest_version() + 1 if version is None else version
        )
        return (
            write_table(batch_df, path, replace=True)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def read(self, *metadata_cols: Column) -> DataFrame:
        """Return the current rows, plus any extra columns derived from the ``_metadata`` of their files."""
        snapshot_versions, change_versions = self._current_versions()
        snapshot_df = self._scan("snapshots", snapshot_versions).select(
            *self.schema.names, *metadata_cols
        )
        if not change_versions:
            return snapshot_df
        changes_df = self._scan("changes", change_versions)
        version = F.substring_index(
            F.substring_index("_metadata.file_path", _VERSION_PREFIX, -1), "/", 1
        ).cast("bigint")
        latest_df = changes_df.select(
            *self.schema.names,
            *metadata_cols,
            _TOMBSTONE_COLUMN,
            version.alias("_version"),
        )
        if len(change_versions) > 1:
            latest_df = get_latest_per_key(latest_df, self.key, ["_version"])
        upserts_df = latest_df.filter(~F.col(_TOMBSTONE_COLUMN)).select(
            *snapshot_df.columns
        )
        if not snapshot_versions:
            return upserts_df
        return upserts_df.unionByName(
            lookup_join(
                snapshot_df, changes_df.select(*self.key), self.key, "left_anti"
            )
        )

    def compact(self) -> None:
        """Merge pending changes into a new snapshot to speed up reads."""
        if change_versions := self._current_versions()[1]:
            self._write_snapshot(self.read(), change_versions[-1])

    def obsolete_folders(self) -> list[str]:
        """Return the directories superseded by the latest snapshot. They are retained for in-flight readers."""
        latest_snapshot = max(self._current_versions()[0], default=-1)
        snapshot_dirs = [
            self._folder("snapshots", v)
            for v in self._versions("snapshots")
            if v < latest_snapshot
        ]
        return snapshot_dirs + [
            self._folder("changes", v)
            for v in self._versions("changes")
            if v <= latest_snapshot
        ]

    def _folder(self, subdir: str, version: int) -> str:
        """Return the directory for a version, zero-padded so that paths sort in version order."""
        return f"{self.path}/{subdir}/{_VERSION_PREFIX}{version:010d}"

    def _versions(self, subdir: str) -> list[int]:
        return storage.list_versions(
            self.spark, f"{self.path}/{subdir}", _VERSION_PREFIX
        )

    def _current_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest committed snapshot version, if any, and the committed change versions after it.

        Older version directories are not opened.
        """

        def filter_committed(subdir: str, versions: Iterable[int]) -> Iterator[int]:
            return (
                v
                for v in versions
                if storage.is_write_complete(self.spark, self._folder(subdir, v))
            )

        snapshot_versions = list(
            islice(
                filter_committed("snapshots", reversed(self._versions("snapshots"))), 1
            )
        )
        change_versions = [
            v
            for v in self._versions("changes")
            if v > max(snapshot_versions, default=-1)
        ]
        return snapshot_versions, list(filter_committed("changes", change_versions))

    def _latest_version(self) -> int:
        return max(chain(*self._current_versions()), default=-1)

    def _scan(self, subdir: str, versions: Sequence[int]) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        return self.spark.read.schema(schema).parquet(
            *[self._folder(subdir, version) for version in versions]
        )

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        write_table(
            df.select(*self.schema.names),
            self._folder("snapshots", version),
            replace=True,
        )
