"""Inverted index from the values of one field or attribute to the raw files, or byte ranges, that contain them.

Each build or refresh writes a new *generation*: first the entries for the files it read, sorted by value for data
skipping, then a manifest of all files the index now covers. A generation is committed only once its manifest is
complete, so an interrupted run leaves the index unchanged and is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.functions import with_column_evaluated_once
from logloom.functions.csv import get_csv_field
from logloom.operators.filters import line_size, lookup_lines
from logloom.operators.skew import broadcast_if_small
from logloom.sinks import write_table
from logloom.sources.accounting import extract_attribute
from logloom.sources.files import BLOCK_KEY, list_parts, with_byte_offsets
from logloom.sources.lines import scan_text
from logloom.sources.records import RecordFilter, read_delimited_records

_GENERATION_PREFIX = "generation-"
_METADATA_FILE = "_index.json"
_FINGERPRINT_COLUMNS = ["file", "source", "size", "modified", "parts"]


class StaleIndexError(ValueError):
    """Raised when the data directory has changed since it was indexed, so a lookup could miss lines."""


def _list_generations(spark: SparkSession, path: str) -> list[int]:
    versions = storage.list_versions(spark, f"{path}/files", _GENERATION_PREFIX)
    return [
        version
        for version in versions
        if storage.is_write_complete(
            spark, f"{path}/files/{_GENERATION_PREFIX}{version}"
        )
    ]


def _collect_paths(locations_df: DataFrame, path_col: str) -> list[str]:
    """Collect distinct paths for a reader. Spark keeps such a list for every scan; no file contents are collected."""
    return [path for (path,) in locations_df.select(path_col).distinct().collect()]


@dataclass(frozen=True)
class RecordAttribute:
    """A ``name = value`` attribute of multi-line records terminated by ``delimiter``."""

    name: str
    delimiter: str

    def value(self) -> Column:
        """Extract the attribute's value from the ``record`` column."""
        return extract_attribute("record", self.name)


@dataclass(frozen=True)
class FieldIndex:
    """One generation of the index stored at ``path``."""

    spark: SparkSession
    path: str
    generation: int
    first_generation: int
    field: int | RecordAttribute
    block_size: int | None

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        data_path: str,
        path: str,
        field: int | RecordAttribute,
        block_size: int | None = None,
        num_partitions: int | None = None,
    ) -> FieldIndex:
        """Index the non-empty values of a zero-based CSV field or a record attribute, replacing any existing index.

        With ``block_size`` (in bytes), the entries for a CSV field also record the block in which each line starts.
        """
        if any(
            value is not None and value < 1 for value in (block_size, num_partitions)
        ):
            raise ValueError("block size and partitions must be positive")
        if (
            (block_size or not field.name)
            if isinstance(field, RecordAttribute)
            else field < 0
        ):
            raise ValueError(
                "a field must not be negative, and an attribute needs a name and takes no block size"
            )
        if storage.is_subpath(spark, path, data_path):
            raise ValueError("the index must not lie in the data folder")
        generation = max(_list_generations(spark, path), default=-1) + 1
        index = cls(spark, path, generation, generation, field, block_size)
        manifest_df = index._present(data_path).withColumn(
            "generation", F.lit(generation)
        )
        index._store(index._read_entries(data_path), manifest_df, num_partitions)
        return index

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> FieldIndex:
        """Open the latest committed generation."""
        if not (generations := _list_generations(spark, path)):
            raise FileNotFoundError(f"there is no index in {path}")
        metadata = storage.read_settings(
            spark,
            f"{path}/entries/{_GENERATION_PREFIX}{generations[-1]}/{_METADATA_FILE}",
        )
        if isinstance(metadata["field"], dict):
            metadata["field"] = RecordAttribute(**metadata["field"])
        return cls(spark, path, generations[-1], **metadata)

    def files(self) -> DataFrame:
        """Return the manifest: each indexed ``file``, its fingerprint and the ``generation`` that read it."""
        schema = "file string, source string, size bigint, modified bigint, parts bigint, generation int"
        return self.spark.read.schema(schema).parquet(
            self._folder("files", self.generation)
        )

    def entries(self) -> DataFrame:
        """Return the distinct ``index_value`` and ``file`` pairs, with ``block_no`` if the index has a block size."""
        return self._locations().drop("parts")

    def fetch(self, values: Sequence[str]) -> DataFrame:
        """Return the index entries for the given values."""
        return self.entries().filter(F.col("index_value").isin(*values))

    def refresh(self, data_path: str) -> FieldIndex:
        """Build the next generation incrementally, reading only new and modified files and dropping deleted ones."""
        manifest_df = self._present(data_path).join(
            self.files(), _FINGERPRINT_COLUMNS, "left"
        )
        unindexed_paths = _collect_paths(
            manifest_df.filter(F.col("generation").isNull()), "source"
        )
        index = replace(self, generation=self.generation + 1)
        index._store(
            index._read_entries(data_path, unindexed_paths),
            manifest_df.fillna({"generation": index.generation}),
        )
        return index

    def lookup(self, data_path: str, value: str) -> DataFrame:
        """Return each distinct ``line`` or ``record`` matching the value, reading only the files that contain it.

        For a multi-part file, a block index reads only the matching parts. Empty values are not indexed, so looking
        one up in a CSV field falls back to a full scan.
        """
        matches_df = self._locations().filter(F.col("index_value") == value)
        if self.block_size:
            sources_df = matches_df.select(F.explode("parts").alias("source"))
        else:
            sources_df = (
                self.files().join(matches_df, "file", "left_semi").select("source")
            )
        # Collect the source paths and check for staleness in a single job. Any changed file appears as a null path.
        paths = _collect_paths(
            sources_df.union(self._changed(data_path).select(F.lit(None))), "source"
        )
        if None in paths:
            raise StaleIndexError(
                f"{data_path} has changed since the index in {self.path} was made; refresh it"
            )
        if isinstance(self.field, RecordAttribute):
            return (
                self._read_records(
                    data_path, paths, RecordFilter(self.field.value() == value)
                )
                .select("record")
                .distinct()
            )
        return lookup_lines(
            scan_text(self.spark, data_path, only=paths if value else None),
            self.field,
            value,
        )

    def obsolete_folders(self) -> list[str]:
        """List the directories this generation no longer needs. They are retained for readers of older generations."""
        return [self._folder("entries", n) for n in range(self.first_generation)] + [
            self._folder("files", n) for n in range(self.generation)
        ]

    def _folder(self, subdir: str, generation: int) -> str:
        return f"{self.path}/{subdir}/{_GENERATION_PREFIX}{generation}"

    def _present(self, data_path: str) -> DataFrame:
        """Fingerprint the current files. A block index references parts, so its fingerprints also hash the part paths."""
        parts_hash = (
            F.bit_xor(F.xxhash64("part"))
            if self.block_size
            else F.lit(0).cast("bigint")
        )
        by_file = list_parts(self.spark, data_path).groupBy("file", "source")
        return by_file.agg(
            F.sum("size").alias("size"),
            F.max("modified").alias("modified"),
            parts_hash.alias("parts"),
        )

    def _changed(self, data_path: str) -> DataFrame:
        """Return the fingerprints of files added, modified or deleted since indexing."""
        fingerprints_df = (
            self.files().select(_FINGERPRINT_COLUMNS).union(self._present(data_path))
        )
        return (
            fingerprints_df.groupBy(_FINGERPRINT_COLUMNS)
            .count()
            .filter(F.col("count") == 1)
        )

    def _locations(self) -> DataFrame:
        block_schema = (
            ", block_no bigint, parts array<string>" if self.block_size else ""
        )
        entry_dirs = [
            self._folder("entries", n)
            for n in range(self.first_generation, self.generation + 1)
        ]
        entries_df = self.spark.read.schema(
            f"index_value string, file string, generation int{block_schema}"
        ).parquet(*entry_dirs)
        if len(entry_dirs) > 1:
            manifest_df = broadcast_if_small(self.files().select("file", "generation"))
            entries_df = entries_df.join(
                manifest_df, manifest_df.columns, "left_semi"
            ).select(*entries_df.columns)
        return entries_df.drop("generation")

    def _read_records(
        self, data_path: str, only: Sequence[str] | None, record_filter: RecordFilter
    ) -> DataFrame:
        return read_delimited_records(
            self.spark, data_path, self.field.delimiter, only=only, sieve=record_filter
        )

    def _read_entries(
        self, data_path: str, only: Sequence[str] | None = None
    ) -> DataFrame:
        if isinstance(self.field, RecordAttribute):
            value_projection = RecordFilter(
                parse=lambda df: df.withColumn("index_value", self.field.value()).drop(
                    "record"
                )
            )
            return (
                self._read_records(data_path, only, value_projection)
                .select("index_value", "file")
                .dropna()
                .distinct()
            )
        terminator = "\n" if self.block_size else None
        lines_df = scan_text(
            self.spark, data_path, terminator=terminator, only=only, with_part=True
        )
        values_df = with_column_evaluated_once(
            lines_df,
            "index_value",
            get_csv_field(F.rtrim("line", F.lit("\r")), self.field),
        )
        if not self.block_size:
            return (
                values_df.filter(F.col("index_value") != "")
                .select("index_value", "file")
                .distinct()
            )
        offsets_df = with_byte_offsets(
            values_df.select(
                *BLOCK_KEY, "part", "index_value", line_size("line").alias("size")
            )
        )
        block_no = F.floor(F.col("byte_offset") / self.block_size).alias("block_no")
        by_block = offsets_df.filter(F.col("index_value") != "").groupBy(
            "index_value", "file", block_no
        )
        return by_block.agg(F.collect_set("part").alias("parts"))

    def _store(
        self,
        entries_df: DataFrame,
        manifest_df: DataFrame,
        num_partitions: int | None = None,
    ) -> None:
        sort_cols = entries_df.drop("parts").columns
        partitioned_df = (
            entries_df.repartitionByRange(num_partitions, *sort_cols)
            if num_partitions
            else entries_df.repartitionByRange(*sort_cols)
        )
        entry_dir = self._folder("entries", self.generation)
        output_df = partitioned_df.sortWithinPartitions(*sort_cols).withColumn(
            "generation", F.lit(self.generation)
        )
        write_table(output_df, entry_dir, replace=True)
        field = (
            asdict(self.field)
            if isinstance(self.field, RecordAttribute)
            else self.field
        )
        metadata = {
            "first_generation": self.first_generation,
            "field": field,
            "block_size": self.block_size,
        }
        storage.write_settings(self.spark, f"{entry_dir}/{_METADATA_FILE}", metadata)
        write_table(
            manifest_df.hint("rebalance"),
            self._folder("files", self.generation),
            replace=True,
        )
