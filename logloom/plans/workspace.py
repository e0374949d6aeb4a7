"""Input tables and scratch space for a single query."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.sinks.text import write_lines
from logloom.sources import archive, parts
from logloom.sources.datasets import read_table, table_path


class Workspace:
    """Provides the standard tables of a data directory, plus scratch directories for restored raw files and output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._scratch = storage.ScratchDirectory(spark)

    def table(self, name: str) -> DataFrame:
        """Read a standard table."""
        return read_table(self.spark, self._data_dir, name)

    def input(self, name: str) -> str:
        """Return the path of a standard table."""
        return table_path(self._data_dir, name)

    def folder(self, name: str = "output") -> str:
        """Return a new path in the scratch directory."""
        return self._scratch.path(name)

    def restore(self, table_name: str, in_order: bool = False) -> str:
        """Restore each file in a line table as part files and return the landing directory.

        Files are named by ``archive.encode_file_name``. Line order within a file is preserved only with ``in_order``,
        which requires a sampling pass and a sort.
        """
        landing = self.folder("landing")
        parts.write_named_parts(
            self.table(table_name), [archive.encode_file_name()], landing, in_order
        )
        return landing

    def restore_pooled(self, table_name: str) -> str:
        """Write a line table as plain text files, one per task, and return the landing directory.

        This avoids a shuffle and suits jobs that need neither the source file nor the position of a line.
        """
        landing = self.folder("landing")
        write_lines(self.table(table_name), "line_text", landing)
        return landing

    def restore_compressed(self, table_name: str) -> str:
        """Like :meth:`restore` with ``in_order``, but compress as the collectors do: gzip for even IDs, else bzip2."""
        landing = self.folder("landing")
        lines_df = self.table(table_name)
        is_even = F.col("file_id") % 2 == 0
        for codec, predicate in (("gzip", is_even), ("bzip2", ~is_even)):
            parts.write_named_parts(
                lines_df.filter(predicate),
                [archive.encode_file_name()],
                landing,
                True,
                codec,
            )
        return landing

    def restore_listed(
        self, listing_df: DataFrame, *table_names: str, in_order: bool = False
    ) -> str:
        """Like :meth:`restore`, but write only the files in ``listing_df``, each to its ``file_path``."""
        landing = self.folder("landing")
        parts.write_parts(
            reduce(DataFrame.union, map(self.table, table_names)),
            listing_df,
            landing,
            in_order,
        )
        return landing

    def listing_by_id(self) -> DataFrame:
        """Return the file listing with names that encode the file ID and sort in ID order. Compression is unchanged."""
        return self.table("log_files").withColumn(
            "file_path", archive.encode_file_name("file_path")
        )

    def restore_feeds(
        self, table: str, *feeds: str, in_order: bool = False
    ) -> list[str]:
        """Restore the files of the given feeds and return one landing directory per feed."""
        listing = self.listing_by_id()
        return [
            self.restore_listed(
                listing.filter(F.col("feed") == feed), table, in_order=in_order
            )
            for feed in feeds
        ]


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``file`` column of restored file names with the decoded archive ``file_id``."""
    return df.withColumn("file", archive.decode_file_id()).withColumnRenamed(
        "file", "file_id"
    )
