"""A Bloom filter backed by a DataFrame of 64-bit words, so it can be built, stored and queried at any size."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.operators.skew import lookup_join
from logloom.sinks import write_table

MAX_TASK_BYTES = 32 << 20

_METADATA_FILE = "_filter.json"
_WORD_BITS = 64
_PAGE_SHIFT = 6


def optimal_filter_size(
    expected_members: int, false_positive_rate: float
) -> tuple[int, int]:
    """Return the bit count and hash count that achieve ``false_positive_rate`` for ``expected_members`` keys."""
    if expected_members < 0 or not 0 < false_positive_rate < 1:
        raise ValueError(
            "the expected members must not be negative, and the rate must lie between 0 and 1"
        )
    if expected_members == 0:
        return 0, 0
    bit_count = max(
        1,
        math.floor(
            -expected_members * math.log(false_positive_rate) / math.log(2) ** 2
        ),
    )
    return bit_count, max(1, round(bit_count / expected_members * math.log(2)))


def _bit_positions(key: str, bit_count: int, hash_count: int) -> list[Column]:
    """Return one bit position per hash function. Keys are hashed as strings so numbers match across column types."""
    digest = F.xxhash64(F.col(key).cast("string"))
    return [
        F.pmod(F.xxhash64(F.lit(seed), digest), F.lit(bit_count))
        for seed in range(hash_count)
    ]


def _word_index(position: Column) -> Column:
    return F.shiftright(position, _WORD_BITS.bit_length() - 1)


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (position % _WORD_BITS).cast("int")
    )


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that allows false positives but no false negatives. Null keys never match."""

    words: DataFrame
    bit_count: int
    hash_count: int
    max_task_bytes: int = MAX_TASK_BYTES

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        expected_members: int | None = None,
        false_positive_rate: float = 0.01,
    ) -> BloomFilter:
        """Build a filter on ``key``, sized for its exact distinct count unless ``expected_members`` is given."""
        members = df.select(key).dropna()
        if expected_members is None:
            expected_members = members.distinct().count()
        elif expected_members < 1:
            raise ValueError("at least one member must be expected")
        bit_count, hash_count = optimal_filter_size(
            expected_members, false_positive_rate
        )
        masks = df.sparkSession.range(math.ceil(bit_count / _WORD_BITS)).select(
            F.col("id").alias("word_no"), F.lit(0).cast("bigint").alias("bits")
        )
        if bit_count:
            position = F.col("position")
            positions = members.select(
                F.explode(F.array(*_bit_positions(key, bit_count, hash_count))).alias(
                    "position"
                )
            )
            masks = masks.union(
                positions.select(_word_index(position), _bit_mask(position))
            )
        return cls(
            masks.groupBy("word_no").agg(F.bit_or("bits").alias("bits")),
            bit_count,
            hash_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        """Load the filter saved at ``path``."""
        parameters = storage.read_settings(spark, f"{path}/{_METADATA_FILE}")
        return cls(
            spark.read.schema("word_no bigint, bits bigint").parquet(path), **parameters
        )

    def save(self, path: str) -> BloomFilter:
        """Write the filter and its parameters to a new directory, and return a filter backed by the saved data."""
        saved_words = write_table(self.words, path)
        parameters = {"bit_count": self.bit_count, "hash_count": self.hash_count}
        storage.write_settings(
            saved_words.sparkSession, f"{path}/{_METADATA_FILE}", parameters
        )
        return replace(self, words=saved_words)

    @property
    def fits_in_task(self) -> bool:
        """Whether the whole filter can be broadcast. Larger filters stay distributed and are probed with a join."""
        return self.bit_count <= 8 * self.max_task_bytes

    def with_answers(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain each row's key."""
        if not self.bit_count:
            return df.withColumn(output_col, F.lit(False))
        if self.fits_in_task:
            return self._with_broadcast_answers(df, key, output_col)
        positions = _bit_positions(key, self.bit_count, self.hash_count)
        probes = (
            df.select(key)
            .dropna()
            .distinct()
            .withColumn("_position", F.explode(F.array(*positions)))
        )
        words = self.words.toDF("_word_no", "_bits")
        membership = (
            probes.join(words, _word_index(F.col("_position")) == F.col("_word_no"))
            .groupBy(key)
            .agg(
                F.bool_and(
                    F.col("_bits").bitwiseAND(_bit_mask(F.col("_position"))) != 0
                ).alias(output_col)
            )
        )
        return (
            lookup_join(df, membership, key)
            .fillna({output_col: False})
            .select(*df.columns, output_col)
        )

    def accepted(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return (
            self.with_answers(df, key, "_accepted")
            .filter("_accepted")
            .drop("_accepted")
        )

    def prefiltered(self, df: DataFrame, key: str) -> DataFrame:
        """Like :meth:`accepted`, but never shuffles ``df``. An oversized filter yields extra false positives."""
        probe_fn = self._with_broadcast_answers if self.bit_count else self.with_answers
        return probe_fn(df, key, "_accepted").filter("_accepted").drop("_accepted")

    def _with_broadcast_answers(
        self, df: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        """Probe a broadcast copy of the filter, folded to at most ``max_task_bytes`` by ORing words modulo that size.

        The copy is packed into pages in parallel and broadcast only once, regardless of the number of hash functions.
        """
        word_count = max(
            min(
                math.ceil(self.bit_count / _WORD_BITS),
                self.max_task_bytes * 8 // _WORD_BITS,
            ),
            1,
        )
        folded = self.words.withColumn("word_no", F.col("word_no") % word_count)
        by_page = folded.withColumn(
            "page_no", F.shiftright("word_no", _PAGE_SHIFT)
        ).repartition("page_no")
        words = by_page.groupBy("page_no", "word_no").agg(
            F.bit_or("bits").alias("bits")
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("word_no", "bits")))["bits"]
        pages = F.broadcast(words.groupBy("page_no").agg(sorted_words.alias("page")))
        result, might_contain = df, F.col(key).isNotNull()
        for i, position in enumerate(
            _bit_positions(key, self.bit_count, self.hash_count)
        ):
            word_index = _word_index(position) % word_count
            page_no_col = f"_page_no_{i}"
            page_col = f"_page_{i}"
            result = result.join(
                pages.toDF(page_no_col, page_col),
                F.shiftright(word_index, _PAGE_SHIFT) == F.col(page_no_col),
            )
            might_contain &= (
                F.col(page_col)[
                    (word_index % (1 << _PAGE_SHIFT)).cast("int")
                ].bitwiseAND(_bit_mask(position))
                != 0
            )
            result = result.select(*df.columns, might_contain.alias(output_col))
            might_contain = F.col(output_col)
        return result
