"""Align the output of two tokenizers on the same texts, as needed for cross-tokenizer distillation.

Each token ends at a cumulative byte offset. The two sides' end offsets are intersected with a hash lookup from offset
to token index. The shared offsets, in ascending order, split both id sequences into *groups* that decode to the same
bytes. Each group is then expanded into its *links*, the pairs of tokens whose byte ranges overlap.

The corpus is tokenized once and the ids are materialized. Only id pair counts are shuffled, never texts or tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm import arrays, corpus
from logloom.llm.batches import map_and_sum_batches, map_batches
from logloom.llm.tokenizer_pair import TokenizerPair, TokenBatch, TokenByteLengths
from logloom.operators.skew import lookup_join
from logloom.session import configured
from logloom.storage import ScratchDirectory

# Maximum number of id pair counts that a task keeps in memory, at 17 bytes each.
MAX_IN_MEMORY_PAIRS = 1_000_000

# Bytes of text per batch. The word cache is scanned once per batch.
_ENCODE_BATCH_BYTES = 4 << 20

# Tasks buffer several copies of each Arrow batch and row group. Packed ids do not benefit from dictionary encoding.
_SMALL_BUFFER_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_ENCODE_BATCH_BYTES * 9 // 10),
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}

_ID_BITS = 32
_LINK_SCHEMA = "doc_id bigint, group_no int, a_index int, b_index int, a_id int, b_id int, n_bytes int"
_SUMMARY_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
    "groups string, row bigint"
)


@dataclass(frozen=True)
class Alignment:
    """Both tokenizations of a batch of texts, with the index of each group's last token on each side."""

    a: TokenBatch
    b: TokenBatch
    a_last: np.ndarray
    b_last: np.ndarray

    @classmethod
    def of(cls, a: TokenBatch, b: TokenBatch) -> Alignment:
        """Intersect end offsets per text to keep the hash tables small. The end of a text is always a shared offset."""
        a_ends = arrays.to_list_array(a.ends, a.offsets)
        b_ends = arrays.to_list_array(b.ends, b.offsets)
        matches = [
            pc.index_in(a_row.values, value_set=b_row.values)
            for a_row, b_row in zip(a_ends, b_ends)
        ]
        index_in_b = pa.concat_arrays(matches).fill_null(-1).to_numpy()
        a_last = np.flatnonzero(index_in_b >= 0)
        return cls(
            a,
            b,
            a_last,
            index_in_b[a_last]
            + b.offsets[:-1].repeat(np.diff(np.searchsorted(a_last, a.offsets))),
        )

    def group_offsets(self) -> np.ndarray:
        """Return the offsets at which each text's groups start."""
        return np.searchsorted(self.a_last, self.a.offsets)

    def link_offsets(self) -> np.ndarray:
        """Return the offsets at which each text's links start. A group of m and n tokens has m + n - 1 links."""
        return self.a.offsets + self.b.offsets - self.group_offsets()

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each link's token index on each side, in byte order.

        A group's first link pairs the first token of each side. Boundaries inside a group are never shared, so exactly
        one side advances at each of them. A group of any size is therefore expanded in linear space.
        """
        inner_a = np.delete(self.a.ends, self.a_last)
        inner_b = np.delete(self.b.ends, self.b_last)
        is_from_a = np.argsort(np.concatenate([inner_a, inner_b]), kind="stable") < len(
            inner_a
        )
        is_inner = np.ones(len(is_from_a) + len(self.a_last), bool)
        is_inner[self.a_last + self.b_last - np.arange(len(self.a_last))] = False
        a_advances, b_advances = ~is_inner, ~is_inner
        inner_indices = np.flatnonzero(is_inner)
        a_advances[inner_indices], b_advances[inner_indices] = is_from_a, ~is_from_a
        return np.cumsum(a_advances) - a_advances, np.cumsum(b_advances) - b_advances

    def pairs(self) -> np.ndarray:
        """Return each link's two token ids packed into one int64."""
        a_index, b_index = self.links()
        return self.a.ids.take(a_index).astype(np.int64) << _ID_BITS | self.b.ids.take(
            b_index
        )

    def written(self) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sizes = np.column_stack(
            [np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)]
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(self.a_last)), sizes)
        ids = np.empty(len(is_a), np.int32)
        offsets = self.a.offsets + self.b.offsets
        ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = self.a.ids, self.b.ids
        delimiters = np.zeros(len(ids), np.int32)
        last_indices = np.cumsum(sizes) - 1
        (
            delimiters[last_indices[0::2]],
            delimiters[last_indices[1::2]],
            delimiters[offsets[offsets > 0] - 1],
        ) = (1, 2, 3)
        bits = int(ids.max(initial=0)).bit_length()
        _, offsets_buffer, data_buffer = (
            _build_id_strings(bits).take(delimiters << bits | ids).buffers()
        )
        text_offsets = np.frombuffer(offsets_buffer, np.int32)[offsets]
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(text_offsets), data_buffer
        )


@cache
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every ``bits``-bit id with each delimiter: mid-group, end of a, end of b, end of text."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for delimiter in (",", "|", ";", "")
            for token_id in range(1 << bits)
        ]
    )


def _align_batch(
    vocabularies: Sequence[TokenByteLengths], batch: pa.RecordBatch
) -> Alignment:
    return Alignment.of(
        *(
            vocab.unpack(batch[side].to_pylist())
            for vocab, side in zip(vocabularies, "ab")
        )
    )


def _pack_id_pair() -> Column:
    return (F.shiftleft(F.col("a_id").cast("bigint"), _ID_BITS) + F.col("b_id")).alias(
        "pair"
    )


@dataclass(frozen=True)
class AlignedCorpus:
    """A materialized ``tokens`` table with a unique ``row`` id, ``doc_id`` and the packed token ids ``a`` and ``b``."""

    tokens: DataFrame
    vocabularies: Broadcast[Sequence[TokenByteLengths]]

    def links(self) -> DataFrame:
        """Return one row per link with its document, group, zero-based token positions, token ids and byte overlap."""
        vocabularies = self.vocabularies

        def expand_links(batch: pa.RecordBatch) -> list:
            aligned = _align_batch(vocabularies.value, batch)
            a = aligned.a
            b = aligned.b
            row_indices = arrays.parent_indices(aligned.link_offsets())
            a_index, b_index = aligned.links()
            group_no = (
                np.searchsorted(aligned.a_last, a_index)
                - aligned.group_offsets()[row_indices]
            )
            positions = (
                group_no,
                a_index - a.offsets[row_indices],
                b_index - b.offsets[row_indices],
            )
            overlap_bytes = np.diff(
                np.minimum(a.ends[a_index], b.ends[b_index]), prepend=0
            )
            return [
                batch["doc_id"].take(row_indices),
                *positions,
                a.ids[a_index],
                b.ids[b_index],
                overlap_bytes,
            ]

        return map_batches(self.tokens, expand_links, _LINK_SCHEMA)

    def count_links(self) -> DataFrame:
        """Return the ``count`` of each linked ``a_id`` and ``b_id``; ``is_best`` flags the top count per ``b_id``.

        All ties are flagged. The result maps one vocabulary to the other. Links are pre-aggregated within each task,
        and the window partition of a ``b_id`` is bounded by the size of the other vocabulary.
        """
        vocabularies = self.vocabularies

        def count_pairs(batch: pa.RecordBatch) -> list:
            return pc.value_counts(
                _align_batch(vocabularies.value, batch).pairs()
            ).flatten()

        counts = map_and_sum_batches(
            self.tokens.select("a", "b"), count_pairs, "pair bigint, count bigint"
        ).select(
            F.shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
            (F.col("pair") % 2**_ID_BITS).cast("int").alias("b_id"),
            "count",
        )
        is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        return ScratchDirectory(counts.sparkSession).keep(
            counts.withColumn("is_best", is_best)
        )

    def summarize(
        self,
        counts: DataFrame,
        transform_groups: Callable[[Column], Column] | None = None,
        max_held_pairs: int = MAX_IN_MEMORY_PAIRS,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``.

        ``groups`` comes from :meth:`Alignment.written`; ``transform_groups``, if given, is applied in the same task.

        ``counts`` has the schema of :meth:`count_links`. ``n_best`` is the number of a row's links flagged as best and
        ``count_sum`` is the sum of its links' counts; missing pairs count as 0. At most ``max_held_pairs`` of the most
        frequent pairs are broadcast. The limit does not affect the result, since all other pairs are joined.
        """
        histogram = (
            counts.groupBy("count")
            .agg(F.count("*").alias("pairs"))
            .orderBy(F.desc("count"))
        )
        top_bins = histogram.limit(max_held_pairs + 1).toArrow()
        overflow_counts = top_bins["count"].to_numpy()[
            np.cumsum(top_bins["pairs"].to_numpy()) > max_held_pairs
        ]
        counts = counts.select(_pack_id_pair(), "count", "is_best")
        is_rare = F.col("count") <= int(overflow_counts.max(initial=0))
        frequent_pairs = counts.filter(~is_rare).toArrow().sort_by("pair")
        vocabularies = self.vocabularies
        broadcast_pairs = counts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent_pairs.columns]
        )

        def summarize_batch(batch: pa.RecordBatch) -> list:
            aligned, (pairs, pair_counts, is_best) = (
                _align_batch(vocabularies.value, batch),
                broadcast_pairs.value,
            )
            (unique_pairs, inverse), offsets = (
                arrays.factorize(aligned.pairs()),
                aligned.link_offsets(),
            )
            metrics = np.zeros((2, len(unique_pairs)), np.int64)
            is_frequent, positions = arrays.find(pairs, unique_pairs)
            metrics[:, is_frequent] = is_best[positions], pair_counts[positions]
            sizes = map(
                np.diff,
                (
                    aligned.a.offsets,
                    aligned.b.offsets,
                    aligned.group_offsets(),
                    offsets,
                ),
            )
            sums = (
                arrays.sum_per_list(metric.take(inverse), offsets) for metric in metrics
            )
            return [batch["doc_id"], *sizes, *sums, aligned.written(), batch["row"]]

        summaries = map_batches(self.tokens, summarize_batch, _SUMMARY_SCHEMA)
        if transform_groups:
            summaries = summaries.withColumn(
                "groups", transform_groups(F.col("groups"))
            )
        if not len(overflow_counts):
            return summaries.drop("row")
        rare_sums = corpus.prepare_join_side(
            self._rare_sums(counts.filter(is_rare), broadcast_pairs), store=True
        )
        joined = summaries.join(rare_sums, "row", "left")
        totals = {
            name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in ("n_best", "count_sum")
        }
        return joined.withColumns(totals).select(summaries.drop("row").columns)

    def _rare_sums(
        self, rare_counts: DataFrame, broadcast_pairs: Broadcast[list[np.ndarray]]
    ) -> DataFrame:
        """Compute each row's ``n_best`` and ``count_sum`` contributions from the pairs that were not broadcast."""
        vocabularies = self.vocabularies

        def extract_rare_pairs(batch: pa.RecordBatch) -> list:
            aligned = _align_batch(vocabularies.value, batch)
            pairs, link_counts, offsets = arrays.value_counts_per_list(
                aligned.pairs(), aligned.link_offsets()
            )
            is_rare = ~arrays.find(broadcast_pairs.value[0], pairs)[0]
            return [
                batch["row"].take(arrays.parent_indices(offsets)[is_rare]),
                pairs[is_rare],
                link_counts[is_rare],
            ]

        rare_links = map_batches(
            self.tokens, extract_rare_pairs, "row bigint, pair bigint, links bigint"
        )
        best_links = F.when(F.col("is_best"), F.col("links"))
        weighted_count = F.col("links") * F.col("count")
        by_row = lookup_join(rare_links, rare_counts, "pair", "inner").groupBy("row")
        return by_row.agg(
            F.sum(best_links).alias("rare_n_best"),
            F.sum(weighted_count).alias("rare_count_sum"),
        )


def align(documents: DataFrame, a_path: str, b_path: str) -> AlignedCorpus:
    """Encode each text with both tokenizers, with a leading space and no special tokens; see ``TokenizerPair.read``.

    A text has no tokens, groups or links if it is null or empty, or if either tokenization does not round-trip to its
    bytes. Very long texts are aligned in full, using memory linear in their length. Null ids and duplicate rows are
    aligned and counted like any other row, extra columns are ignored, and an empty corpus produces no rows.
    """
    spark = documents.sparkSession
    tokenizer_pair = TokenizerPair.read(a_path, b_path)
    broadcast_tokenizers = spark.sparkContext.broadcast(tokenizer_pair)

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *broadcast_tokenizers.value.encode(batch["text"].to_pylist()),
        ]

    texts = documents.select(corpus.doc_id(), corpus.clean_text())
    tokens = map_batches(
        texts, encode_batch, "doc_id bigint, a binary, b binary", _ENCODE_BATCH_BYTES
    )
    with configured(spark, _SMALL_BUFFER_CONF):
        materialized = ScratchDirectory(spark).keep(
            tokens.withColumn("row", F.monotonically_increasing_id())
        )
    return AlignedCorpus(
        materialized,
        spark.sparkContext.broadcast(
            [tokenizer_pair.a.token_sizes, tokenizer_pair.b.token_sizes]
        ),
    )
