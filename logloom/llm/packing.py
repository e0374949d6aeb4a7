"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks according to the binary decomposition of its length, longest first. Every chunk is
a separate training sequence, and sequences are bucketed by length. A batch drawn from one bucket therefore needs no
padding, and attention never crosses document boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm import arrays, chunk_scan, corpus, vocabulary
from logloom.llm.batches import map_batches
from logloom.llm.transducer import Transducer
from logloom.storage import ScratchDirectory

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_ID_TYPE = np.dtype("<u4")

Encoder = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 2048,
    path: str | None = None,
) -> DataFrame:
    """Tokenize a corpus, append ``eos_id`` to each document, and write the sequences partitioned by length.

    Returns the output of :func:`read_sequences`. If ``path`` is omitted, the buckets go to a scratch directory.
    Requires no shuffle: each task writes its own part of every bucket, and the write makes the sequence ids stable.

    A null or empty text produces one sequence containing only ``eos_id``. Null ids and duplicate rows are packed like
    any other row, and an empty corpus produces no sequences. A long text is split into as many ``max_length``
    sequences as fit before the remainder is decomposed, so no tokens are dropped.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("the longest sequence must be a power of two")
    spark = documents.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(
        _load_encoder(vocabulary.read_definition(tokenizer_path))
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> list:
        token_ids, offsets = broadcast_encoder.value(batch["text"].to_pylist())
        doc_lengths = np.diff(offsets) + 1
        row_indices, chunk_lengths = _split_into_powers_of_two(doc_lengths, max_length)
        chunk_offsets = arrays.lengths_to_offsets(chunk_lengths)
        buffers = [
            chunk_offsets * _ID_TYPE.itemsize,
            np.insert(token_ids.astype(_ID_TYPE), offsets[1:], eos_id),
        ]
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(), len(row_indices), [None, *map(pa.py_buffer, buffers)]
        )
        starts = (
            chunk_offsets[:-1] - arrays.lengths_to_offsets(doc_lengths)[row_indices]
        )
        return [
            batch["doc_id"].take(row_indices),
            starts,
            chunk_lengths,
            doc_lengths[row_indices],
            packed_ids.cast(pa.binary()),
        ]

    chunks_df = map_batches(
        documents.select(corpus.doc_id(), corpus.clean_text()),
        tokenize_and_split,
        _PIECE_SCHEMA,
    )
    path = path or ScratchDirectory(spark).path("buckets")
    sequences_df = chunks_df.withColumn("sequence_id", F.monotonically_increasing_id())
    sequences_df.write.partitionBy("length").parquet(path, compression="zstd")
    return read_sequences(spark, path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sequences. Filtering on ``length`` prunes the scan to that partition.

    Each row has a unique ``sequence_id``, its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    sequences_df = spark.read.schema(f"sequence_id bigint, {_PIECE_SCHEMA}").parquet(
        path
    )
    return sequences_df.select(
        "sequence_id", "doc_id", "start", "length", "doc_tokens", "ids"
    )


def _split_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and length of each chunk, in token order."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    return np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1)), np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), counts.ravel()
    )


def _load_encoder(definition: str) -> Encoder:
    """Load an encoder, preferring the compiled tokenizer because it produces the same ids many times faster."""
    if vocabulary.is_compilable(definition):
        return partial(chunk_scan.encode, Transducer(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(_encode_with_library, tokenizer)


def _encode_with_library(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(
        chain.from_iterable(ids_per_text), np.int64
    ), arrays.lengths_to_offsets([len(ids) for ids in ids_per_text])
