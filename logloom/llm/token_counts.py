"""Exact token counts from a tokenizer compiled into a finite-state transducer."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import chunk_scan, corpus
from logloom.llm.batches import map_batches
from logloom.llm.transducer import Transducer
from logloom.llm.vocabulary import read_definition


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_length: int = chunk_scan.CHUNK_LENGTH,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and token count ``n_tokens``, without a shuffle.

    Counts match the ``tokenizers`` library without BOS or EOS tokens; a special token's string inside a text counts
    as one token. The tokenizer must be BPE with end-of-word markers (see ``vocabulary.is_compilable``).

    Null or empty texts have zero bytes and tokens. Null ids and duplicate rows are counted like any other row, and
    an empty corpus produces no rows. Very long texts are counted in full, 1-2 MB at a time.
    """
    if chunk_length < 1:
        raise ValueError("a chunk must hold at least one symbol")
    broadcast_transducer = documents.sparkSession.sparkContext.broadcast(
        Transducer(read_definition(tokenizer_path))
    )

    def count_batch(batch: pa.RecordBatch) -> list:
        n_tokens = chunk_scan.count(
            broadcast_transducer.value, batch["text"].to_pylist(), chunk_length
        )
        return [batch["doc_id"], batch["n_bytes"], n_tokens]

    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    texts = documents.select(corpus.doc_id(), n_bytes, corpus.clean_text())
    return map_batches(
        texts, count_batch, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
