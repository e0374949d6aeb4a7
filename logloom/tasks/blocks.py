"""Arrow batch functions that rely on a partition's rows being in scan order."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

SPLIT_BLOCKS_SCHEMA = "file string, block bigint, position bigint, text string, head string, tail string, size bigint"


def _slice_batches_by_key(
    batches: Batches, key_columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        change_masks = [
            np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
            for name in key_columns
        ]
        group_starts = np.flatnonzero(np.any(change_masks, axis=0)) + 1
        for start, end in pairwise([0, *group_starts.tolist(), len(batch)]):
            yield tuple(batch[name][start].as_py() for name in key_columns), batch[
                start:end
            ]


def group_consecutive_rows(
    batches: Batches, *key_columns: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``key_columns``, holding at most one batch in memory."""
    for key, slices in groupby(
        _slice_batches_by_key(batches, key_columns), itemgetter(0)
    ):
        yield key, map(itemgetter(1), slices)


def concat_bytes(values: pa.Array) -> bytes:
    """Concatenate all values into a single byte string."""
    list_array = pa.LargeListArray.from_arrays(
        [0, len(values)], values.cast(pa.large_binary())
    )
    return pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[0].as_py()


def running_totals(batches: Batches, amount: str) -> Batches:
    """Replace the ``amount`` column with its sum over the preceding rows of the same block (an exclusive prefix sum)."""
    for _, block_batches in group_consecutive_rows(batches, "file", "block"):
        previous_total = 0
        for batch in block_batches:
            amounts = batch[amount].to_numpy()
            totals = previous_total + np.cumsum(amounts)
            previous_total = totals[-1]
            yield batch.set_column(
                batch.schema.get_field_index(amount),
                batch.field(amount),
                pa.array(totals - amounts),
            )


def self_overlap_offsets(delimiter: bytes) -> list[int]:
    """Return the offsets at which the delimiter can overlap itself, as ``##`` does in ``###``."""
    return [
        offset
        for offset in range(1, len(delimiter))
        if delimiter.startswith(delimiter[offset:])
    ]


class _BlockSplitter:
    """Incrementally splits the text of one block on a delimiter.

    The first split is at a match that no earlier match overlaps, since only such a match is guaranteed to be a real
    delimiter regardless of the previous block's content. The text before it is stored in ``head``; the text after the
    last split is buffered in ``rest``.
    """

    def __init__(self, delimiter: bytes, min_size: int) -> None:
        lookbehinds = [
            b"(?<!%s)" % re.escape(delimiter[:offset])
            for offset in self_overlap_offsets(delimiter)
        ]
        self._sure_cut = re.compile(b"".join(lookbehinds) + re.escape(delimiter))
        self._delimiter = delimiter
        self._min_size = min_size
        self.head: bytes | None = None
        self.rest = bytearray()

    def feed(self, chunk: bytes) -> list[bytes]:
        """Append a chunk to the buffer and return the records it completes."""
        max_overlap = len(self._delimiter) - 1
        search_start = max(len(self.rest) - max_overlap, 0)
        self.rest += chunk
        if self.head is None:
            match = self._sure_cut.search(self.rest, max(search_start, max_overlap))
            if match is None:
                return []
            self.head, self.rest = (
                bytes(self.rest[: match.start()]),
                self.rest[match.end() :],
            )
        elif self.rest.find(self._delimiter, search_start) < 0:
            return []
        *records, remainder = bytes(self.rest).split(self._delimiter)
        self.rest = bytearray(remainder)
        return [record for record in records if len(record) >= self._min_size]


def to_string_array(values: Sequence[bytes | None]) -> pa.Array:
    """Convert bytes to an Arrow string array without validation, since logs may contain invalid UTF-8."""
    return pa.array(values, pa.binary()).view(pa.string())


def cut_blocks(batches: Batches, delimiter: bytes, min_size: int) -> Batches:
    """Yield each block's complete records of at least ``min_size`` bytes, numbered from 1, then one boundary row.

    The boundary row holds the block's ``size``, its ``head`` (the text before the first split) and its ``tail`` (the
    text after the last). If a block has no split point, all of its text goes in ``head``.
    """
    for (file, block), block_batches in group_consecutive_rows(
        batches, "file", "block"
    ):
        splitter = _BlockSplitter(delimiter, min_size)
        position = 1
        size = 0
        for batch in block_batches:
            chunk = concat_bytes(batch["text"])
            records = splitter.feed(chunk)
            yield _build_split_batch(file, block, position, records)
            position = position + len(records)
            size = size + len(chunk)
        head, tail = (
            (bytes(splitter.rest), None)
            if splitter.head is None
            else (splitter.head, bytes(splitter.rest))
        )
        yield _build_split_batch(file, block, position, [None], head, tail, size)


def _build_split_batch(
    file: str,
    block: int,
    first_position: int,
    records: Sequence[bytes | None],
    head: bytes | None = None,
    tail: bytes | None = None,
    size: int = 0,
) -> pa.RecordBatch:
    num_rows = len(records)
    return pa.record_batch(
        {
            "file": pa.repeat(file, num_rows),
            "block": pa.repeat(block, num_rows),
            "position": first_position + np.arange(num_rows, dtype=np.int64),
            "text": to_string_array(records),
            "head": to_string_array([head] * num_rows),
            "tail": to_string_array([tail] * num_rows),
            "size": pa.repeat(size, num_rows),
        }
    )


def distinct_within_batches(batches: Batches) -> Batches:
    """Drop duplicate rows within each batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
