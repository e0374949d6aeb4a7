"""Extend a detected duplicate passage in both directions to its first and last word.

A *boundary* consists of a text offset (``place``), a read direction (``forward``), and the ``component`` of the
duplicate passage that stops there. Its *margin* is the words beyond the same boundary in the original passage.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import corpus, words
from logloom.llm.batches import map_batches
from logloom.operators.skew import lookup_join

# No script is encoded beyond the first four planes of Unicode.
_SCRIPT_CODE_POINT_LIMIT = 0x40000


@cache
def _get_word_pattern() -> re.Pattern:
    """Return a regex that matches the same words as ``words.between_spaces_or_single``."""
    runs = [
        list(run)
        for is_unspaced, run in groupby(
            map(chr, range(_SCRIPT_CODE_POINT_LIMIT)), words.is_unspaced
        )
        if is_unspaced
    ]
    unspaced_ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    return re.compile(rf"[^ \t-\r{unspaced_ranges}]+|[{unspaced_ranges}]")


class WordReader:
    """Reads a text word by word, forward or backward, from any offset."""

    def __init__(self, text: str) -> None:
        self._text, self._mirrored = text, text[::-1]

    def margin(self, place: int, forward: bool, max_words: int) -> str:
        """Return the next ``max_words`` words, in the format that :meth:`agreement` expects."""
        return " ".join(
            map(
                _normalize_word,
                islice(
                    _get_word_pattern().finditer(*self._facing(place, forward)),
                    max_words,
                ),
            )
        )

    def agreement(
        self, place: int, forward: bool, margin: str, min_run: int
    ) -> tuple[int, int]:
        """Return the span adjacent to ``place`` whose words match ``margin``.

        Unrelated lines often share a prefix, so each additional line must match in full or for ``min_run`` words.
        """
        text, start = self._facing(place, forward)
        match_end = start
        cursor = start
        run_length = min_run
        for word, expected in zip(
            _get_word_pattern().finditer(text, start), margin.split(" ")
        ):
            if _normalize_word(word) != expected:
                break
            run_length = 1 if "\n" in text[cursor : word.start()] else run_length + 1
            cursor = word.end()
            if run_length >= min_run or text[cursor : cursor + 1] in ("", "\r", "\n"):
                match_end = cursor
        return (place, match_end) if forward else (len(text) - match_end, place)

    def _facing(self, place: int, forward: bool) -> tuple[str, int]:
        return (
            (self._text, place)
            if forward
            else (self._mirrored, len(self._text) - place)
        )


def _normalize_word(word: re.Match) -> str:
    return word[0].encode().lower().decode()


def look_up_margins(
    boundaries_df: DataFrame,
    originals_df: DataFrame,
    texts_df: DataFrame,
    max_words: int,
) -> DataFrame:
    """Return the ``margins`` of each ``doc_id``'s boundaries, up to ``max_words`` words each.

    ``originals_df`` holds the ``doc_id``, ``start`` and ``end`` of each ``component``. Each margin is read only once,
    no matter how many documents contain the passage.
    """

    def read_margins(batch: pa.RecordBatch) -> list:
        requests = zip(
            map(WordReader, batch["text"].to_pylist()), batch["ends"].to_pylist()
        )
        margins = [
            reader.margin(boundary["place"], boundary["forward"], max_words)
            for reader, boundaries in requests
            for boundary in boundaries
        ]
        return [*batch["ends"].flatten().flatten()[:2], margins]

    join_keys = ["component", "forward"]
    place = F.min(
        F.when(F.col("forward"), F.col("end")).otherwise(F.col("start"))
    ).alias("place")
    requests_df = (
        originals_df.join(boundaries_df.select(join_keys).distinct(), "component")
        .groupBy("doc_id", *join_keys)
        .agg(place)
    )
    requests_by_doc_df = requests_df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*join_keys, "place")).alias("ends")
    )
    source_texts_df = texts_df.join(
        corpus.prepare_join_side(requests_by_doc_df, store=True), "doc_id"
    )
    margins_df = map_batches(
        source_texts_df,
        read_margins,
        "component bigint, forward boolean, margin string",
    ).filter("margin != ''")
    joined_df = lookup_join(
        boundaries_df,
        margins_df.groupBy(join_keys).agg(F.min("margin").alias("margin")),
        join_keys,
        "inner",
    )
    return joined_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "forward", "margin")).alias("margins")
    )
