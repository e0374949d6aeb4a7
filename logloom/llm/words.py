"""Vectorized conversion of text batches to arrays of code points, word hashes and shingle hashes.

Words and shingles are compared by 64-bit hashes, so a collision occurs about once in 2**64 comparisons.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from logloom.llm import arrays

_WORD_FACTORS, _SHINGLE_FACTORS = 1, 2

# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    *(
        "CJK ",
        "IDEOGRAPHIC ",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO ",
        "YI ",
    ),
    *(
        "THAI ",
        "LAO ",
        "KHMER ",
        "MYANMAR ",
        "TAI ",
        "NEW TAI LUE ",
        "JAVANESE ",
        "BALINESE ",
    ),
)

# Maps a character to its normalized integer code, or to 0 if it is a word separator.
# A negative code marks a character that is a word by itself.
CharNormalizer = Callable[[str], int]


def between_spaces(character: str) -> int:
    """Normalize a character so that words are split on ASCII whitespace. Only A to Z are lowercased."""
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def alphanumeric(character: str) -> int:
    """Lowercase letters, marks and digits of any script. Treat anything else, such as punctuation, as a separator."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def is_unspaced(character: str) -> bool:
    """Return whether a character belongs to a script written without spaces between words."""
    return unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)


def between_spaces_or_single(character: str) -> int:
    """Like :func:`between_spaces`, but treat each character of a script without spaces as a separate word."""
    return between_spaces(character) * (-1 if is_unspaced(character) else 1)


def alphanumeric_or_single(character: str) -> int:
    """Like :func:`alphanumeric`, but treat each character of a script without spaces as a separate word."""
    return alphanumeric(character) * (-1 if is_unspaced(character) else 1)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, with one space after each text, and the per-text offsets."""
    encoded = " ".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(encoded, np.int32), arrays.lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def translate(code_points: np.ndarray, normalizer: CharNormalizer) -> np.ndarray:
    """Apply ``normalizer`` to an array of code points, calling it once per distinct value."""
    lookup_table = np.bincount(code_points).astype(np.int32)
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [
        normalizer(chr(code_point)) for code_point in distinct_points.tolist()
    ]
    return lookup_table.take(code_points)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts: their hashes, their start and end positions in each text, and per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: Sequence[str], normalizer: CharNormalizer) -> WordBatch:
    """Split the texts into words and hash each word. Positions are in code points, and ends are exclusive."""
    code_points, text_offsets = to_code_points(texts)
    normalized = translate(code_points, normalizer)
    boundaries = np.flatnonzero(np.diff(normalized > 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    if len(single_char_starts := np.flatnonzero(normalized < 0)):
        starts = np.sort(np.append(starts, single_char_starts))
        ends = np.sort(np.append(ends, single_char_starts + 1))
    offsets = np.searchsorted(starts, text_offsets)
    if not len(starts):
        return WordBatch(starts, starts, ends, offsets)
    positions_in_word = arrays.concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(normalized))
    )
    weighted = arrays.hash_multipliers((ends - starts).max(), _WORD_FACTORS).take(
        positions_in_word, mode="clip"
    )
    weighted *= normalized[starts[0] :]
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    hashes = arrays.mix64(np.add.reduceat(weighted, starts - starts[0]))
    return WordBatch(hashes, starts - text_starts, ends - text_starts, offsets)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``shingle_size`` consecutive words in each word list.

    A list shorter than ``shingle_size`` yields one shingle, and an empty list yields none.
    """
    lengths = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    combined = np.zeros(max(len(padded) - shingle_size + 1, 0), np.int64)
    for shift, multiplier in enumerate(
        arrays.hash_multipliers(shingle_size, _SHINGLE_FACTORS)
    ):
        combined += padded[shift : shift + len(combined)] * multiplier
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = offsets[:-1] + np.arange(len(lengths)) * (shingle_size - 1)
    return arrays.mix64(
        combined[arrays.concat_ranges(starts, counts)]
    ), arrays.lengths_to_offsets(counts)


def build_shingle_sets(
    texts: Sequence[str], shingle_size: int, normalizer: CharNormalizer = between_spaces
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = split_words(texts, normalizer)
    shingles, _, offsets = arrays.value_counts_per_list(
        *hash_shingles(words.hashes, words.offsets, shingle_size)
    )
    return shingles, offsets
