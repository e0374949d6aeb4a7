"""Wrappers for byte-level BPE tokenizers and SentencePiece models that map every token to a known byte sequence."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm import arrays
from logloom.llm.vocabulary import resolve_tokenizer_path

# Bytes that byte-level vocabularies map to the same code point. The rest map to consecutive code points from 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SENTENCEPIECE_SPACE = "\u2581"

# Lookup table: whether a byte is the last UTF-8 byte of any whitespace character.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    range(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)
_WORDS_PER_CALL = 64
_TEXT_BATCH_SIZE = 32
_REMEMBERED_BYTES = 24 << 20


class TokenBatch(NamedTuple):
    """Tokens for a batch of texts: flat token ``ids``, per-text ``offsets`` and per-token byte ``ends``.

    ``ends`` are cumulative byte offsets into the concatenation of all texts.
    """

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class TokenByteLengths(NamedTuple):
    """The byte length of each token in a vocabulary, which is all that is needed to align stored ids."""

    sizes: np.ndarray

    def id_type(self) -> np.dtype:
        """Return the dtype of packed ids: little-endian uint16 if the vocabulary fits, otherwise uint32."""
        return np.dtype("<u2" if len(self.sizes) <= 1 << 16 else "<u4")

    def unpack(self, packed: Sequence[bytes]) -> TokenBatch:
        """Unpack each text's packed ids into a single :class:`TokenBatch`."""
        ids = np.frombuffer(b"".join(packed), self.id_type())
        offsets = (
            arrays.lengths_to_offsets([len(text_ids) for text_ids in packed])
            // ids.itemsize
        )
        return TokenBatch(ids, offsets, np.cumsum(self.sizes.take(ids)))


class Encoder(ABC):
    """A tokenizer defined by its file contents. Only the contents are pickled; it is rebuilt after deserialization."""

    def __init__(self, definition: bytes) -> None:
        self._definition = definition

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @abstractmethod
    def keeps_words_apart(self) -> bool:
        """Return whether splitting a text wherever a space follows non-whitespace leaves its tokens unchanged."""

    @abstractmethod
    def _ids(self, texts: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts without adding special tokens. Special token strings are treated as text."""

    @abstractmethod
    def _spell(self) -> list[bytes]:
        """Return the byte sequence of each token id."""

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self._spell(), pa.large_binary())

    @cached_property
    def token_sizes(self) -> TokenByteLengths:
        """The byte length of every token in the vocabulary."""
        return TokenByteLengths(pc.binary_length(self._spellings).to_numpy())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode space-prefixed texts, returning an empty id list for any text that does not round-trip."""
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        list_type = pa.list_(pa.from_numpy_dtype(self.token_sizes.id_type()))
        id_lists = pa.chunked_array(
            [pa.array(self._ids(batch), list_type) for batch in batches], list_type
        ).combine_chunks()
        token_bytes = arrays.to_list_array(
            self._spellings.take(id_lists.flatten()),
            arrays.from_list_array(id_lists)[1],
        )
        is_lossless = pc.equal(
            pc.binary_join(token_bytes, pa.scalar(b"", pa.large_binary())), texts
        )
        return pc.if_else(is_lossless, id_lists, pa.scalar([], list_type))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Like :meth:`encode`, but concatenate words to amortize per-call overhead, then split the ids by word."""
        byte_offsets, data = _to_string_buffers(words)
        whitespace_ends = byte_offsets[1:][
            _IS_WHITESPACE_LAST_BYTE[data[byte_offsets[1:] - 1]]
        ]
        chunks = _from_string_buffers(
            np.unique(
                np.concatenate(
                    [
                        byte_offsets[::_WORDS_PER_CALL],
                        whitespace_ends,
                        byte_offsets[-1:],
                    ]
                )
            ),
            data,
        )
        ids, id_offsets = arrays.from_list_array(self.encode(chunks))
        if not np.diff(id_offsets).all():
            return self.encode(words)
        return arrays.to_list_array(
            ids,
            np.searchsorted(
                np.cumsum(self.token_sizes.sizes.take(ids)), byte_offsets, "right"
            ),
        )


class ByteLevelEncoder(Encoder):
    """Encoder for a byte-level BPE file from the ``tokenizers`` library."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def keeps_words_apart(self) -> bool:
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_custom_tokens = any(
            not token["special"] for token in config["added_tokens"]
        )
        return is_standard and not config["normalizer"] and not has_custom_tokens

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _spell(self) -> list[bytes]:
        non_printable = enumerate(
            sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 256
        )
        char_to_byte = {
            chr(code_point): bytes([byte])
            for code_point, byte in chain(
                zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES), non_printable
            )
        }
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        return [
            b"".join(char_to_byte.get(char) or char.encode() for char in token or "")
            for token in tokens
        ]


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model that adds its own leading space (dummy prefix) to each text."""

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def keeps_words_apart(self) -> bool:
        return not any(
            b" " in token_bytes.lstrip(b" ") for token_bytes in self._spell()
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)

    def _spell(self) -> list[bytes]:
        pieces = enumerate(self._model.id_to_piece(list(range(len(self._model)))))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(token_id)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for token_id, piece in pieces
        ]


class TokenizerPair:
    """Encodes the same texts with two tokenizers, ``a`` and ``b``.

    If neither merges tokens across word boundaries, each distinct word is encoded once and kept in a size-bounded,
    per-process LRU cache. Otherwise texts are encoded whole. Both paths produce the same ids.
    """

    def __init__(self, a: Encoder, b: Encoder) -> None:
        self.a, self.b = a, b
        self.by_word = a.keeps_words_apart() and b.keeps_words_apart()
        self._remembered = self._encoded(pa.array([], pa.large_string()))

    @classmethod
    def read(cls, a_path: str, b_path: str) -> TokenizerPair:
        """Load each tokenizer from a ``.json`` or SentencePiece file. Bare file names resolve to ``$TOKENIZER_DIR``."""

        def load_encoder(path: str) -> Encoder:
            return (
                ByteLevelEncoder if path.endswith(".json") else SentencePieceEncoder
            )(resolve_tokenizer_path(path).read_bytes())

        return cls(load_encoder(a_path), load_encoder(b_path))

    def encode(self, texts: Sequence[str]) -> list[list[bytes]]:
        """Prefix each text with a space and return its packed ids from ``a`` and from ``b``.

        A text that is empty, or that fails to round-trip through either tokenizer, gets no ids on either side.
        """
        prefixed = pa.array([text and " " + text for text in texts], pa.large_string())
        words, offsets = _split_texts(prefixed, self.by_word)
        encoded_words = self._look_up(words.dictionary)
        sides = [
            arrays.from_list_array(encoded_words[side].take(words.indices))
            for side in "ab"
        ]
        is_failed = (np.diff(sides[0][1]) == 0) | (np.diff(sides[1][1]) == 0)
        failure_counts = arrays.sum_per_list(is_failed, offsets)
        return [
            [
                b"" if failures else text_ids.tobytes()
                for text_ids, failures in zip(
                    np.split(ids, id_offsets[offsets[1:-1]]), failure_counts
                )
            ]
            for ids, id_offsets in sides
        ]

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        encode = Encoder.encode_words if self.by_word else Encoder.encode
        return pa.record_batch(
            {"word": words, "a": encode(self.a, words), "b": encode(self.b, words)}
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return both tokenizers' ids for the distinct ``words`` and move them to the front of the LRU cache."""
        positions = pc.index_in(self._remembered["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        requested = pa.concat_batches(
            [
                self._remembered.filter(positions.is_valid()),
                self._encoded(words.take(misses)),
            ]
        )
        self._remembered = self._remembered.filter(positions.is_null())
        entries = pa.concat_batches([requested, self._remembered])
        self._remembered = entries[
            : len(entries) * _REMEMBERED_BYTES // max(entries.nbytes, _REMEMBERED_BYTES)
        ]
        return requested.take(np.argsort(np.append(hits, misses)))


def _split_texts(
    texts: pa.Array, into_words: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Dictionary-encode the non-empty texts, whole or as space-prefixed words, and return offsets for all texts."""
    byte_offsets, data = _to_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if into_words:
        is_space = data == ord(" ")
        is_boundary[1:-2] = (
            is_space[1:-1] & ~is_space[2:] & ~_IS_WHITESPACE_LAST_BYTE[data[:-2]]
        )
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _from_string_buffers(boundaries, data).dictionary_encode(), np.searchsorted(
        boundaries, byte_offsets
    )


def _to_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and data buffer of an unsliced string array."""
    byte_offsets = arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return byte_offsets, np.frombuffer(
        texts.buffers()[2] or b"", np.uint8, byte_offsets[-1]
    )


def _from_string_buffers(byte_offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
