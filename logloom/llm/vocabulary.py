"""Vocabulary and merge rules of a BPE tokenizer with an end-of-word suffix, prepared for a finite-state transducer.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). The merge list therefore reduces to the set of tokens that may follow each token.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from pathlib import Path

import numpy as np
from tokenizers import models

# End-of-word marker for tokens. It sorts before every character of the byte-level alphabet.
WORD_END = "\0"

# The preprocessing steps that the transducer's scanner implements, as they appear in a tokenizer file.
SUPPORTED_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
SUPPORTED_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}

_NO_MERGE_RANK = 1 << 30
_SINGLE_BYTE_TOKENS = 2 * 256


def resolve_tokenizer_path(path: str) -> Path:
    """Return the path of a tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    return Path(
        "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", ""), path
    )


def read_definition(path: str) -> str:
    """Read a ``tokenizers`` file as a JSON string."""
    return resolve_tokenizer_path(path).read_text(encoding="utf-8")


def is_compilable(definition: str) -> bool:
    """Check that a tokenizer is lowercasing byte-level BPE with an end-of-word suffix and one merge per merged token."""
    spec = json.loads(definition)
    model = spec["model"]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        spec["normalizer"] == SUPPORTED_NORMALIZER
        and spec["pre_tokenizer"] == SUPPORTED_PRE_TOKENIZER
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and len(model["vocab"]) == len(model["merges"]) + _SINGLE_BYTE_TOKENS
    )


class Vocabulary:
    """BPE tokens sorted lexicographically, so that tokens with a common prefix form a contiguous range."""

    def __init__(self, definition: str) -> None:
        if not is_compilable(definition):
            raise ValueError(
                "only lower-casing byte-level BPE tokenizers with word ends can be compiled"
            )
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in spec["model"]["merges"]
        ]
        token_by_spelling = {
            token.removesuffix(suffix) + WORD_END * token.endswith(suffix): token
            for token in vocab
        }
        self.spellings = sorted(token_by_spelling)
        self.ids = np.array(
            [vocab[token_by_spelling[spelling]] for spelling in self.spellings]
        )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        index_by_token = {
            token_by_spelling[spelling]: index
            for index, spelling in enumerate(self.spellings)
        }
        self._left, self._right, self._rank = np.full((3, len(vocab)), -1)
        merged_tokens = [index_by_token[left + right] for left, right in merges]
        self._left[merged_tokens] = [index_by_token[left] for left, _ in merges]
        self._right[merged_tokens] = [index_by_token[right] for _, right in merges]
        self._rank[merged_tokens] = np.arange(len(merged_tokens))
        if any(
            (self._rank[children[merged_tokens]] > self._rank[merged_tokens]).any()
            for children in (self._left, self._right)
        ):
            raise ValueError("a merge uses a token that only a later merge makes")

        mid_word_bpe = models.BPE(vocab, merges)
        word_end_bpe = models.BPE(vocab, merges, end_of_word_suffix=suffix)
        encodings = (
            (
                word_end_bpe.tokenize(s[:-1])
                if s.endswith(WORD_END)
                else mid_word_bpe.tokenize(s)
            )
            for s in self.spellings
        )
        self._reachable = np.array([len(tokens) == 1 for tokens in encodings])
        self._edge_token, self._edge_part, self._edge_until = self._left_edges()

    def _left_edges(self) -> list[np.ndarray]:
        """Return parallel arrays describing the left edge of every token's merge tree.

        Each entry has the token, a subtoken on its left edge, and the rank of the merge that consumes that subtoken.
        """
        tokens = subtokens = np.arange(len(self.ids))
        levels = [(tokens, subtokens, np.full(len(tokens), _NO_MERGE_RANK - 1))]
        while (is_merged := self._left[subtokens] >= 0).any():
            tokens = tokens[is_merged]
            parent_ranks = self._rank[subtokens[is_merged]]
            subtokens = self._left[subtokens[is_merged]]
            levels.append((tokens, subtokens, parent_ranks))
        return [np.concatenate(column) for column in zip(*levels)]

    def followers(self, token: int | None) -> int:
        """Return a bitmask of the tokens that may follow ``token``, or start a word if ``token`` is None.

        A token is excluded if a merge would join the two subtokens at the boundary before either is consumed by a
        merge within its own token.
        """
        boundary_ranks = np.full(len(self.ids), _NO_MERGE_RANK)
        parent_rank = _NO_MERGE_RANK
        while token is not None and token >= 0:
            merges = np.flatnonzero(self._left == token)
            merges = merges[self._rank[merges] < parent_rank]
            boundary_ranks[self._right[merges]] = self._rank[merges]
            token, parent_rank = self._right[token], self._rank[token]
        allowed = self._reachable.copy()
        allowed[
            self._edge_token[boundary_ranks.take(self._edge_part) <= self._edge_until]
        ] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def starting_with(self, prefix: str) -> tuple[int, int]:
        """Return the half-open index range of the tokens that start with ``prefix``."""
        start = bisect_left(self.spellings, prefix)
        return start, bisect_left(self.spellings, prefix + "\U0010ffff", start)
