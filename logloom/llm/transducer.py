"""A BPE tokenizer implemented as a single deterministic finite-state transducer.

The transducer reads *symbols*: the bytes of the normalized text, each tagged with its character class (its *kind*). A
state holds the kind of the current word and all remaining candidates for the word's last token. A transition outputs
the number of tokens that have been finalized, and whether a word has ended.

The state space is finite but too large to enumerate, so transitions are compiled on first use and cached in a table,
like the lazy DFA of a regular expression engine. The table is cleared when it exceeds its size limit.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer, normalizers

from logloom.llm import arrays
from logloom.llm.vocabulary import WORD_END, Vocabulary
from logloom.llm.words import to_code_points

MAX_TABLE_BYTES = 96 << 20

# A transition is packed into one integer: the next state, an end-of-word bit, and the number of tokens emitted.
STATE_SHIFT, ENDS_WORD, EMITTED = 8, 0x80, 0x7F
START = 0

# Symbol and word kinds. An apostrophe that starts a contraction is ONE_MORE or TWO_MORE, depending on how many more
# letters the word takes. A COMPLETE word, such as a digit, cannot be extended by another character.
SPACE, LETTER, PUNCTUATION, CONTINUATION, SPECIAL, COMPLETE, ONE_MORE, TWO_MORE = range(
    8
)

# Surrogates never occur in valid text, so they serve as placeholders for contraction apostrophes and special tokens.
_CONTRACTION_MARKERS = {
    "\ud800": (ONE_MORE, re.compile("'(?=[stmd])")),
    "\ud801": (TWO_MORE, re.compile("'(?=re|ve|ll)")),
}
_FIRST_SPECIAL_CODE_POINT = 0xD802


class _PartialToken(NamedTuple):
    """A partially matched token.

    ``prefix`` is the text matched so far, ``allowed`` is a bitmask of its possible completions starting at vocabulary
    index ``first``, and ``before`` is the number of preceding tokens not yet emitted.
    """

    prefix: str
    first: int
    allowed: int
    before: int


class _State(NamedTuple):
    """A transducer state: the word ``kind`` and the candidate partial tokens (``guesses``).

    If a token ends at this position, ``last`` is that token and ``uncounted`` is the number of tokens not yet emitted.
    """

    kind: int
    guesses: tuple[_PartialToken, ...] = ()
    last: int | None = None
    uncounted: int = 0


class Transducer:
    """The transducer for one tokenizer definition, with a lazily compiled transition table."""

    def __init__(self, definition: str, max_table_bytes: int = MAX_TABLE_BYTES) -> None:
        self._vocabulary = Vocabulary(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = sorted(self._vocabulary.special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        self._symbols: list[tuple[int, str]] = [(SPACE, "")]
        self._spelled: dict[int, list[int]] = {}
        self._max_table_bytes = max_table_bytes
        self._forget()

    def _forget(self) -> None:
        self._states = [_State(SPACE)]
        self._numbers = {self._states[START]: START}
        self._followers: dict[int | None, int] = {}
        self._table = np.full((1, 1), -1, np.int32)
        self._endings = np.zeros((0, 4), np.int32)

    def chunks(
        self, texts: Sequence[str], chunk_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as rows of ``chunk_size`` symbols, and return the rows and each text's row offsets.

        The last row of each text is padded with whitespace, so that every text ends in the start state. Calling this
        invalidates state ids from earlier calls.
        """
        if self._table.nbytes > self._max_table_bytes:
            self._forget()
        code_points, offsets = to_code_points([self._marked(text) for text in texts])
        distinct_points = np.flatnonzero(np.bincount(code_points))
        encodings = [self._spell(code_point) for code_point in distinct_points.tolist()]
        symbol_pool = np.array(
            [0] * chunk_size + [symbol for symbols in encodings for symbol in symbols],
            np.int16,
        )
        size_by_point, start_by_point = np.zeros((2, distinct_points[-1] + 1), np.int32)
        size_by_point[distinct_points] = [len(symbols) for symbols in encodings]
        start_by_point[distinct_points] = (
            chunk_size + arrays.lengths_to_offsets(size_by_point[distinct_points])[:-1]
        )
        sizes = size_by_point.take(code_points)
        starts = start_by_point.take(code_points)
        pad_positions = offsets[1:] - 1
        symbol_counts = arrays.sum_per_list(sizes, offsets)
        sizes[pad_positions], starts[pad_positions] = 1 + -symbol_counts % chunk_size, 0
        self._make_room()
        return symbol_pool.take(arrays.concat_ranges(starts, sizes)).reshape(
            -1, chunk_size
        ), arrays.lengths_to_offsets(-(-symbol_counts // chunk_size))

    def _marked(self, text: str) -> str:
        """Apply context-dependent preprocessing: normalize to NFC and mark special tokens and contractions."""
        parts = self._special_pattern.split(text)
        parts[::2] = [
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else normalizers.NFC().normalize_str(part)
            )
            for part in parts[::2]
        ]
        parts[1::2] = [
            chr(_FIRST_SPECIAL_CODE_POINT + self._specials.index(part))
            for part in parts[1::2]
        ]
        text = "".join(parts)
        if "'" in text:
            text = re.sub("'[A-Za-z]{1,2}", lambda match: match[0].lower(), text)
            for marker, (_, pattern) in _CONTRACTION_MARKERS.items():
                text = pattern.sub(marker, text)
        return text

    def _spell(self, code_point: int) -> list[int]:
        """Return the symbol ids that encode a code point."""
        if code_point not in self._spelled:
            symbols = self._symbols_of(chr(code_point))
            self._symbols += [
                symbol
                for symbol in dict.fromkeys(symbols)
                if symbol not in self._symbols
            ]
            self._spelled[code_point] = [
                self._symbols.index(symbol) for symbol in symbols
            ]
        return self._spelled[code_point]

    def _symbols_of(self, character: str) -> list[tuple[int, str]]:
        """Convert a character to symbols.

        Uses the tokenizer's own normalizer and pre-tokenizer, so that their Unicode version applies.
        """
        if character in _CONTRACTION_MARKERS:
            return [(_CONTRACTION_MARKERS[character][0], "'")]
        if 0 <= ord(character) - _FIRST_SPECIAL_CODE_POINT < len(self._specials):
            return [
                (SPECIAL, self._specials[ord(character) - _FIRST_SPECIAL_CODE_POINT])
            ]
        symbols = []
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        for normalized in self._normalizer.normalize_str(character):
            if not (pieces := pre_tokenize(normalized)):
                symbols.append((SPACE, ""))
                continue
            joins_letters, joins_punctuation = (
                len(pre_tokenize(prefix + normalized)) == 1 for prefix in "a!"
            )
            kind = (
                LETTER
                if joins_letters
                else PUNCTUATION if joins_punctuation else COMPLETE
            )
            lead_byte, *continuation_bytes = pieces[0][0]
            symbols += [
                (kind, lead_byte),
                *((CONTINUATION, byte) for byte in continuation_bytes),
            ]
        return symbols

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the transition for each (state, symbol) pair, compiling any that are not cached."""
        width = self._table.shape[1]
        flat_indices = states.astype(np.intp) * width + symbols
        transitions = self._table.take(flat_indices)
        if transitions.min(initial=0) < 0:
            missing = np.unique(flat_indices[transitions < 0])
            self._table.put(
                missing,
                [self._compile(*divmod(index, width)) for index in missing.tolist()],
            )
            transitions = self._table.take(flat_indices)
            self._make_room()
        return transitions

    def _make_room(self) -> None:
        rows, width = self._table.shape
        extra_rows = (
            len(self._states) * 5 // 4 - rows if len(self._states) > rows else 0
        )
        if extra_rows or len(self._symbols) > width:
            self._table = np.pad(
                self._table,
                ((0, extra_rows), (0, len(self._symbols) - width)),
                constant_values=-1,
            )

    def _compile(self, state_id: int, symbol_id: int) -> int:
        state, (kind, byte) = self._states[state_id], self._symbols[symbol_id]
        if (word_kind := _next_word_kind(state.kind, kind)) is not None:
            next_state, output = self._extended(state, word_kind, byte)
        else:
            output = (
                0 if state.kind == SPACE else ENDS_WORD + self._word_ending(state)[2]
            )
            if kind == SPACE:
                next_state = self._states[START]
            elif kind == SPECIAL:
                next_state = _State(SPECIAL, last=self._vocabulary.special_ids[byte])
            else:
                next_state, _ = self._extended(self._states[START], kind, byte)
        if self._numbers.setdefault(next_state, len(self._states)) == len(self._states):
            self._states.append(next_state)
        return self._numbers[next_state] << STATE_SHIFT | output

    def _extended(self, state: _State, kind: int, byte: str) -> tuple[_State, int]:
        """Extend the word by one byte, and return the next state and the number of tokens all candidates agree on."""
        if state.last not in self._followers:
            self._followers[state.last] = self._vocabulary.followers(state.last)
        candidates = []
        for prefix, range_start, allowed_mask, num_pending in (
            *state.guesses,
            ("", 0, self._followers[state.last], state.uncounted),
        ):
            start, end = self._vocabulary.starting_with(prefix + byte)
            if remaining_mask := (allowed_mask >> start - range_start) & (
                (1 << end - start) - 1
            ):
                candidates.append(
                    _PartialToken(prefix + byte, start, remaining_mask, num_pending)
                )
        full_match = next(
            c
            for c in candidates
            if c.allowed & 1 and self._vocabulary.spellings[c.first] == c.prefix
        )
        num_emitted = min(candidate.before for candidate in candidates)
        candidates = tuple(
            _PartialToken(*candidate[:3], candidate.before - num_emitted)
            for candidate in candidates
        )
        return (
            _State(
                kind, candidates, full_match.first, full_match.before + 1 - num_emitted
            ),
            num_emitted,
        )

    def _word_ending(self, state: _State) -> tuple[int, int, int]:
        """Return the last token's id and length, and the number of tokens left to emit, if the word ends here."""
        if not state.guesses:
            return state.last or 0, 1, 1
        for prefix, range_start, allowed_mask, num_pending in state.guesses:
            token, end = self._vocabulary.starting_with(prefix + WORD_END)
            if token < end and allowed_mask >> token - range_start & 1:
                return self._vocabulary.ids[token], len(prefix), num_pending + 1
        raise ValueError("the vocabulary cannot end a word with every byte")

    def endings(self) -> np.ndarray:
        """Return the id and length of the token ending at each state, both mid-word and at the end of a word."""
        ids = self._vocabulary.ids
        spellings = self._vocabulary.spellings
        new_rows = [
            ((ids[state.last], len(spellings[state.last])) if state.guesses else (0, 0))
            + self._word_ending(state)[:2]
            for state in self._states[len(self._endings) :]
        ]
        self._endings = np.concatenate(
            [self._endings, np.array(new_rows, np.int32).reshape(-1, 4)]
        )
        return self._endings


def _next_word_kind(word_kind: int, symbol_kind: int) -> int | None:
    """Return the word's kind after the scanner consumes a symbol, or None if the word ends before that symbol."""
    if symbol_kind == CONTINUATION and word_kind not in (SPACE, SPECIAL):
        return word_kind
    if symbol_kind == LETTER:
        return {LETTER: LETTER, TWO_MORE: ONE_MORE, ONE_MORE: COMPLETE}.get(word_kind)
    return (
        word_kind
        if word_kind == PUNCTUATION and symbol_kind in (PUNCTUATION, ONE_MORE, TWO_MORE)
        else None
    )
