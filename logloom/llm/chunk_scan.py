"""Run a transducer over all chunks of many texts in parallel.

A chunk's *state map* maps each possible entry state to an exit state and the number of tokens emitted. Map
composition is associative, so a prefix scan computes the exact state and token count at every chunk boundary in a
logarithmic number of steps. Chunks need not be processed sequentially, even within a very long word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from logloom.llm import arrays
from logloom.llm.transducer import (
    EMITTED,
    ENDS_WORD,
    SPACE,
    START,
    STATE_SHIFT,
    Transducer,
)

CHUNK_LENGTH = 128

_BATCH_CHARS = 1 << 20

# State map entries are keyed by a single integer: chunk_index * _CHUNK_STRIDE + state.
_CHUNK_STRIDE = 1 << 32


def _iter_transitions(
    machine: Transducer, chunks: np.ndarray, states: np.ndarray
) -> Iterator[np.ndarray]:
    """Advance all chunks in lockstep from ``states``, yielding the transitions at each step."""
    for symbols in np.ascontiguousarray(chunks.T):
        transitions = machine.step(states, symbols)
        states = transitions >> STATE_SHIFT
        yield transitions


def _run_chunks(
    machine: Transducer, chunks: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exit state and emitted token count of each chunk."""
    counts = np.zeros(len(chunks), np.int64)
    for transitions in _iter_transitions(machine, chunks, states):
        counts += transitions & EMITTED
    return transitions >> STATE_SHIFT, counts


def _build_state_maps(
    machine: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, successor keys and token counts of all state map entries, sorted by key.

    Each map covers only the possible exit states of the previous map. The state usually depends only on recent input,
    so it can almost always be predicted from the tail of the previous chunk. Prediction fails on long repetitive
    input; newly discovered states are then evaluated speculatively on a growing window of subsequent chunks, up to
    the next whitespace, which resets the transducer.
    """
    predicted_states, _ = _run_chunks(
        machine,
        chunks[:-1, -1 - chunks.shape[1] // 8 :],
        np.full(len(chunks) - 1, START),
    )
    pending_keys = np.arange(len(chunks)) * _CHUNK_STRIDE + np.concatenate(
        [[START], predicted_states]
    )
    reset_chunks = np.flatnonzero((chunks == SPACE).any(axis=1))
    entries, lookahead = np.zeros((3, 0), np.int64), 1
    while len(pending_keys):
        chunk_indices, states = np.divmod(pending_keys, _CHUNK_STRIDE)
        exit_states, counts = _run_chunks(machine, chunks[chunk_indices], states)
        next_keys = (chunk_indices + 1) * _CHUNK_STRIDE + exit_states
        entries = np.hstack([entries, [pending_keys, next_keys, counts]])
        missing_keys = np.setdiff1d(
            next_keys[chunk_indices + 1 < len(chunks)], entries[0]
        )
        chunk_indices, states = np.divmod(missing_keys, _CHUNK_STRIDE)
        window_sizes = np.minimum(
            lookahead,
            reset_chunks[np.searchsorted(reset_chunks, chunk_indices)]
            - chunk_indices
            + 1,
        )
        pending_keys = np.setdiff1d(
            arrays.concat_ranges(chunk_indices, window_sizes) * _CHUNK_STRIDE
            + np.repeat(states, window_sizes),
            entries[0],
        )
        lookahead = min(2 * lookahead, len(chunks))
    return tuple(entries[:, np.argsort(entries[0])])


def _scan(machine: Transducer, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry state of each chunk and the cumulative token count at each chunk boundary.

    Uses pointer jumping: each round composes every map with its successor, doubling both the range a map covers
    and the number of resolved boundaries.
    """
    keys, next_keys, counts = _build_state_maps(machine, chunks)
    jumps = np.append(np.searchsorted(keys, next_keys), len(keys))
    counts = np.append(counts, 0)
    path, cumulative_counts = np.zeros((2, 1), np.int64)
    while len(path) <= len(chunks):
        path, cumulative_counts = np.append(path, jumps[path]), np.append(
            cumulative_counts, cumulative_counts + counts[path]
        )
        jumps, counts = jumps[jumps], counts + counts[jumps]
    return (
        keys[path[: len(chunks)]] % _CHUNK_STRIDE,
        cumulative_counts[: len(chunks) + 1],
    )


def _split_into_batches(texts: Sequence[str]) -> tuple[list[list[str]], np.ndarray]:
    """Split texts into segments. Return size-bounded batches of segments and the segment offsets of each text.

    Long texts are split before spaces, where the transducer resets, so splitting does not affect tokenization.
    """
    segments, segment_counts = [], []
    for text in texts:
        split_points = [0]
        while (split_point := text.find(" ", split_points[-1] + _BATCH_CHARS)) > 0:
            split_points.append(split_point)
        segments += [
            text[start:end] for start, end in pairwise([*split_points, len(text)])
        ]
        segment_counts.append(len(split_points))
    cumulative_sizes = np.cumsum([len(segment) + CHUNK_LENGTH for segment in segments])
    batch_starts = np.flatnonzero(
        np.diff(cumulative_sizes // (2 * _BATCH_CHARS), prepend=-1)
    )
    return [
        segments[start:end] for start, end in pairwise([*batch_starts, len(segments)])
    ], arrays.lengths_to_offsets(segment_counts)


def count(
    machine: Transducer, texts: Sequence[str], chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Count the tokens in each text without materializing them."""
    batches, text_offsets = _split_into_batches(texts)
    chunked = (machine.chunks(batch, chunk_length) for batch in batches)
    counts = [
        np.diff(_scan(machine, chunks)[1][offsets]) for chunks, offsets in chunked
    ]
    return arrays.sum_per_list(np.concatenate(counts), text_offsets)


def encode(
    machine: Transducer, texts: Sequence[str], chunk_length: int = CHUNK_LENGTH
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, returning a flat array of token IDs and each text's offsets into it."""
    batches, text_offsets = _split_into_batches(texts)
    ids, counts = map(
        np.concatenate,
        zip(*(_encode_batch(machine, batch, chunk_length) for batch in batches)),
    )
    return ids, arrays.lengths_to_offsets(counts)[text_offsets]


def _encode_batch(
    machine: Transducer, texts: Sequence[str], chunk_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs and the token count of each text.

    Each state identifies the token that ends there, so tokens are recovered by backtracking from the end of each word.
    """
    chunks, offsets = machine.chunks(texts, chunk_length)
    transitions = np.array(
        list(_iter_transitions(machine, chunks, _scan(machine, chunks)[0]))
    ).T.ravel()
    inner_id, inner_length, final_id, final_length = np.ascontiguousarray(
        machine.endings().T
    )
    states = transitions >> STATE_SHIFT
    ends_word = np.append(transitions[1:] & ENDS_WORD != 0, False)
    inside_word = (states != START) & ~ends_word

    ids = np.full(len(states), -1, np.int32)
    positions = np.flatnonzero(ends_word)
    id_by_state = final_id
    length_by_state = final_length
    while len(positions):
        current_states = states.take(positions)
        ids[positions] = id_by_state.take(current_states)
        positions -= length_by_state.take(current_states)
        positions = positions[inside_word.take(positions)]
        id_by_state = inner_id
        length_by_state = inner_length
    positions = np.flatnonzero(ids >= 0)
    return ids.take(positions), np.diff(
        np.searchsorted(positions, offsets * chunk_length)
    )
