"""Generalised suffix automaton (Blumer et al., 1987): a compact automaton that accepts every substring of some texts.

Texts are sequences of tokens. A state represents all substrings with the same set of end positions, and its *suffix
link* points to the state of their longest suffix with a larger set. There are at most two states per token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0
_NO_STATE = -1


class SuffixAutomaton:
    """Suffix automaton over multiple texts, each identified by its index in the input."""

    def __init__(self, texts: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [_NO_STATE], [0]
        self._sizes = [len(text) for text in texts]
        self._prefixes: dict[int, list[tuple[int, int]]] = {}
        for text_id, text in enumerate(texts):
            state = ROOT
            for end, token in enumerate(text, 1):
                state = self._extend(state, token)
                self._prefixes.setdefault(state, []).append((text_id, end))

        self._children: dict[int, list[int]] = {}
        self._whole: list[tuple[int, ...]] = [()] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            completed_ids = tuple(
                text_id
                for text_id, end in self._prefixes.get(state, ())
                if end == self._sizes[text_id]
            )
            self._whole[state] = completed_ids + self._whole[self._link[state]]
            self._children.setdefault(self._link[state], []).append(state)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest substring ending there that occurs in any text."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def whole_texts(self, state: int, length: int) -> list[int]:
        """Return the ids of the texts that occur in full as a suffix of the match."""
        return [
            text_id for text_id in self._whole[state] if self._sizes[text_id] <= length
        ]

    def places(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the text id and exclusive end of each occurrence of a match's last ``length`` tokens (at least 1)."""
        while self._longest[self._link[state]] >= length:
            state = self._link[state]
        stack = [state]
        while stack:
            state = stack.pop()
            yield from self._prefixes.get(state, ())
            stack += self._children.get(state, ())

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, last_state: int, token: int) -> int:
        """Extend the current prefix by one token and return its state, which may already exist from an earlier text."""
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, ROOT, self._longest[last_state] + 1)
        state = last_state
        while state != _NO_STATE and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state != _NO_STATE:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state != _NO_STATE and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone
