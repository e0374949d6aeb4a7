"""Chain exact matches between a text and a single template across small edits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Match(NamedTuple):
    """An exact match of the text's words in ``[start, end)``. Adding ``shift`` gives the template offsets."""

    start: int
    end: int
    shift: int

    def after(self, previous: Match) -> Match:
        """Trim this match to the part that follows ``previous`` in both text and template. The result may be empty."""
        return self._replace(
            start=max(
                self.start, previous.end, previous.end + previous.shift - self.shift
            )
        )


def count_matched_words(chain: Iterable[Match]) -> int:
    """Return the number of words that a chain matches."""
    return sum(match.end - match.start for match in chain)


def find_chains(matches: Iterable[Match], max_gap: int) -> Iterator[list[Match]]:
    """Yield chains of matches that advance in both text and template, with gaps of at most ``max_gap`` words in either.

    The chain that covers the most words comes first, and no match is used twice. Overlaps are trimmed. Each match is
    compared only with those that end shortly before it, so the cost is linear in the number of copies of a template.
    """
    best_by_match: dict[Match, tuple[int, Match | None]] = {}
    candidates: list[Match] = []
    for match in sorted(matches):
        candidates = [
            previous for previous in candidates if match.start - previous.end <= max_gap
        ]
        best_by_match[match] = match.end - match.start, None
        for previous in candidates:
            trimmed = match.after(previous)
            gap = trimmed.start - previous.end + max(trimmed.shift - previous.shift, 0)
            num_words = best_by_match[previous][0] + trimmed.end - trimmed.start
            if (
                trimmed.start < trimmed.end
                and gap <= max_gap
                and num_words > best_by_match[match][0]
            ):
                best_by_match[match] = num_words, previous
        candidates.append(match)

    for current in sorted(best_by_match, key=lambda match: -best_by_match[match][0]):
        chain: list[Match] = []
        while current in best_by_match:
            _, previous = best_by_match.pop(current)
            chain.append(
                current.after(previous) if previous in best_by_match else current
            )
            current = previous
        if chain:
            yield chain[::-1]
