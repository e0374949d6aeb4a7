"""Detect confirmed and candidate personal identifiers (PII) in a text. Every search runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

_CONTEXT_CHARS = 40

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AFTER_BREAK = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates not covered by the patterns above: other digit groups, and tokens containing a digit or an at sign.
_DIGIT_GROUPS = r"\+?\(?[0-9][0-9 ().-]{4,36}[0-9](?![\w@])"
_CODE = r"(?=[A-Za-z._%+-]{0,64}[0-9@])\w[\w@.%+-]{4,126}\w(?!\w)"
_CANDIDATE = re.compile(rf"(?<![\w@.%+-])(?:{_DIGIT_GROUPS}|{_CODE})", re.ASCII)
_UNBROKEN_NUMBER = re.compile(r"[0-9][0-9.]{5,}[0-9]")
_DIGIT_OR_AT = re.compile("[0-9@]")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")

_Span = tuple[str | None, int, int]


class Mention(NamedTuple):
    """A matched span with its text, its ``kind`` if a rule validated it, and its context patterns.

    ``is_plain`` is true if the rule matched the original text directly, without isolating numbers or masking.
    """

    start: int
    end: int
    entity: str
    kind: str | None
    is_plain: bool
    patterns: list[str]


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches. Only try after a delimiter or the previous match, to avoid rescanning at every letter."""
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _EMAIL_AFTER_BREAK.search(text, pos):
        yield match
        pos = match.end()


def _extract_digits(entity: str) -> str:
    return re.sub("[^0-9]", "", entity)


def _is_valid_ip(entity: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in entity.split("."))


def _is_valid_card(entity: str) -> bool:
    digits = _extract_digits(entity)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Maps each identifier kind to a search for leftmost non-overlapping matches and a validator for each match.
RULES: dict[str, tuple[Callable[[str], Iterator[re.Match]], Callable[[str], bool]]] = {
    "email": (_find_emails, bool),
    "ip": (_IP.finditer, _is_valid_ip),
    "card": (_CARD.finditer, _is_valid_card),
    "phone": (_PHONE.finditer, lambda entity: 8 <= len(_extract_digits(entity)) <= 15),
}


def find_mentions(text: str) -> list[Mention]:
    """Return direct :data:`RULES` matches, then matches that adjacent text obscured, then unvalidated candidates.

    A card number directly after another number is consumed by a longer match that fails validation. The rules are
    therefore also applied to each contiguous number in isolation, and then to the remaining unmasked text.
    """
    if not _DIGIT_OR_AT.search(text):
        return []
    mentions, remaining = [], text
    for search in (
        _match_rules,
        _match_rules_in_numbers,
        _match_rules,
        _find_candidates,
    ):
        spans = list(search(remaining))
        is_plain = search is _match_rules and remaining is text
        mentions += [
            Mention(
                start,
                end,
                text[start:end],
                kind,
                is_plain,
                _extract_context_patterns(text, start, end),
            )
            for kind, start, end in spans
        ]
        remaining = _mask_spans(remaining, spans) if spans else remaining
    return mentions


def _match_rules(text: str) -> Iterator[_Span]:
    return (
        (kind, *match.span())
        for kind, (search, is_valid) in RULES.items()
        for match in search(text)
        if is_valid(match[0])
    )


def _match_rules_in_numbers(text: str) -> Iterator[_Span]:
    for number in _UNBROKEN_NUMBER.finditer(text):
        full_match_kinds = (
            kind
            for kind, start, end in _match_rules(number[0])
            if end - start == len(number[0])
        )
        yield from ((kind, *number.span()) for kind in full_match_kinds)


def _find_candidates(text: str) -> Iterator[_Span]:
    return ((None, *match.span()) for match in _CANDIDATE.finditer(text))


def _mask_spans(text: str, spans: list[_Span]) -> str:
    characters = list(text)
    for _, start, end in spans:
        characters[start:end] = "\n" * (end - start)
    return "".join(characters)


def _shape(entity: str) -> str:
    if "@" in entity:
        return "address"
    if re.search("[A-Za-z]", entity):
        return "code"
    num_digits = len(_extract_digits(entity))
    return (
        "short number"
        if num_digits < 7
        else "number" if num_digits < 15 else "long number"
    )


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return patterns combining the mention's shape with the one or two words before it, or the one or two after it."""
    before = _CONTEXT_WORD.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())
    after = _CONTEXT_WORD.findall(text[end : end + _CONTEXT_CHARS].lower())
    placeholder = f"<{_shape(text[start:end])}>"
    leading = [
        [*before[-count:], placeholder] for count in (1, 2) if len(before) >= count
    ]
    trailing = [
        [placeholder, *after[:count]] for count in (1, 2) if len(after) >= count
    ]
    return [" ".join(pattern) for pattern in leading + trailing]
