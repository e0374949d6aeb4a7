"""Detect license names and notices in documents, including notices that were filled in, truncated or edited.

All names and notices are indexed as templates in one suffix automaton. Streaming a document through it yields its
*matching statistics*: for each word, the longest template substring that ends there. A name must match in full. Long
matches against a notice are chained, and a chain is reported if it covers enough of its template.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays, corpus, license_texts
from logloom.llm.batches import map_batches
from logloom.llm.match_chains import Match, find_chains, count_matched_words
from logloom.llm.suffix_automaton import SuffixAutomaton

# Every task holds the automaton in memory, at less than a kilobyte per word.
MAX_TEMPLATE_WORDS = 250_000

# A name shows that a license is mentioned, but not that it applies.
NAME_SCORE = 0.5

_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_LOCATION_FIELDS = (
    "label: string, start_word: bigint, end_word: bigint, start: bigint, end: bigint"
)
_FINDINGS_SCHEMA = (
    f"doc_id bigint, n_words bigint, mentions array<struct<{_LOCATION_FIELDS}, name: string>>, "
    f"notices array<struct<{_LOCATION_FIELDS}, coverage: double, template_spans: array<struct<start: int, end: int>>>>"
)

TextsByLabel = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class ChainingSettings:
    """Matches of at least ``min_match`` words are chained across gaps of at most ``max_gap`` words.

    A chain qualifies as a notice if it covers ``min_coverage`` of its template, or ``enough_words`` of a long template.
    """

    min_match: int = 4
    max_gap: int = 30
    min_coverage: float = 0.5
    enough_words: int = 40

    def __post_init__(self) -> None:
        if self.min_match < 1 or self.max_gap < 0:
            raise ValueError(
                "a match needs at least one word, and a gap cannot be negative"
            )


def scan(
    documents: DataFrame,
    names: TextsByLabel = license_texts.LICENSE_NAMES,
    notices: TextsByLabel = license_texts.LICENSE_NOTICES,
    chaining: ChainingSettings = ChainingSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, name ``mentions``, ``notices``, and their ``labels`` and ``score``.

    Findings are sorted by position. Word and code point offsets are zero-based and end-exclusive. Each notice also
    lists the template spans it covers. Among notices that mostly overlap, the one with the most matched words is kept;
    ties are broken by higher coverage, then by label order. The score is the highest coverage, at least ``NAME_SCORE``
    if there is a mention, and 0 if there are no findings. Requires no shuffle.

    A null or empty text has no words and no findings. Very long texts are scanned in full, in linear time and using
    about ten times their size in memory. Null ids and duplicate rows are scanned like any other row, extra columns are
    ignored, and an empty corpus returns no rows.
    """
    broadcast_scanner = documents.sparkSession.sparkContext.broadcast(
        LicenseScanner(names, notices, chaining)
    )

    def scan_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *broadcast_scanner.value.scan(batch["text"].cast(pa.binary()).to_pylist()),
        ]

    findings_df = map_batches(
        documents.select(corpus.doc_id(), corpus.clean_text()),
        scan_batch,
        _FINDINGS_SCHEMA,
    )
    mention_score = F.when(F.size("mentions") > 0, NAME_SCORE).otherwise(0.0)
    return findings_df.select(
        "*",
        F.sort_array(F.array_union("mentions.label", "notices.label")).alias("labels"),
        F.greatest(mention_score, F.array_max("notices.coverage")).alias("score"),
    )


class _TokenizedTexts(NamedTuple):
    """The flattened words of a batch, their start and end byte offsets within each text, and per-text list offsets."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _split_words(texts: Sequence[bytes]) -> _TokenizedTexts:
    normalized = b" ".join([*texts, b""]).translate(_NORMALIZATION_TABLE)
    starts, ends = (
        np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
        )
        .reshape(-1, 2)
        .T
    )
    buffers = [
        None,
        pa.py_buffer(arrays.lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    text_starts = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return _TokenizedTexts(values, starts - base_offsets, ends - base_offsets, offsets)


class _Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    is_name: bool


class LicenseScanner:
    """Matches texts against a suffix automaton of license templates and converts the matches into findings."""

    def __init__(
        self,
        names: TextsByLabel,
        notices: TextsByLabel,
        chaining: ChainingSettings = ChainingSettings(),
    ) -> None:
        templates = {
            _Template(
                label,
                tuple(text.encode().translate(_NORMALIZATION_TABLE).split()),
                is_name,
            )
            for is_name, texts_by_label in ((True, names), (False, notices))
            for label, texts in texts_by_label.items()
            for text in texts
        }
        word_counts = [len(template.words) for template in templates]
        if not min(word_counts, default=0) or sum(word_counts) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"every template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
            )
        if any(
            len(template.words) < chaining.min_match
            for template in templates
            if not template.is_name
        ):
            raise ValueError(
                "a notice that is shorter than a match can never be found; list it as a name"
            )
        self._templates = sorted(templates)
        self._chaining = chaining
        self._shortest = min(chaining.min_match, *word_counts)
        vocabulary = sorted({word for template in templates for word in template.words})
        word_to_id = {word: token_id for token_id, word in enumerate(vocabulary)}
        self._vocabulary = pa.array(vocabulary, pa.large_binary())
        self._automaton = SuffixAutomaton(
            [
                [word_to_id[word] for word in template.words]
                for template in self._templates
            ]
        )

    def scan(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, list[list[dict]], list[list[dict]]]:
        """Return the word count, mentions and notices of each UTF-8 encoded text."""
        words = _split_words(texts)
        token_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        mentions, notices = [], []
        for text, (start, end) in zip(texts, pairwise(words.offsets)):
            text_mentions, matches = self._match(token_ids[start:end])
            mentions.append(sorted(text_mentions, key=_finding_sort_key))
            notices.append(sorted(self._notices(matches), key=_finding_sort_key))
            if findings := mentions[-1] + notices[-1]:
                _add_code_point_offsets(
                    findings, text, words.starts[start:end], words.ends[start:end]
                )
        return np.diff(words.offsets), mentions, notices

    def _statistics(self, token_ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the end offset, state and length of each match that meets the minimum length.

        An out-of-vocabulary word resets the automaton to its root, so only runs of in-vocabulary words are streamed.
        """
        runs = np.flatnonzero(
            np.diff(token_ids >= 0, prepend=False, append=False)
        ).reshape(-1, 2)
        for run_start, run_end in runs[
            runs[:, 1] - runs[:, 0] >= self._shortest
        ].tolist():
            statistics = self._automaton.matching_statistics(
                token_ids[run_start:run_end].tolist()
            )
            for end, (state, length) in enumerate(statistics, run_start + 1):
                if length >= self._shortest:
                    yield end, state, length

    def _match(
        self, token_ids: np.ndarray
    ) -> tuple[list[dict], dict[int, list[Match]]]:
        """Return a text's name mentions and its maximal matches of at least ``min_match`` words with each notice."""
        mentions = []
        diagonals = defaultdict(list)
        min_match = self._chaining.min_match
        for end, state, length in self._statistics(token_ids):
            for label, words, is_name in map(
                self._templates.__getitem__, self._automaton.whole_texts(state, length)
            ):
                if is_name:
                    mentions.append(
                        _make_finding(
                            label, end - len(words), end, name=b" ".join(words).decode()
                        )
                    )
            for template_id, template_end in (
                self._automaton.places(state, min_match) if length >= min_match else ()
            ):
                diagonals[template_id, template_end - end].append(
                    (end - min_match, end)
                )
        matches = defaultdict(list)
        for (template_id, shift), spans in diagonals.items():
            if not self._templates[template_id].is_name:
                matches[template_id] += [
                    Match(*span, shift) for span in corpus.merge_spans(spans)
                ]
        return mentions, matches

    def _notices(self, matches: Mapping[int, list[Match]]) -> Iterator[dict]:
        """Yield a finding for each chain with enough template coverage, unless it mostly overlaps better chains."""
        candidates = [
            (
                count_matched_words(chain),
                count_matched_words(chain) / len(self._templates[template_id].words),
                template_id,
                chain,
            )
            for template_id in sorted(matches)
            for chain in find_chains(matches[template_id], self._chaining.max_gap)
        ]
        covered_positions: set[int] = set()
        for num_matched, coverage, template_id, chain in sorted(
            candidates, key=lambda candidate: candidate[:2], reverse=True
        ):
            if (
                coverage < self._chaining.min_coverage
                and num_matched < self._chaining.enough_words
            ):
                continue
            positions = {
                position
                for match in chain
                for position in range(match.start, match.end)
            }
            if 2 * len(positions & covered_positions) < num_matched:
                covered_positions |= positions
                label = self._templates[template_id].label
                spans = [
                    (match.start + match.shift, match.end + match.shift)
                    for match in chain
                ]
                yield _make_finding(
                    label,
                    chain[0].start,
                    chain[-1].end,
                    coverage=coverage,
                    template_spans=spans,
                )


def _make_finding(
    label: str, start_word: int, end_word: int, **details: object
) -> dict:
    return {"label": label, "start_word": start_word, "end_word": end_word, **details}


def _finding_sort_key(finding: dict) -> tuple:
    return finding["start_word"], finding["end_word"], finding["label"]


def _add_code_point_offsets(
    findings: list[dict], text: bytes, starts: np.ndarray, ends: np.ndarray
) -> None:
    """Add code point offsets in place, computed as the byte offset minus the preceding UTF-8 continuation bytes."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    for finding in findings:
        byte_offsets = np.array(
            [starts[finding["start_word"]], ends[finding["end_word"] - 1]]
        )
        finding["start"], finding["end"] = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()
