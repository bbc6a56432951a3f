"""Licence notice detection with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, at least one seed
appears in the text unchanged. A single Aho-Corasick pass finds all seeds, and the `regex` library's
fuzzy matching verifies only the window around each hit.

Texts and notices are normalized to words joined by single spaces. A word is a run of ASCII letters,
digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from ticketlake.errors import UsageError
from ticketlake.llm.runtime import with_text_results


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a licence, and the maximum Levenshtein distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int = 0


# Phrases from common licences. Those that are one edit away from another licence require an exact match.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license version", 2),
    Notice("apache", "licensed under the apache license", 3),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0"),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_FIELDS = (
    "n_words long, "
    "notices array<struct<start long, end long, word long, label string, phrase string, edits int, score double>>"
)


def find_license_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add `n_words` and `notices` (sorted by start offset) to each document, without a shuffle.

    Each match has `start` and `end` (code point offsets in the original text, end exclusive), `word` (the
    zero-based index of its first word), `label`, `phrase`, `edits` and `score` (1 minus edits per
    character). Every exact occurrence of a phrase's words is reported with 0 edits. When a fuzzy match
    overlaps another match of the same phrase, the one with the fewest edits is kept, then the earliest.

    Null and empty texts have no words and no notices; long texts are not truncated. Rows are processed
    independently, so duplicates are preserved. Other columns pass through unless a result has the same name.
    """
    return with_text_results(documents, text_column, NoticeFinder(notices), _FIELDS)


class _Match(NamedTuple):
    edits: int
    start: int
    end: int


class NoticeFinder:
    """Callable that returns the word count and matched notices of a text."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = list(notices)
        # Phrases are padded with spaces so that a match inside a longer word costs an edit.
        self._phrases = [_normalize_words(notice.phrase)[0] for notice in notices]
        if not notices or any(
            len(phrase.strip()) <= spec.max_edits
            for spec, phrase in zip(notices, self._phrases)
        ):
            raise UsageError(
                "name at least one notice, each with more characters than edits"
            )
        seeds = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            boundaries = [
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, end in itertools.pairwise(boundaries):
                seeds[phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def __call__(self, text: str) -> tuple[int, list[tuple]]:
        normalized, word_count = _normalize_words(text)
        candidate_starts = defaultdict(set)
        for last_idx, postings in self._seeds.iter(normalized):
            for notice_idx, seed_end in postings:
                candidate_starts[notice_idx].add(last_idx + 1 - seed_end)
        matches = [
            (self._notices[notice_idx], match)
            for notice_idx, starts in candidate_starts.items()
            for match in _resolve_overlaps(
                {self._verify(normalized, notice_idx, start) for start in starts}
                - {None}
            )
        ]
        return word_count, (
            sorted(_map_to_original_spans(text, matches)) if matches else []
        )

    def _verify(
        self, normalized: str, notice_idx: int, candidate_start: int
    ) -> _Match | None:
        """Return the match with the fewest edits that starts near `candidate_start`, if any."""
        phrase = self._phrases[notice_idx]
        if candidate_start >= 0 and normalized.startswith(phrase, candidate_start):
            return _Match(0, candidate_start, candidate_start + len(phrase))
        best = None
        max_edits = self._notices[notice_idx].max_edits
        start = max(candidate_start - max_edits, 0)
        end = candidate_start + len(phrase) + max_edits
        while max_edits >= 0 and (
            match := _compile_fuzzy_pattern(phrase, max_edits).search(
                normalized, start, end
            )
        ):
            best = _Match(sum(match.fuzzy_counts), *match.span())
            max_edits = best.edits - 1
        return best


@functools.cache
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")


def _normalize_words(text: str) -> tuple[str, int]:
    """Return the normalized words, joined and padded with single spaces, and the word count."""
    words = text.encode().translate(_NORMALIZATION_TABLE).split()
    return b" ".join([b"", *words, b""]).decode(), len(words)


def _resolve_overlaps(matches: set[_Match]) -> Iterator[_Match]:
    covered: set[int] = set()
    for match in sorted(matches):
        # Exclude the padding, since adjacent matches share the space between them.
        inner = range(match.start + 1, match.end - 1)
        if not match.edits or covered.isdisjoint(inner):
            covered.update(inner)
            yield match


def _map_to_original_spans(
    text: str, matches: list[tuple[Notice, _Match]]
) -> Iterator[tuple]:
    """Yield one row per match, with its span expanded to word boundaries in the original text."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    space_offsets = list(
        itertools.accumulate(
            (end - start + 1 for start, end in word_spans[:-1]), initial=0
        )
    )
    for notice, match in matches:
        first = bisect.bisect_right(space_offsets, match.start) - 1
        last = max(bisect.bisect_right(space_offsets, match.end - 2) - 1, first)
        score = 1 - match.edits / len(notice.phrase)
        yield word_spans[first][0], word_spans[last][
            1
        ], first, notice.label, notice.phrase, match.edits, score
