"""Detect short license notices in text, using fuzzy matching to tolerate misspellings.

A phrase that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match
contains at least one seed unchanged. A single Aho-Corasick pass finds the seeds of all phrases, and
only the windows around those hits are verified with the `regex` library's fuzzy matching.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tempolake.llm.frames import select_id_and_text
from tempolake.llm.words import ALPHANUMERIC
from tempolake.llm.workers import Columns, map_slices

_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    value if ALPHANUMERIC[value] else 0x20 for value in range(256)
).lower()
_RESULT_SCHEMA = """doc_id BIGINT, n_words BIGINT, matches ARRAY<STRUCT<label: STRING, phrase: STRING,
    edits: INT, word: BIGINT, start: BIGINT, end: BIGINT>>"""


def _tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A license phrase (lowercase, single-spaced) and its maximum character edit distance."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if b" ".join(_tokenize_words(self.phrase.encode())).decode() != self.phrase:
            raise ValueError(
                f"{self.phrase!r} is not lower-case words with single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    def seeds(self) -> list[tuple[str, int]]:
        """Return (seed, end offset) pairs. Every match contains at least one seed unchanged."""
        n_seeds = self.max_edits + 1
        offsets = [len(self.phrase) * i // n_seeds for i in range(n_seeds + 1)]
        return [(self.phrase[start:end], end) for start, end in pairwise(offsets)]


# Names and opening phrases of common licenses, allowing about one edit per ten characters.
NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("creative-commons", "creative commons", 1),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("public-domain", "into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return `doc_id`, `n_words` and all license `matches`, in text order, for each input row.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Separators
    are normalized to a single space, so notices match across line breaks and comment markers.
    Matches align to word boundaries. Each has the notice's `label` and `phrase`, the edit distance
    (`edits`), the index of its first `word`, and `start` and `end` character offsets in the original
    text. All positions are zero-based. Exact matches are always reported. A fuzzy match is dropped
    if it overlaps an equal or better match of the same notice.

    Null or empty text has no words and no matches. Rows are processed independently without a
    shuffle, so ids may be duplicated or null. Other columns are ignored.
    """
    notices = tuple(dict.fromkeys(notices))

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        n_words, matches = zip(*map(_get_scanner(notices).scan, texts))
        return {"doc_id": batch["doc_id"], "n_words": n_words, "matches": matches}

    return map_slices(select_id_and_text(docs), scan_batch, _RESULT_SCHEMA)


class NoticeScanner:
    """Reusable notice matcher with a prebuilt seed automaton and compiled fuzzy patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._patterns = [
            [
                regex.compile(
                    rf"(?<= )(?! )(?:{notice.phrase}){{e<={edits}}}(?<! )(?= )"
                )
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]
        postings_by_seed = defaultdict(list)
        for notice_idx, notice in enumerate(notices):
            for seed, end in notice.seeds():
                postings_by_seed[seed].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for a text."""
        words = _tokenize_words(text)
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        hits = self._best(set(self._verified(normalized))) if self._notices else []
        if not hits:
            return len(words), []
        spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        matches, word_idx, position = [], 0, 1
        for start, end, notice_idx, edits in hits:
            word_idx = word_idx + normalized.count(" ", position, start)
            position = start
            last_idx = word_idx + normalized.count(" ", start, end)
            notice = self._notices[notice_idx]
            span = spans[word_idx][0], spans[last_idx][1]
            matches.append((notice.label, notice.phrase, edits, word_idx, *span))
        return len(words), matches

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (edits, start, end, notice index) for the minimum-edit matches around each seed."""
        for last_char_idx, postings in self._seeds.iter(normalized):
            for notice_idx, seed_end in postings:
                notice = self._notices[notice_idx]
                start = last_char_idx + 1 - seed_end
                offset = max(start - notice.max_edits - 1, 0)
                window = normalized[
                    offset : start + len(notice.phrase) + notice.max_edits + 1
                ]
                for edits, pattern in enumerate(self._patterns[notice_idx]):
                    hits = list(pattern.finditer(window, overlapped=True))
                    yield from (
                        (edits, offset + hit.start(), offset + hit.end(), notice_idx)
                        for hit in hits
                    )
                    if hits:
                        break

    @staticmethod
    def _best(
        candidates: set[tuple[int, int, int, int]],
    ) -> list[tuple[int, int, int, int]]:
        covered_positions, matches = defaultdict(set), []
        for edits, start, end, notice_idx in sorted(candidates):
            if not edits or covered_positions[notice_idx].isdisjoint(range(start, end)):
                covered_positions[notice_idx].update(range(start, end))
                matches.append((start, end, notice_idx, edits))
        return sorted(matches)


@lru_cache(maxsize=4)
def _get_scanner(notices: tuple[Notice, ...]) -> NoticeScanner:
    return NoticeScanner(notices)
