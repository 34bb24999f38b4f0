"""Deduplicate passages across a corpus using sentence spans and sliding word windows.

Each span of consecutive sentences is hashed, as is the window starting at each word. The first
occurrence is kept, ordered by `doc_id` and then by position in the document. Every word covered by
a later occurrence is removed.

One hash per word would be larger than the texts, so windows are first compared in groups. A
window's anchor is its minimum n-gram hash (its minimizer), and consecutive windows with the same
anchor form a stretch. Equal windows have equal anchors, so a stretch has no cross-document
duplicates if no other document shares its anchor, and is a full duplicate if it equals an earlier
stretch. Only the remaining stretches are compared window by window.

Hashes and ids are shuffled to locate duplicates, and texts are shuffled for the rewrite. Texts that
need window-level comparison are shuffled once more. If there are too many of them to broadcast
their ids, that extra shuffle includes all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    inline,
    min_by,
)

from tempolake.llm.frames import (
    Store,
    filter_by_ids,
    select_id_and_text,
    scratch_tables,
)
from tempolake.llm.words import (
    NON_SPACE,
    TextBytes,
    Words,
    lengths_to_offsets,
    ranges,
    hash_spans,
)
from tempolake.llm.workers import Columns, build_list_array, map_slices
from tempolake.operators.joins import lookup
from tempolake.scratch import materialize

# Sentence terminators, and the closing quotes and brackets that may follow them.
_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")

_SPANS_SCHEMA = "doc_id BIGINT, spans ARRAY<BIGINT>"
_SPANS_AND_STRETCHES_SCHEMA = (
    f"{_SPANS_SCHEMA}, stretches ARRAY<BIGINT>, anchors ARRAY<BIGINT>"
)
_RESULT_SCHEMA = """doc_id BIGINT, text STRING, n_sentences BIGINT, n_removed_sentences BIGINT,
    n_removed_words BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""


@dataclass(frozen=True)
class SpanDeduplicator:
    """Removes duplicate passages that meet the configured length thresholds.

    A span normally has `sentences` sentences. It is extended to at least `min_words` words, since
    short sequences repeat by chance, and may have fewer sentences once it reaches `enough_words`.
    Spans start and end at every sentence, so a duplicate sequence of sentences that contains any
    span is fully covered. So is any duplicate of at least `window_words` words, regardless of
    sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 40
    window_words: int = 51

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the deduplicated `text` and removal statistics for each input row.

        The statistics are `n_sentences`, `n_removed_sentences` (fully removed only),
        `n_removed_words` and `removed`, which lists the `start` and `end` of each removed range as
        UTF-8 byte offsets into the original text. A sentence ends at a line break or at a word
        ending in `.`, `!` or `?`. Spans and windows are compared by their words, ignoring
        whitespace and ASCII case.

        Null texts stay null, texts too short for a span are unchanged, and later copies of longer
        texts become empty. Rows with the same id are not compared with each other, and rows with a
        null id are only deduplicated within their own text. Other columns are ignored.
        """
        docs = select_id_and_text(docs)
        with scratch_tables(docs.sparkSession) as store:
            doc_hashes = store(
                map_slices(docs, self._list_spans, _SPANS_AND_STRETCHES_SCHEMA)
            )
            stretches = store(_match_stretches(doc_hashes, store))
            candidates = store(
                _collect_spans_by_document(stretches.filter("NOT repeated"), "unsure")
            )
            candidate_docs = filter_by_ids(docs, candidates).join(candidates, "doc_id")
            windows = store(
                map_slices(candidate_docs, self._list_windows, _SPANS_SCHEMA)
            )
            spans = doc_hashes.select("doc_id", "spans").union(windows)
            occurrences = spans.select("doc_id", explode("spans").alias("span"))
            shared_spans = store(
                occurrences.groupBy("span")
                .agg(F.min("doc_id").alias("first_id"), count("*").alias("holders"))
                .filter("holders > 1")
                .drop("holders")
            )
            duplicate_spans = lookup(
                occurrences,
                shared_spans,
                "span",
                condition=col("doc_id") > col("first_id"),
            )
            duplicate_stretches = stretches.filter("repeated").select("doc_id", "span")
            duplicates = materialize(
                _collect_spans_by_document(
                    duplicate_spans.drop("first_id").unionByName(duplicate_stretches),
                    "seen",
                )
            )
        return map_slices(
            docs.join(duplicates, "doc_id", "left"), self._rewrite, _RESULT_SCHEMA
        )

    def _list_spans(self, batch: pa.RecordBatch) -> Columns:
        sentences = _Sentences.of(TextBytes.of(batch["text"], b"\n"))
        spans = self._spans(sentences)
        stretches, anchors = self._stretches(sentences.words)
        is_first = ~stretches.repeats_within_text()
        return {
            "doc_id": batch["doc_id"],
            "spans": spans.per_text(
                spans.hashes, ~spans.repeats_within_text(), len(batch)
            ),
            "stretches": stretches.per_text(stretches.hashes, is_first, len(batch)),
            "anchors": stretches.per_text(anchors, is_first, len(batch)),
        }

    def _list_windows(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"], NON_SPACE)
        stretches, _ = self._stretches(words)
        is_candidate = stretches.listed_in(batch["unsure"])
        window_counts = stretches.ends - stretches.starts - self.window_words + 1
        starts = ranges(stretches.starts[is_candidate], window_counts[is_candidate])
        windows = _Spans.of(words, starts, starts + self.window_words)
        hashes = windows.per_text(
            windows.hashes, ~windows.repeats_within_text(), len(batch)
        )
        return {"doc_id": batch["doc_id"], "spans": hashes}

    def _rewrite(self, batch: pa.RecordBatch) -> Columns:
        texts = TextBytes.of(batch["text"], b"\n")
        sentences = _Sentences.of(texts)
        duplicate_mask = self._repeated_words(sentences, batch["seen"])

        removed_ranges = _get_byte_ranges(
            sentences.words, duplicate_mask, texts.offsets
        )
        output_texts = batch["text"].cast(pa.binary()).to_pylist()
        output_texts = [
            _remove_byte_ranges(text, byte_ranges) if byte_ranges else text
            for text, byte_ranges in zip(output_texts, removed_ranges)
        ]
        removed_prefix_sums = lengths_to_offsets(duplicate_mask)
        fully_removed = np.diff(removed_prefix_sums[sentences.first_words]) == np.diff(
            sentences.first_words
        )
        return {
            "doc_id": batch["doc_id"],
            "text": pa.array(output_texts, pa.binary()).view(pa.string()),
            "n_sentences": np.diff(sentences.bounds),
            "n_removed_sentences": np.bincount(
                sentences.texts[fully_removed], minlength=len(batch)
            ),
            "n_removed_words": np.diff(removed_prefix_sums[sentences.words.bounds]),
            "removed": removed_ranges,
        }

    def _repeated_words(
        self, sentences: _Sentences, duplicate_hashes: pa.ListArray
    ) -> np.ndarray:
        """Return a mask of the words covered by a later occurrence of a span, stretch or window."""
        words = sentences.words
        starts = self._window_starts(words)
        windows = _Spans.of(words, starts, starts + self.window_words)
        stretches, _ = self._stretches(words)
        coverage_deltas = np.zeros(len(words.hashes) + 1, np.int64)
        for spans in (self._spans(sentences), stretches, windows):
            is_duplicate = spans.repeats_within_text() | spans.listed_in(
                duplicate_hashes
            )
            coverage_deltas += np.bincount(
                spans.starts[is_duplicate], minlength=len(coverage_deltas)
            )
            coverage_deltas -= np.bincount(
                spans.ends[is_duplicate], minlength=len(coverage_deltas)
            )
        return np.cumsum(coverage_deltas[:-1]) > 0

    def _window_starts(self, words: Words) -> np.ndarray:
        window_counts = np.maximum(np.diff(words.bounds) - self.window_words + 1, 0)
        return ranges(words.bounds[:-1], window_counts)

    def _stretches(self, words: Words) -> tuple[_Spans, np.ndarray]:
        """Group consecutive windows by anchor and return the stretches and their anchors."""
        # Shorter anchors match by chance, while longer ones produce more stretches. The length
        # only affects performance, not results.
        anchor_words = max(self.window_words // 4, 1)
        starts = self._window_starts(words)
        ngram_hashes, _ = words.windows(anchor_words)
        anchors = _sliding_minima(ngram_hashes, self.window_words - anchor_words + 1)[
            starts
        ]
        is_continuation = np.zeros(len(starts) + 1, bool)
        is_continuation[1:-1] = anchors[1:] == anchors[:-1]
        is_continuation[np.searchsorted(starts, words.bounds)] = False
        is_first = ~is_continuation[:-1]
        is_last = ~is_continuation[1:]
        return (
            _Spans.of(words, starts[is_first], starts[is_last] + self.window_words),
            anchors[is_first],
        )

    def _spans(self, sentences: _Sentences) -> _Spans:
        """Return the shortest qualifying spans that start or end at each sentence."""
        word_offsets = sentences.first_words
        indices = np.arange(len(sentences.texts))

        def find_span_ends(n_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets[:-1] + n_words)

        def find_span_starts(n_words: int) -> np.ndarray:
            return (
                np.searchsorted(word_offsets, word_offsets[1:] - n_words, "right") - 1
            )

        ends = np.maximum(indices + self.sentences, find_span_ends(self.min_words))
        ends = np.minimum(ends, find_span_ends(self.enough_words))
        starts = np.minimum(
            indices + 1 - self.sentences, find_span_starts(self.min_words)
        )
        starts = np.maximum(starts, find_span_starts(self.enough_words))
        forward_mask = ends <= sentences.bounds[sentences.texts + 1]
        backward_mask = (starts >= sentences.bounds[sentences.texts]) & (
            ends[starts] != indices + 1
        )
        starts = np.concatenate([indices[forward_mask], starts[backward_mask]])
        ends = np.concatenate([ends[forward_mask], indices[backward_mask] + 1])
        order = np.argsort(starts, kind="stable")
        return _Spans.of(
            sentences.words, word_offsets[starts[order]], word_offsets[ends[order]]
        )


def _match_stretches(doc_hashes: DataFrame, store: Store) -> DataFrame:
    """Return the stretches that are full duplicates (`repeated`) or need window-level comparison.

    The first stretch for an anchor needs window-level comparison if any other stretch with that
    anchor differs from it. Its windows then also represent those of its later copies.
    """
    pairs = inline(arrays_zip("anchors", "stretches")).alias("anchor", "span")
    occurrences = doc_hashes.filter("doc_id IS NOT NULL").select("doc_id", pairs)
    shared_anchors = store(
        occurrences.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            min_by("span", "doc_id").alias("first_span"),
            (F.min("span") != F.max("span")).alias("varies"),
        )
        .filter("last_id > first_id")
        .drop("last_id")
    )
    is_duplicate = (col("doc_id") > col("first_id")) & (
        col("span") == col("first_span")
    )
    matched = lookup(
        occurrences, shared_anchors, "anchor", condition=is_duplicate | col("varies")
    )
    return matched.select("doc_id", "span", is_duplicate.alias("repeated"))


def _collect_spans_by_document(occurrences: DataFrame, output_col: str) -> DataFrame:
    return occurrences.groupBy("doc_id").agg(collect_set("span").alias(output_col))


@dataclass(frozen=True)
class _Sentences:
    """Sentence boundaries for a batch of texts.

    Sentence `i` belongs to text `texts[i]` and covers words `first_words[i]:first_words[i + 1]`.
    """

    words: Words
    first_words: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBytes) -> _Sentences:
        words = Words.within(texts, NON_SPACE)
        data = np.frombuffer(texts.data, np.uint8)
        has_closer = np.isin(data[words.ends - 1], _CLOSERS)
        is_sentence_start = np.concatenate(
            [[True], np.isin(data[words.ends - 1 - has_closer], _STOPS)]
        )
        is_sentence_start[
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
        ] = True
        first_words = np.flatnonzero(is_sentence_start)
        bounds = np.searchsorted(first_words, words.bounds)
        text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        return cls(words, first_words, text_indices, bounds)


@dataclass(frozen=True)
class _Spans:
    """Word spans in document order, each with a text index, start and end word index, and hash."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: Words, starts: np.ndarray, ends: np.ndarray) -> _Spans:
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        return cls(
            text_indices,
            starts,
            ends,
            hash_spans(words.hashes, starts, ends).view(np.int64),
        )

    def per_text(
        self, values: np.ndarray, mask: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Group the span values selected by `mask` into one list per text."""
        counts = np.bincount(self.texts[mask], minlength=n_texts)
        return build_list_array(values[mask], lengths_to_offsets(counts))

    def repeats_within_text(self) -> np.ndarray:
        is_duplicate = np.ones(len(self.hashes), bool)
        is_duplicate[np.unique(self.hashes + self.texts, return_index=True)[1]] = False
        return is_duplicate

    def listed_in(self, hash_lists: pa.ListArray) -> np.ndarray:
        """Return a mask of the spans whose hash appears in the list for their text."""
        text_indices = np.repeat(
            np.arange(len(hash_lists)),
            hash_lists.value_lengths().fill_null(0).to_numpy(),
        )
        return np.isin(
            self.hashes + self.texts, hash_lists.flatten().to_numpy() + text_indices
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _get_byte_ranges(
    words: Words, mask: np.ndarray, offsets: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the byte ranges of the contiguous runs of words selected by `mask`."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[words.bounds] = False
    first_words = np.flatnonzero(mask & ~is_continuation[:-1])
    last_words = np.flatnonzero(mask & ~is_continuation[1:])
    text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
    starts = words.starts[first_words] - offsets[text_indices]
    ends = words.ends[last_words] - offsets[text_indices]
    byte_ranges = [[] for _ in offsets[1:]]
    for text_index, start, end in zip(
        text_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        byte_ranges[text_index].append((start, end))
    return byte_ranges


def _remove_byte_ranges(text: bytes, byte_ranges: list[tuple[int, int]]) -> bytes:
    """Remove each byte range, keeping the whitespace on whichever side has more line breaks."""
    starts, ends = zip(*byte_ranges)
    fragments = [
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    ]
    output_parts, trailing_space = [], None
    for fragment in fragments:
        if stripped := fragment.strip():
            leading_space = fragment[: len(fragment) - len(fragment.lstrip())]
            if output_parts:
                output_parts.append(
                    max(
                        trailing_space,
                        leading_space,
                        key=lambda space: space.count(b"\n"),
                    )
                )
            output_parts.append(stripped)
            trailing_space = fragment[len(fragment.rstrip()) :]
    return b"".join(output_parts)
