"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word has a selector in its top four bits that defines the layout of its 60-bit payload.
Words never span blocks of `BLOCK_IDS` ids, and every block's offset is stored. This allows blocks
to be decoded independently and packed together using vectorized operations.

A single large id would increase the bit width of every id in its word. Ids at or above `ESCAPE` are
therefore packed as `ESCAPE`, with the excess stored in an escape array with its own block offsets.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Ids per word and bits per id, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 1024
ESCAPE = (1 << 15) - 1

# Header fields: id count, word count, escape count and bytes per escape.
_HEADER = struct.Struct("<4Q")
_SELECTOR_SHIFT = np.uint64(60)


@dataclass(frozen=True)
class PackedIds:
    """Packed unsigned 32-bit ids. Each offset array has one entry per block plus an end offset."""

    count: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray) -> PackedIds:
        escape_indices = np.flatnonzero(ids >= ESCAPE)
        escapes = ids[escape_indices] - ESCAPE
        values = np.minimum(ids, ESCAPE).astype(np.uint16)
        selectors = _find_densest_selectors(values)
        word_starts = _find_word_starts(selectors)
        selectors = selectors[word_starts]
        words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
        for selector, indices in _group_by_selector(selectors):
            offsets = word_starts[indices]
            payload = np.zeros(len(indices), np.uint64)
            for slot in range(COUNTS[selector]):
                shift = np.uint64(slot * WIDTHS[selector])
                payload |= values[offsets + slot].astype(np.uint64) << shift
            words[indices] |= payload
        block_starts = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
        return cls(
            len(ids),
            np.searchsorted(word_starts, block_starts),
            np.searchsorted(escape_indices, block_starts),
            words,
            escapes.astype("<u2" if escapes.max(initial=0) < 1 << 16 else "<u4"),
        )

    def unpack(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the ids at positions `[start, end)`, decoding only the blocks containing them."""
        end = self.count if end is None else end
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
        counts = COUNTS[selectors]
        word_starts = np.cumsum(counts) - counts
        ids = np.zeros(counts.sum(), np.uint32)
        for selector, indices in _group_by_selector(selectors):
            offsets = word_starts[indices]
            payload = words[indices]
            width = int(WIDTHS[selector])
            for slot in range(COUNTS[selector]):
                ids[offsets + slot] = payload & np.uint64((1 << width) - 1)
                payload >>= np.uint64(width)
        ids[ids == ESCAPE] += self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]

    def to_bytes(self) -> bytes:
        """Serialize the header, both offset arrays, words and escapes as little-endian bytes."""
        header = _HEADER.pack(
            self.count, len(self.words), len(self.escapes), self.escapes.itemsize
        )
        offsets = np.concatenate([self.word_offsets, self.escape_offsets]).astype("<u4")
        return b"".join([header, offsets, self.words.astype("<u8"), self.escapes])

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> PackedIds:
        num_ids, num_words, num_escapes, escape_bytes = _HEADER.unpack_from(data)
        num_offsets = -(-num_ids // BLOCK_IDS) + 1
        layout = [
            (4, num_offsets),
            (4, num_offsets),
            (8, num_words),
            (escape_bytes, num_escapes),
        ]
        sections, offset = [], _HEADER.size
        for item_bytes, num_items in layout:
            sections.append(np.frombuffer(data, f"<u{item_bytes}", num_items, offset))
            offset += item_bytes * num_items
        return cls(num_ids, *sections)


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position within its block."""
    remaining_in_block = np.resize(
        np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), len(values)
    )
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max = values
    for selector in range(len(COUNTS) - 2, -1, -1):
        count_delta = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-count_delta], window_max[count_delta:])
        fits_width = window_max <= min((1 << int(WIDTHS[selector])) - 1, ESCAPE)
        fits = fits_width & (
            remaining_in_block[: len(window_max)] >= int(COUNTS[selector])
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find each word's start position, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_word_start)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping zero-run selectors because they have no payload."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    )
    return [
        (selector, np.flatnonzero(selectors == selector)) for selector in used_selectors
    ]
