"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables that flag which of the 256 byte values are word characters.
NON_SPACE = bytes(not (value == 0x20 or 0x09 <= value <= 0x0D) for value in range(256))
ALPHANUMERIC = bytes(value > 0x7F or chr(value).isalnum() for value in range(256))

# An odd base for polynomial hashes, and the multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class TextBytes:
    """Texts in one contiguous UTF-8 buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terminator: bytes = b"") -> TextBytes:
        """Concatenate texts, appending `terminator` to each. Nulls are treated as empty."""
        joined = texts.cast(pa.large_binary()).fill_null(b"")
        if terminator:
            empty, separator = (
                pa.scalar(part, pa.large_binary()) for part in (b"", terminator)
            )
            joined = pc.binary_join_element_wise(joined, empty, separator)
        _, offsets, data = joined.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(joined) + 1, 8 * joined.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text `i` spans words `bounds[i]:bounds[i + 1]`.

    `starts` and `ends` are byte offsets. Hashes are case-insensitive for ASCII letters.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        return cls.within(TextBytes.of(texts, b"\n"), word_bytes)

    @classmethod
    def within(cls, texts: TextBytes, word_bytes: bytes) -> Words:
        """Tokenize into maximal runs of `word_bytes`. Each text must end with a non-word byte."""
        is_word_byte = np.frombuffer(texts.data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        hashes = _hash_words(texts.data.lower(), starts, ends - starts)
        return cls(starts, ends, hashes, np.searchsorted(starts, texts.offsets))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the window of `length` words starting at each word.

        Returns the hashes and a mask of the windows that lie within a single text.
        """
        padded = np.concatenate([self.hashes, np.zeros(length, np.uint64)])
        hashes = self.hashes.copy()
        for offset in range(1, length):
            hashes *= np.uint64(_HASH_BASE)
            hashes += padded[offset : offset + len(hashes)]
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return hashes, np.arange(length, len(hashes) + length) <= text_ends


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent hash of each span `hashes[start:end]`."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)`."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized eight-byte chunks. The rare long words are hashed individually."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _mix(hashes + lengths.view(np.uint64) * np.uint64(_HASH_BASE))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        hashes[pending] = _mix(hashes[pending] ^ chunk)
        pending = pending[bytes_left > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
