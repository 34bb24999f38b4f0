"""Task-local helpers for the Jaccard join: shingling, prefix selection and set overlap."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tempolake.llm.words import NON_SPACE, Words, ranges

EMPTY_SHINGLES = np.empty(0, np.int64)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    words = Words.of(texts, NON_SPACE)
    hashes = words.windows(shingle_words)[0].view(np.int64)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            sets.append(
                _deduplicate_sorted(np.sort(hashes[start : end - shingle_words + 1]))
            )
        elif end > start:
            sets.append(
                np.frombuffer(xxhash.xxh3_64_digest(words.hashes[start:end]), np.int64)
            )
        else:
            sets.append(EMPTY_SHINGLES)
    return sets


def fingerprint(shingles: np.ndarray) -> str:
    return xxhash.xxh3_128_hexdigest(shingles)


def count_repeated_shingles(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that occur in more than one set, and their document frequencies."""
    shingles = np.sort(np.concatenate([EMPTY_SHINGLES, *sets]))
    repeated, duplicate_counts = np.unique(
        shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
    )
    return repeated, duplicate_counts + 1


@dataclass(frozen=True)
class ShingleOrder:
    """A global shingle ordering by ascending frequency (0 unless in `common`), then by hash."""

    common: np.ndarray
    counts: np.ndarray

    def first(
        self, shingles: np.ndarray, prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's prefix shingles and their counts, using 0 for those not in `common`."""
        if not len(self.common):
            return shingles[:prefix_length], np.zeros(prefix_length, np.int64)
        # The lowest hashes usually include enough rare shingles to avoid looking up the full set.
        for candidates in (shingles[: prefix_length + prefix_length // 2], shingles):
            indices = np.searchsorted(self.common, candidates) % len(self.common)
            counts = self.counts[indices] * (self.common[indices] == candidates)
            if len(counts) - np.count_nonzero(counts) >= prefix_length:
                break
        prefix_indices = np.argsort(counts, kind="stable")[:prefix_length]
        return candidates[prefix_indices], counts[prefix_indices]


def extra_cost_of_subsets(counts: np.ndarray) -> int:
    """Estimate the extra postings scanned when probing a prefix by pairs instead of by shingles.

    Shingles within a text are highly correlated: most sets that contain one also contain its
    neighbours. A pair's posting list is therefore assumed to be as long as its rarer shingle's.
    """
    num_later_shingles = np.arange(len(counts))[::-1]
    return int(np.maximum(counts, 1) @ (num_later_shingles - 1))


def find_similar_sets(
    sets: Sequence[np.ndarray],
    num_probes: int,
    threshold: Fraction,
    spanning_only: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield the index pairs and exact Jaccard similarities of sets that meet `threshold`.

    The first `num_probes` sets are compared with the rest, or with each other if no sets remain.
    Each probe scans the posting lists of all its shingles to compute intersection sizes. With
    `spanning_only`, edges between sets already in the same connected component are skipped.
    """
    first_indexed = num_probes if num_probes < len(sets) else 0
    sizes = np.array([len(shingles) for shingles in sets])
    index_keys = np.concatenate(sets[first_indexed:])
    order = np.argsort(index_keys, kind="stable")
    postings = np.repeat(np.arange(first_indexed, len(sets)), sizes[first_indexed:])[
        order
    ]
    index_keys = index_keys[order]
    components = np.arange(len(sets))
    for probe in range(num_probes):
        starts = np.searchsorted(index_keys, sets[probe])
        hits = postings[
            ranges(starts, np.searchsorted(index_keys, sets[probe], "right") - starts)
        ]
        overlaps = np.bincount(hits, minlength=len(sets))
        union_sizes = sizes + sizes[probe] - overlaps
        matches = np.flatnonzero(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        matches = matches[(matches > probe) & (overlaps[matches] > 0)]
        if spanning_only and len(matches):
            matches = matches[components[matches] != components[probe]]
            merged_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, merged_components)] = components[probe]
            matches = matches[first_indices]
        for match in matches.tolist():
            yield probe, match, overlaps[match] / union_sizes[match]


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
