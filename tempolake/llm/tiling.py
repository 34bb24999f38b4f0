"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Rolling hash modulus (a Mersenne prime) and base. Matches are verified, so collisions are safe.
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least `min_match` tokens.

    Ties are broken by earliest position in the pattern, then in the text. `None` represents a gap
    in the text that no tile can cross. The search length starts high, where matches are rare, and
    is halved whenever no match of that length remains.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min(len(pattern), len(text)) // 2, min_match)
    while True:
        matches = list(_find_maximal_matches(pattern, text, search_length))
        if not matches:
            if search_length == min_match:
                return sorted(tiles)
            search_length = max(search_length // 2, min_match)
        matches.sort(key=lambda match: (-match.length, match))
        # Defer shorter matches to the next scan: an overlapped match's remainder may be longer.
        overlapped_length = 0
        for tile in matches:
            if tile.length < overlapped_length:
                break
            pattern_slice = slice(tile.pattern_start, tile.pattern_start + tile.length)
            text_slice = slice(tile.text_start, tile.text_start + tile.length)
            if None in pattern[pattern_slice] or None in text[text_slice]:
                overlapped_length = tile.length
            else:
                pattern[pattern_slice] = text[text_slice] = [None] * tile.length
                tiles.append(tile)


def _find_maximal_matches(
    pattern: list, text: list, search_length: int
) -> Iterator[Tile]:
    """Yield the unmarked matches of at least `search_length` tokens that cannot be extended."""
    starts_by_hash = defaultdict(list)
    for pattern_start, hash_value in _rolling_hashes(pattern, search_length):
        starts_by_hash[hash_value].append(pattern_start)
    if not starts_by_hash:
        return
    for text_start, hash_value in _rolling_hashes(text, search_length):
        prev_token = text[text_start - 1] if text_start else None
        for pattern_start in starts_by_hash.get(hash_value, ()):
            if (
                pattern_start
                and prev_token is not None
                and pattern[pattern_start - 1] == prev_token
            ):
                continue
            length = _common_prefix_length(pattern, pattern_start, text, text_start)
            if length >= search_length:
                yield Tile(pattern_start, text_start, length)


def _common_prefix_length(
    pattern: list, pattern_start: int, text: list, text_start: int
) -> int:
    max_length = min(len(pattern) - pattern_start, len(text) - text_start)
    for length in range(max_length):
        token = pattern[pattern_start + length]
        if token is None or token != text[text_start + length]:
            return length
    return max_length


def _rolling_hashes(tokens: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of each window of `length` unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    hash_value = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _BASE
            + token
            - (
                tokens[position - length] * outgoing_weight
                if run_length > length
                else 0
            )
        )
        hash_value %= _MODULUS
        if run_length >= length:
            yield position - length + 1, hash_value
