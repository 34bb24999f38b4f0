"""Encode batches of texts as token ids with the `tokenizers` library.

Byte-level BPE never merges across certain boundaries, such as the space after a word. Texts are
split at these boundaries, and each distinct piece is encoded once and cached per worker process.
This produces the same ids several times faster. Other tokenizer types receive unsplit texts.
"""

import json
from array import array
from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tempolake.llm.words import TextBytes

# Size limit for a worker's piece cache. When exceeded, the newest half of the entries is evicted.
MEMORY_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 256
_PIECE_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})


def _build_byte_mask(byte_values) -> bytes:
    return bytes(value in byte_values for value in range(256))


_BLANKS = _build_byte_mask(b" \n")
_VISIBLE = _build_byte_mask(range(0x21, 0x7F))
# Lead bytes of the two-byte UTF-8 ranges that contain no whitespace characters.
_VISIBLE_LEADS = _build_byte_mask(range(0xC3, 0xE0))
_LETTERS = _build_byte_mask(ascii_letters.encode())


class TextEncoder:
    """A tokenizer loaded from JSON that encodes without padding, truncation or adding special ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self._piecewise = _can_split_at_words(config)
        reserved_chars = "".join(token["content"] for token in config["added_tokens"])
        self._marks = _build_byte_mask(
            {ord(char) for char in punctuation if char not in reserved_chars}
        )
        self._known = _PIECE_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Null texts produce no ids."""
        text_bytes = TextBytes.of(texts)
        split_offsets = (
            self._cuts(text_bytes) if self._piecewise else np.unique(text_bytes.offsets)
        )
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(text_bytes.data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        token_ids = TextBytes.of(self._ids_of(pieces.dictionary).take(pieces.indices))
        token_offsets = (
            token_ids.offsets[np.searchsorted(split_offsets, text_bytes.offsets)] // 4
        )
        return np.frombuffer(token_ids.data, np.uint32), token_offsets

    def _cuts(self, texts: TextBytes) -> np.ndarray:
        """Return the byte offsets at which texts can safely be split.

        These are text boundaries, spaces or newlines after a visible character, and punctuation
        after a letter.
        """

        def match_bytes(byte_mask: bytes) -> np.ndarray:
            return np.frombuffer(texts.data.translate(byte_mask), np.bool_)

        is_whitespace = match_bytes(_BLANKS)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = is_whitespace[1:] & match_bytes(_VISIBLE)[:-1]
        is_boundary[2:-1] |= is_whitespace[2:] & match_bytes(_VISIBLE_LEADS)[:-2]
        is_boundary[1:-1] |= match_bytes(self._marks)[1:] & match_bytes(_LETTERS)[:-1]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece as bytes, encoding only cache misses."""
        cache_hits = self._known.filter(pc.is_in(self._known["piece"], distinct_pieces))
        cache_misses = distinct_pieces.filter(
            pc.invert(pc.is_in(distinct_pieces, cache_hits["piece"]))
        )
        new_entries = pa.table(
            [cache_misses, self._encoded(cache_misses.to_pylist())],
            schema=_PIECE_CACHE_SCHEMA,
        )
        self._known = pa.concat_tables([self._known, new_entries])
        while self._known.nbytes > MEMORY_BYTES:
            self._known = self._known.take(np.arange(len(self._known) // 2))
        entries = pa.concat_tables([cache_hits, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_pieces, entries["piece"]))
        )

    def _encoded(self, pieces: list[bytes]) -> list[bytes]:
        texts = [piece.decode(errors="replace") for piece in pieces]
        token_ids = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return token_ids


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """Return the process-wide encoder, so that tasks share its piece cache."""
    return TextEncoder(tokenizer_json)


def _can_split_at_words(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE whose added tokens cannot span a split."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _has_whitespace(token)
            for token in config["added_tokens"]
        )
    )


def _has_whitespace(token: dict) -> bool:
    return any(character.isspace() for character in token["content"])
