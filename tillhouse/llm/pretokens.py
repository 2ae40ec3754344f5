"""Cached per-word encoding for byte-level vocabularies that pre-tokenize with :data:`SPLIT_PATTERN`."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import make_list_array
from tillhouse.llm.texts import Texts

# Pre-tokenization regex used by the public GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Most chunks are a single word of Latin-1 letters, which is one pre-token and needs no further splitting.
LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")

ENCODING_SLICE_BYTES = 2 * 2**20

_BLANK, _MARK = 1, 2
_CACHE_ENTRY_BYTES = 120


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class CachingEncoder:
    """Encoder that splits texts at guaranteed pre-token boundaries and calls ``encode_chunks`` on cache misses only.

    ``encode_chunks`` must return each chunk's token ids as packed 32-bit integers. The pattern never matches or looks
    ahead across a transition from non-whitespace to whitespace or from a letter to punctuation, so encoding the chunks
    separately produces exactly the same ids as encoding the whole text.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[bytes]], list[bytes]],
        cache_bytes: int = 80 * 2**20,
    ):
        self._encode_chunks = encode_chunks
        self._known = {}
        self._free = cache_bytes
        self._kinds, self._cut_before = _build_boundary_tables()

    def encode(self, column: pa.Array) -> pa.ListArray:
        texts = Texts.of(column)
        boundaries = self._cuts(texts)
        chunks = texts.cut_at(boundaries).dictionary_encode()
        ids = Texts.of(
            self._ids_of(chunks.dictionary.to_numpy(zero_copy_only=False)).take(
                chunks.indices
            )
        )
        return make_list_array(
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
            ids.data.view(np.int32),
        )

    def _ids_of(self, chunks: np.ndarray) -> pa.Array:
        """Return each chunk's ids, caching up to ``cache_bytes``. Frequent words appear long before the cache fills."""
        cached_ids = pa.array(list(map(self._known.get, chunks)), pa.large_binary())
        cache_misses = chunks[
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        ].tolist()
        new_ids = self._encode_chunks(cache_misses)
        if (
            n_bytes := _CACHE_ENTRY_BYTES * len(cache_misses)
            + sum(map(len, cache_misses + new_ids))
        ) <= self._free:
            self._known.update(zip(cache_misses, new_ids))
            self._free -= n_bytes
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(new_ids, pa.large_binary())
        )

    def _cuts(self, texts: Texts) -> np.ndarray:
        indices = np.flatnonzero(texts.data[2:] < ord("0"))
        byte_pairs = texts.data.take(indices).astype(np.uint16) << 8 | texts.data[
            1:
        ].take(indices)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[2:][indices] = (
            self._cut_before.take(byte_pairs)
            & self._kinds.take(texts.data[2:].take(indices))
        ) > 0
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each byte's class and the classes that always start a pre-token after each byte pair."""
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(b" \t\r\n")] = _BLANK
    byte_classes[ord("!") : ord("0")] = _MARK
    boundary_masks = np.full((256, 256), _BLANK, np.uint8)
    letters = (char for char in map(chr, range(0x500)) if char.isalpha())
    whitespace = (char for char in map(chr, range(0x3001)) if char.isspace())
    for chars, class_mask in ((letters, _BLANK | _MARK), (whitespace, 0)):
        for *leading_bytes, last_byte in map(str.encode, chars):
            boundary_masks[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = class_mask
    return byte_classes, boundary_masks.ravel()
