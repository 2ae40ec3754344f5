"""Texts and their words in a contiguous byte buffer, so that tasks can process them without looping over rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
)

_HASH_BATCH_SIZE = 2**13
_SPACE = ord(" ")
# Translation table: lowercases A-Z, keeps digits, a-z and non-ASCII bytes, and maps all other bytes to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class Texts:
    """A batch of texts in which row ``i`` is ``raw[offsets[i]:offsets[i + 1]]``. Nulls are treated as empty.

    ``data`` is a uint8 view of the buffer, and ``octets`` is a uint64 view of the eight bytes starting at each offset.
    """

    def __init__(self, raw: bytes, offsets: np.ndarray):
        self.raw = raw + bytes(8)
        self.offsets = offsets
        self.data = np.frombuffer(self.raw, np.uint8, len(raw))
        self.octets = np.ndarray(len(raw) + 1, "<u8", self.raw, strides=1)

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return (
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )

    def cut_at(self, offsets: np.ndarray) -> pa.Array:
        """Return the byte ranges between consecutive offsets as a zero-copy Arrow array."""
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int64, copy=False)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of all bytes in each range. Ranges must not be empty."""
        hashes = self._hash_octets(starts, ends)
        long_ranges = np.flatnonzero(ends - starts > 8)
        for indices in np.array_split(
            long_ranges, len(long_ranges) // _HASH_BATCH_SIZE + 1
        ):
            n_extra_chunks = (ends[indices] - starts[indices] - 1) >> 3
            positions = np.repeat(starts[indices], n_extra_chunks) + 8 * expand_ranges(
                1, n_extra_chunks
            )
            chunk_hashes = self._hash_octets(
                positions, np.repeat(ends[indices], n_extra_chunks)
            )
            hashes[indices] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
            )
        return hashes

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each row with the given byte ranges removed. Ranges must be sorted, disjoint and not span rows."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        remaining = Texts(
            b"".join(self.slices(boundaries[::2], boundaries[1::2])),
            self.offsets - removed_before,
        )
        return remaining.cut_at(remaining.offsets).cast(pa.binary())

    def _hash_octets(self, positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining_bytes = (ends - positions).astype(np.uint64)
        excess_bits = (8 - np.minimum(remaining_bytes, 8)) << 3
        return mix64(
            (self.octets[positions] << excess_bits) + remaining_bytes * GOLDEN_RATIO_64
        )


class Words:
    """The words in a batch of texts: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    ``starts`` and ``ends`` are byte offsets. Row ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Texts):
        self.lowered = Texts(
            texts.raw[: len(texts.data)].translate(_WORD_BYTES), texts.offsets
        )
        is_word_byte = self.lowered.data != _SPACE
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        return self.lowered.hashes(self.starts, self.ends)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as positive integers. Two words share an id only if they are equal."""
        segments = self.lowered.cut_at(
            np.concatenate([[0], np.column_stack([self.starts, self.ends]).ravel()])
        )
        return segments.dictionary_encode().indices.to_numpy()[1::2] + 1

    def phrases(self, word_indices: np.ndarray, length: int) -> Iterator[bytes]:
        """Yield the n-gram of ``length`` words starting at each of ``word_indices``, joined by single spaces."""
        spans = self.lowered.slices(
            self.starts[word_indices], self.ends[word_indices + length - 1]
        )
        return (b" ".join(span.split()) for span in spans)
