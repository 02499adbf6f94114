"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from pennyloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    unpack_binary_array,
    mix64,
    sizes_to_offsets,
    ranges,
)

SPACE = ord(" ")

# Tokenization tables for ``bytes.translate``. Any byte mapped to a space is a delimiter.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_WHITESPACE_TO_SPACE = WHITESPACE_TO_SPACE.lower()
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored contiguously in ``data``, with one space after each word.

    Word ``i`` starts at byte ``bounds[i]``, and text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize UTF-8 texts using one of the translation tables above. Texts must not be null."""
        rows = texts.to_pylist()
        data = np.frombuffer(
            b" ".join([*rows, b""]).translate(translation_table), np.uint8
        )
        is_extra_space = data == SPACE
        is_extra_space[1:] &= data[:-1] == SPACE
        text_starts = sizes_to_offsets(
            np.array([len(row) + 1 for row in rows], np.int64)
        )
        text_starts -= np.searchsorted(np.flatnonzero(is_extra_space), text_starts)
        data = data[~is_extra_space]
        bounds = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(data, bounds, np.searchsorted(bounds, text_starts))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array, including their trailing spaces."""
        return to_binary_array(self.data, self.bounds)

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Dictionary-encode the words, returning the unique words as a single text and each word's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        offsets = np.array([0, len(encoded.dictionary)])
        return (
            Words(*unpack_binary_array(encoded.dictionary), offsets),
            encoded.indices.to_numpy(),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        windows = sliding_uint64(self.data)
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds)
        hashes = mix64(windows[starts] & PREFIX_BYTE_MASKS.take(sizes, mode="clip"))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    windows[starts[pending] + offset]
                    & PREFIX_BYTE_MASKS.take(bytes_left, mode="clip")
                )
            )
            pending = pending[bytes_left > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.phrases(pending, pending + 1)), np.uint64
        )
        return hashes

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of all ``length``-word shingles, and the count per text.

        A text with fewer than ``length`` words yields one shingle, or none if it has no words.
        """
        shingle_counts = np.maximum(
            self.counts - length + 1, np.minimum(self.counts, 1)
        )
        starts = ranges(self.offsets[:-1], shingle_counts)
        return (
            starts,
            starts + np.repeat(np.minimum(self.counts, length), shingle_counts),
            shingle_counts,
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        data = self.data.tobytes()
        byte_starts = self.bounds[starts].tolist()
        byte_stops = (self.bounds[ends] - 1).tolist()
        return [
            data[start:stop]
            for start, stop in zip(byte_starts, byte_stops, strict=True)
        ]

    def phrase_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the words in each ``[start, end)`` range."""
        hashes = np.zeros(len(starts), np.uint64)
        lengths = ends - starts
        for offset in range(lengths.max(initial=0)):
            np.copyto(
                hashes,
                hashes * GOLDEN_GAMMA + self.hashes[offset:].take(starts, mode="clip"),
                where=lengths > offset,
            )
        return mix64(hashes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset of ``data`` as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
