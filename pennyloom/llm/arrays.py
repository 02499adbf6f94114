"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat buffer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy Arrow binary array, split into rows at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's flat byte buffer and the row offsets into it."""
    array = array.cast(pa.large_binary())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(array.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_list_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened elements and row sizes. Null rows are treated as empty."""
    return array.flatten().to_numpy(), array.value_lengths().fill_null(0).to_numpy()
