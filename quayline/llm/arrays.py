"""NumPy utilities for ragged arrays, represented as flat values and row offsets."""

from itertools import chain

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def scale(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes to ``range(size)`` using their upper 32 bits, which preserves their order."""
    return ((hashes >> 32) * np.asarray(size, np.uint64) >> 32).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` across all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, modulo 2**64."""
    return np.diff(lengths_to_offsets(values.astype(np.int64, copy=False))[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_first_occurrences(columns: list[np.ndarray], seed: int = 0) -> np.ndarray:
    """For each row of the given 64-bit columns, return the index of the first row with the same values.

    Candidates come from a single sort of the hashes, with the row index packed into the low bits. The values
    are then compared, and the few rows with hash collisions are retried with a new seed.
    """
    rows = np.arange(len(columns[0]))
    multiplier = mix(np.array([seed])) | 1
    hashes = np.zeros(len(rows), np.uint64)
    for column in columns:
        hashes = (hashes + column.view(np.uint64)) * multiplier
    index_bits = len(rows).bit_length()
    sorted_keys = np.sort(hashes.view(np.int64) >> index_bits << index_bits | rows)
    order = sorted_keys & (2**index_bits - 1)
    offsets = run_offsets(sorted_keys >> index_bits)
    first_indices = np.empty_like(rows)
    first_indices[order] = np.repeat(order[offsets[:-1]], np.diff(offsets))

    candidates = np.flatnonzero(first_indices != rows)
    collisions = candidates[
        np.any(
            [
                column[candidates] != column[first_indices[candidates]]
                for column in columns
            ],
            axis=0,
        )
    ]
    if len(collisions):
        first_indices[collisions] = collisions[
            find_first_occurrences([column[collisions] for column in columns], seed + 1)
        ]
    return first_indices


def flatten_lists(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings, along with their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_list(strings: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, which is several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()
