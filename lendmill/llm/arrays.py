"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    positions = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == values, positions, -1)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of items whose total size is at most ``limit``.

    An item that exceeds the limit gets its own slice.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer and its standard constants."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def pack_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 (7 bits per byte), returning bytes and offsets."""
    lengths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    offsets = lengths_to_offsets(lengths)
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        packed[positions] = (
            values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return packed, offsets


def unpack_varints(packed: np.ndarray) -> np.ndarray:
    """Decode the LEB128 bytes produced by ``pack_varints``."""
    starts = np.concatenate(([0], np.flatnonzero(packed <= 0x7F) + 1))[:-1]
    values = (packed[starts] & 0x7F).astype(np.int64)
    pending = np.flatnonzero(packed[starts] > 0x7F)
    byte_index = 1
    while len(pending):
        next_bytes = packed[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 0x7F).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 0x7F]
        byte_index = byte_index + 1
    return values
