"""NumPy utilities for hashes, sliding windows and ragged arrays.

A ragged array is stored as flat values and ``bounds`` (offsets): list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose sizes add up to about ``target_size``. Oversized items are never split."""
    bounds = run_bounds(lengths_to_bounds(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def lexical_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the stable sort order of rows of non-negative integers, like ``np.lexsort`` but several times faster.

    As many columns as fit are bit-packed into one 64-bit key with the row index, so that a plain sort is sufficient.
    """
    positions = order = np.arange(len(columns[0]))
    position_bits = len(order).bit_length()
    pending = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    if any(position_bits + bits > 63 for _, bits in pending):
        return np.lexsort(columns[::-1])
    while pending:
        keys = np.zeros(len(order), np.int64)
        used_bits = position_bits
        while pending and used_bits + pending[-1][1] <= 63:
            column, bits = pending.pop()
            keys |= column.astype(np.int64) << used_bits
            used_bits += bits
        keys = keys if order is positions else keys[order]
        keys |= positions
        keys.sort()
        keys &= (1 << position_bits) - 1
        order = keys if order is positions else order[keys]
    return order


def rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by combining two shorter windows, which may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` 64-bit hashes."""
    return mix64(
        rolling_reduce(
            hashes, window_size, lambda left, right: mix64(left + GOLDEN_GAMMA) + right
        )
    )


def rolling_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the array index of the minimum in each sliding window of 32-bit hashes, taking the leftmost on ties."""
    packed_keys = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    return rolling_reduce(packed_keys, window_size, np.minimum).astype(np.uint32)


def row_hashes(matrix: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Hash the 64-bit values along the last axis."""
    hashes = np.zeros(matrix.shape[:-1], np.uint64) + GOLDEN_GAMMA * (
        np.atleast_1d(seed).astype(np.uint64) + 1
    )
    for column in np.moveaxis(matrix, -1, 0):
        hashes = mix64(hashes + column)
    return hashes


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow list column. Nulls are treated as empty lists."""
    lists = _combine_chunks(lists)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_binary(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary column. Nulls are treated as empty strings."""
    strings = _combine_chunks(strings.cast(pa.large_binary()).fill_null(b""))
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
