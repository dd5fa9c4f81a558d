"""Elias-Fano coding of a non-decreasing sequence, with vectorized random access and successor search.

The low bits of each value are bit-packed. The high bits are written in unary: value ``i`` sets bit
``high + i``. That takes about ``2 + log2(largest / n)`` bits per value. A search uses a rank index over the high bits
to decode only the range that its queries span, so queries that lie close together are the cheapest.
"""

from functools import cached_property

import numpy as np

from shelfrank.llm.common import arrays

_HEADER_BYTES = 24


def encode(values: np.ndarray) -> bytes:
    max_value = int(values.max(initial=0))
    n_low_bits = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    lows = np.packbits(
        np.unpackbits(value_bytes, axis=1, count=n_low_bits, bitorder="little"),
        bitorder="little",
    )
    unary = np.zeros((len(values) + (max_value >> n_low_bits)) // 64 * 64 + 128, bool)
    unary[(values >> n_low_bits) + np.arange(len(values))] = True
    highs = np.packbits(unary, bitorder="little")
    return b"".join(
        [
            np.array([n_low_bits, len(highs), max_value], "<i8"),
            highs,
            lows,
            bytes(16 - len(lows) % 8),
        ]
    )


class EliasFano:
    """A view of an encoded sequence, typically in a memory-mapped file."""

    def __init__(self, encoded: memoryview | bytes):
        self._n_low, n_high_bytes, self._largest = np.frombuffer(
            encoded, "<i8", 3
        ).tolist()
        self._highs = np.frombuffer(encoded, "<u8", n_high_bytes // 8, _HEADER_BYTES)
        lows = np.frombuffer(encoded, np.uint8, offset=_HEADER_BYTES + n_high_bytes)
        self._lows = np.ndarray(len(lows) - 7, "<i8", lows, strides=(1,))
        self._low_mask = (1 << self._n_low) - 1

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        offset, decoded = self._stretch(self._ones_before, positions)
        return decoded.take(positions - offset)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element not less than each value, and whether it is an exact match."""
        offset, decoded = self._stretch(
            self._zeros_before, np.minimum(values, self._largest) >> self._n_low
        )
        indices = np.searchsorted(decoded, values)
        return offset + indices, np.append(decoded, -1).take(indices) == values

    def _stretch(
        self, rank_index: np.ndarray, ranks: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Decode the words of high bits that cover ``ranks``. Return the start position and the decoded elements."""
        if not len(ranks):
            return 0, np.empty(0, np.int64)
        start = max(np.searchsorted(rank_index, ranks.min()) - 1, 0)
        end = np.searchsorted(rank_index, ranks.max(), "right")
        positions = np.arange(self._ones_before[start], self._ones_before[end])
        highs = _set_bit_positions(self._highs[start:end]) + 64 * start - positions
        return self._ones_before[start], highs << self._n_low | self._low(positions)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._n_low
        return self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & self._low_mask

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """The number of elements before each word of high bits. Computed lazily and never persisted."""
        return arrays.lengths_to_bounds(np.bitwise_count(self._highs))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        """The number of zeros before each word of high bits, which equals the sequence's high part at that point."""
        return 64 * np.arange(len(self._ones_before)) - self._ones_before


def _set_bit_positions(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )
