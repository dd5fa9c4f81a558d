"""Word shingle sets, MinHash and SuperMinHash signatures, and locality-sensitive hashing (LSH) band keys."""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from shelfrank.llm.common import arrays

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, bands array<bigint>"
_UNSET = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Banding:
    n_bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_size: int) -> Self:
        """Return the most selective banding of up to ``max_size`` hashes that reaches ``recall`` at ``similarity``."""
        for rows in range(max_size, 0, -1):
            for n_bands in range(1, max_size // rows + 1):
                if cls(n_bands, rows).recall(similarity) >= recall:
                    return cls(n_bands, rows)
        raise ValueError(
            f"no banding of {max_size} values has a recall of {recall} at similarity {similarity}"
        )

    @property
    def size(self) -> int:
        return self.n_bands * self.rows

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.n_bands)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        return arrays.row_hashes(
            signatures.reshape(-1, self.n_bands, self.rows), np.arange(self.n_bands)
        )


@dataclass(frozen=True)
class ShingleSets:
    """A sorted set of 64-bit shingle hashes for each text."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> Self:
        """Shingle each text ``word_hashes[start:end]``. A non-empty text shorter than ``width`` yields one shingle."""
        lengths = ends - starts
        counts = np.maximum(lengths - width + 1, lengths > 0)
        padded = np.append(word_hashes, np.zeros(width, np.uint64))
        bounds = arrays.lengths_to_bounds(counts)
        shingles = arrays.rolling_hashes(padded, width)[
            arrays.concat_ranges(starts, counts)
        ]

        short_idx = np.flatnonzero((lengths > 0) & (lengths < width))
        offsets = np.arange(width)
        short_texts = padded[starts[short_idx, None] + offsets] * (
            offsets < lengths[short_idx, None]
        )
        shingles[bounds[short_idx]] = arrays.row_hashes(short_texts)

        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct_idx = np.flatnonzero(
            arrays.run_start_mask(arrays.owners(bounds), shingles)
        )
        return cls(shingles[distinct_idx], np.searchsorted(distinct_idx, bounds))

    def as_lists(self) -> pa.Array:
        return arrays.to_list_array(self.shingles.view(np.int64), self.bounds)

    def minhash(self, size: int) -> np.ndarray:
        """Compute MinHash signatures using ``size`` independent permutations. All sets must be non-empty."""
        elements = self.shingles.astype(np.uint32)
        signatures = np.empty((len(self.bounds) - 1, size), np.uint64)
        permutations = np.random.RandomState(0).randint(
            1 << 32, size=(size, 2), dtype=np.uint32
        )
        for column, (mask, factor) in enumerate(permutations):
            signatures[:, column] = np.minimum.reduceat(
                (elements ^ mask) * (factor | 1), self.bounds[:-1]
            )
        return signatures

    def superminhash(self, size: int) -> np.ndarray:
        """Compute SuperMinHash signatures (Ertl, 2017), which estimate similarity with lower variance than MinHash.

        Each element permutes the signature slots and generates the value ``j`` plus a random fraction for the slot at
        rank ``j``; each slot keeps its minimum. All elements advance one Fisher-Yates step at a time. A set terminates
        early once all its slots are filled, since later ranks can only produce larger values.
        """
        signatures = np.full((len(self.bounds) - 1, size), _UNSET)
        state = self.shingles
        set_idx = arrays.owners(self.bounds)
        permutations = None
        offsets = None
        for rank in range(size):
            state = state + arrays.GOLDEN_GAMMA
            random_bits = arrays.mix64(state)
            slot = swap_idx = rank + ((random_bits >> 40) * (size - rank) >> 24).view(
                np.int64
            )
            if rank:
                slot = permutations[offsets + swap_idx]
                permutations[offsets + swap_idx] = permutations[offsets + rank]
            np.minimum.at(
                signatures.reshape(-1),
                set_idx * size + slot,
                random_bits & ((1 << 40) - 1) | (rank << 40),
            )

            active = np.flatnonzero((signatures.max(axis=1) == _UNSET)[set_idx])
            if not len(active):
                break
            if not rank:
                # Large sets finish after the first rank, so no permutations need to be allocated for their elements.
                permutations = np.tile(
                    np.arange(size, dtype=np.min_scalar_type(size - 1)), len(active)
                )
                state = state[active]
                set_idx = set_idx[active]
                offsets = np.arange(len(active)) * size
                permutations[offsets + swap_idx[active]] = 0
            elif len(active) < len(state):
                state = state[active]
                set_idx = set_idx[active]
                offsets = offsets[active]
        return signatures

    def sketch(self, band_keys: np.ndarray) -> dict[str, pa.Array]:
        """Build the ``SKETCH_SCHEMA`` columns. Identical sets have the same 128-bit fingerprint."""
        halves = [
            arrays.list_sums(values, self.bounds)
            for values in (self.shingles, arrays.mix64(self.shingles))
        ]
        indices = np.arange(len(self.bounds))
        return {
            "n_shingles": pa.array(np.diff(self.bounds)),
            "fingerprint": arrays.to_binary(
                np.column_stack(halves).ravel().view(np.uint8), 16 * indices
            ),
            "bands": arrays.to_list_array(
                band_keys.ravel().view(np.int64), band_keys.shape[1] * indices
            ),
        }
