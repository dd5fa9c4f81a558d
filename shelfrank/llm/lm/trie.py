"""One shard of an n-gram model: a trie of Elias-Fano levels in a file that is memory-mapped, not loaded.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Level ``k`` lists the
``k``-th words of all n-grams, grouped by prefix. Monotone pointers mark where each parent's children start.
A child's word id is stored relative to its context, added to the last value of the preceding group, so that the whole
level is one increasing sequence and a child is found by one successor search.

The leaves hold each n-gram's discounted probability, and their parents hold the context's backoff weight. Both are
quantized to a byte.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfrank.llm.common import arrays
from shelfrank.llm.lm import elias_fano

# Code c represents the probability 10 ** -(c / 64) ** 2, so precision is highest for the likely words that matter most.
_CODES_PER_UNIT = 64
PROBABILITIES = 10 ** -((np.arange(256) / _CODES_PER_UNIT) ** 2) * (
    np.arange(256) < 255
)
CERTAIN, IMPOSSIBLE = 0, 255
_ROWS_IN_CACHE = 1 << 14


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.sqrt(-np.log10(probabilities)) * _CODES_PER_UNIT)
        .clip(max=IMPOSSIBLE - 1)
        .astype(np.uint8)
    )


def build(
    ngrams: Sequence[np.ndarray], counts: np.ndarray, discount: float
) -> pa.RecordBatch:
    """Build a trie from sorted, distinct n-grams, given as one column per position, with absolute discounting."""
    buffers = {}
    parent_bounds = np.array([0, len(counts)])
    for level, words in enumerate(ngrams):
        node_bounds = arrays.run_bounds(*ngrams[: level + 1])
        pointers = np.searchsorted(node_bounds, parent_bounds)
        ids = words[node_bounds[:-1]].astype(np.int64) + 1
        group_offsets = arrays.lengths_to_bounds(ids[pointers[1:] - 1])[:-1]
        buffers[f"pointers{level}"] = elias_fano.encode(pointers)
        buffers[f"words{level}"] = elias_fano.encode(
            np.append(0, ids + np.repeat(group_offsets, np.diff(pointers)))
        )
        context_bounds = parent_bounds
        parent_bounds = node_bounds
    totals = arrays.list_sums(counts, context_bounds)
    n_successors = np.diff(context_bounds)
    buffers["probabilities"] = quantize_probabilities(
        (counts - discount) / np.repeat(totals, n_successors)
    ).tobytes()
    buffers["backoffs"] = quantize_probabilities(
        discount * n_successors / totals
    ).tobytes()
    return pa.record_batch(
        {
            name: pa.array([buffer], pa.large_binary())
            for name, buffer in buffers.items()
        }
    )


class Trie:
    def __init__(self, shard_batch: pa.RecordBatch):
        buffers = {
            name: shard_batch[name][0].as_buffer() for name in shard_batch.column_names
        }
        self._probabilities = np.frombuffer(buffers.pop("probabilities"), np.uint8)
        self._backoffs = np.frombuffer(buffers.pop("backoffs"), np.uint8)
        self._sequences = {
            name: elias_fano.EliasFano(buffer) for name, buffer in buffers.items()
        }

    def look_up(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized codes for each n-gram's probability and its context's backoff weight.

        The n-grams are searched in sorted order, so common prefixes are shared and each level is read once.
        """
        probabilities, backoffs = unseen_context_codes(len(ngrams[0]))
        for rows in np.array_split(
            arrays.lexical_argsort(ngrams), len(ngrams[0]) // _ROWS_IN_CACHE + 1
        ):
            nodes = np.zeros_like(rows)
            for level, words in enumerate(ngrams):
                if level == len(ngrams) - 1:
                    backoffs[rows] = self._backoffs[nodes]
                children, found = self._children(level, nodes, words[rows])
                rows, nodes = rows[found], children[found]
            probabilities[rows] = self._probabilities[nodes]
        return probabilities, backoffs

    def _children(
        self, level: int, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pointers = self._sequences[f"pointers{level}"]
        words = self._sequences[f"words{level}"]
        query_bounds = arrays.run_bounds(parents, ids)
        parents = parents[query_bounds[:-1]]
        ids = ids[query_bounds[:-1]]
        parent_bounds = arrays.run_bounds(parents)
        parents = parents[parent_bounds[:-1]]
        group_sizes = np.diff(parent_bounds)
        positions, is_exact_match = words.successor(
            np.repeat(words[pointers[parents]], group_sizes) + ids + 1
        )
        found = is_exact_match & (
            positions <= np.repeat(pointers[parents + 1], group_sizes)
        )
        return np.repeat(positions - 1, np.diff(query_bounds)), np.repeat(
            found, np.diff(query_bounds)
        )


def unseen_context_codes(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes for n-grams with an unseen context: probability 0 and backoff weight 1."""
    return np.full(n, IMPOSSIBLE, np.uint8), np.full(n, CERTAIN, np.uint8)
