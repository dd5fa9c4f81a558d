"""Matrix operations on a single Arrow batch of vectors, for use inside Spark tasks."""

import numpy as np
import pyarrow as pa

from shelfrank.functions.scoring import SCORE_DECIMALS

# Number of cosine similarities computed per block, sized to fit in the CPU cache.
_SCORES_PER_BLOCK = 1_000_000
_MIN_BUCKETS = 128
_BUCKETS_PER_HIT = 8


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def find_top_k_matches(
    queries: np.ndarray,
    k_per_query: np.ndarray,
    items: np.ndarray,
    item_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top k items for each query, with a separate k per query. All vectors must be unit length or zero.

    Returns the query row index, item row index and cosine similarity of each match. Matches are grouped by query and
    ranked by rounded similarity descending, then id ascending. Queries with the same k keep their input order.
    """
    id_order = np.argsort(item_ids)
    k_order = np.argsort(k_per_query, kind="stable")
    items, k_per_query = items[id_order], np.minimum(k_per_query, len(items))
    items_t_f32 = np.ascontiguousarray(items.T, dtype=np.float32)
    block_size = max(_SCORES_PER_BLOCK // len(items), 1)
    matches = []
    for start in range(0, len(queries), block_size):
        block = k_order[start : start + block_size]
        candidate_mask = _top_k_candidate_mask(
            queries[block], items, items_t_f32, int(k_per_query[block].max())
        )
        rows, columns = np.divmod(np.flatnonzero(candidate_mask), len(items))
        similarities = np.einsum("ij,ij->i", queries[block[rows]], items[columns]).clip(
            -1.0, 1.0
        )
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_indices = np.lexsort((-_quantize_scores(similarities), rows))[
            ranks < k_per_query[block[rows]]
        ]
        matches.append(
            (
                block[rows[top_indices]],
                id_order[columns[top_indices]],
                similarities[top_indices],
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*matches))


def _top_k_candidate_mask(
    queries: np.ndarray, items: np.ndarray, items_t_f32: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask selecting a small superset of each query's top ``k`` items, without a full sort.

    Items are assigned to buckets round-robin. At least ``k`` items reach the ``k``-th highest bucket maximum, so
    anything below it can be pruned. Scores are computed in float32, with a margin for floating-point error and score
    rounding. If ties leave too many candidates, they are resolved by the exact ranking, with the lower id first.
    """
    approx_scores = queries.astype(np.float32) @ items_t_f32
    n_buckets = min(max(_BUCKETS_PER_HIT * k, _MIN_BUCKETS), len(items))
    bucket_maxima = (
        approx_scores[:, : len(items) // n_buckets * n_buckets]
        .reshape(len(queries), -1, n_buckets)
        .max(axis=1)
    )
    margin = 10.0**-SCORE_DECIMALS + (items.shape[1] + 4) * np.finfo(np.float32).eps
    mask = approx_scores >= np.partition(bucket_maxima, -k, axis=1)[:, [-k]] - margin
    if np.count_nonzero(mask) > 2 * k * len(queries):
        tied_rows = np.flatnonzero(mask.sum(axis=1) > 2 * k)
        sort_keys = _quantize_scores(queries[tied_rows] @ items.T) - np.arange(
            len(items)
        ) / len(items)
        mask[tied_rows] = sort_keys >= np.partition(sort_keys, -k, axis=1)[:, [-k]]
    return mask


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 10.0**SCORE_DECIMALS + 0.5)
