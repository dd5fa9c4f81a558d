"""Latent semantic analysis (LSA) of TF-IDF passage vectors using a distributed randomised SVD.

Words are hashed to a fixed number of terms, so the term dimension is independent of the corpus. With passages as the
rows of ``A``, each task computes a partial sum of the sketch ``A'A W`` for a random matrix ``W``. The right singular
vectors are recovered from that sketch alone (Halko, Martinsson and Tropp, 2011, using the single-pass Nystrom
variant of Tropp et al., 2017).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays
from shelfrank.llm.common.parcels import Batches
from shelfrank.llm.common.words import PUNCTUATION, TokenizedTexts, slices

N_TERMS = 1 << 14
STEP_WORDS = 16
_PADDING_TERM = N_TERMS
_OVERSAMPLING = 8
_STRIPES = 256
_SKETCH_SLICE_BYTES = 2 << 20
_ROWS_IN_CACHE = 256
_COMMON_TERMS = 128


@dataclass(frozen=True)
class Passages:
    """Texts split into rows of ``STEP_WORDS`` terms. A passage is ``n_steps`` consecutive rows of one text.

    Terms are deduplicated within each row so that a repeated word cannot dominate the passage.
    """

    terms: np.ndarray
    bounds: np.ndarray
    n_steps: int

    @classmethod
    def of(
        cls,
        word_hashes: np.ndarray,
        word_bounds: np.ndarray,
        n_steps: int,
        step_words: int = STEP_WORDS,
    ) -> Self:
        lengths = np.diff(word_bounds)
        bounds = arrays.lengths_to_bounds(
            np.where(lengths > 0, np.maximum(-(-lengths // step_words), n_steps), 0)
        )
        terms = np.full(bounds[-1] * step_words, _PADDING_TERM, np.int32)
        terms[arrays.concat_ranges(bounds[:-1] * step_words, lengths)] = word_hashes & (
            N_TERMS - 1
        )
        terms = np.sort(terms.reshape(-1, step_words), axis=1).astype(np.uint16)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _PADDING_TERM
        return cls(terms, bounds, n_steps)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and the offset of its first word within that text."""
        counts = np.maximum(np.diff(self.bounds) - self.n_steps + 1, 0)
        return (
            np.repeat(np.arange(len(counts)), counts),
            arrays.concat_ranges(0, counts) * STEP_WORDS,
        )

    def rows(self) -> np.ndarray:
        """Return each passage's row indices into ``terms``."""
        text_idx, word_offsets = self.places()
        return (self.bounds[text_idx] + word_offsets // STEP_WORDS)[
            :, None
        ] + np.arange(self.n_steps)


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model. ``term_vectors`` has one IDF-weighted row per term, plus a final zero row for padding.

    The vectors are quantised to 16-bit integers because passage projection is memory-bound.
    """

    term_vectors: np.ndarray
    singular_values: np.ndarray

    @classmethod
    def fit(
        cls,
        collections: Sequence[DataFrame],
        rank: int = 128,
        power_iterations: int = 0,
        seed: int = 0,
    ) -> Self:
        """Fit the SVD on all passages in each collection's ``text`` column, giving every collection equal total weight.

        Requires one pass for term frequencies, one for the sketch, and one per power iteration.
        """
        indexed_dfs = (
            df.select(F.lit(i).alias("collection"), "text")
            for i, df in enumerate(collections)
        )
        texts = reduce(DataFrame.union, indexed_dfs)
        counts = _aggregate_matrix(
            texts, _count_passages, (N_TERMS + 1, len(collections)), np.int64
        )
        frequencies = counts[:-1].sum(axis=1)
        n_passages = counts[-1]
        # Square the IDF: passages are short, so stop words would otherwise outweigh content words.
        idf = np.append(np.log((n_passages.sum() + 2) / (frequencies + 1)) ** 2, 0)[
            :, None
        ]

        sketch = np.random.RandomState(seed).standard_normal(
            (N_TERMS + 1, rank + _OVERSAMPLING)
        )
        for _ in range(power_iterations + 1):
            basis = _principal_axes(sketch)[0]
            sketch = _gram_product(texts, basis, idf, 1 / np.maximum(n_passages, 1))
        eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
        significant = eigvals > 1e-6 * eigvals.max(initial=0)
        axes, singular_values = _principal_axes(
            sketch @ (eigvecs[:, significant] / np.sqrt(eigvals[significant]))
        )
        vectors = idf * axes[:, :rank]
        vectors *= (
            np.iinfo(np.int16).max // STEP_WORDS / np.abs(vectors).max(initial=1e-30)
        )
        return cls(
            np.ascontiguousarray(vectors.round(), np.int16), singular_values[:rank]
        )

    def vectors(self, passages: Passages) -> np.ndarray:
        return _sum_gathered_rows(
            _sum_gathered_rows(self.term_vectors, passages.terms).astype(np.float32),
            passages.rows(),
        )


def _principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the left singular vectors and singular values of a tall matrix from its small Gram matrix."""
    eigvals, eigvecs = np.linalg.eigh(matrix.T @ matrix)
    significant = np.flatnonzero(eigvals > 1e-10 * eigvals.max(initial=0))[::-1]
    return matrix @ (eigvecs[:, significant] / np.sqrt(eigvals[significant])), np.sqrt(
        eigvals[significant]
    )


def _sum_gathered_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute ``table[rows].sum(axis=1)`` in blocks that fit in the CPU cache."""
    sums = np.zeros((len(rows), table.shape[1]), table.dtype)
    for start in range(0, len(rows), _ROWS_IN_CACHE):
        block_sums = sums[start : start + _ROWS_IN_CACHE]
        for column in rows[start : start + _ROWS_IN_CACHE].T.astype(np.intp):
            block_sums += table.take(column, axis=0)
    return sums


def _disjoint_passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into non-overlapping passages and return a row of terms and a collection index for each."""
    words = TokenizedTexts.caseless(batch["text"], PUNCTUATION)
    passages = Passages.of(words.hashes(), words.bounds, 1, 2 * STEP_WORDS)
    return passages.terms, np.repeat(
        batch["collection"].to_numpy(), np.diff(passages.bounds)
    )


def _count_passages(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    """Add each term's passage frequency to ``counts``, per collection. The last row holds the total passage count."""
    terms, collections = _disjoint_passages(batch)
    for collection in np.unique(collections):
        term_rows = terms[collections == collection]
        counts[:, collection] += np.append(
            np.bincount(term_rows.ravel(), minlength=N_TERMS)[:N_TERMS], len(term_rows)
        )


def _gram_product(
    texts: DataFrame, basis: np.ndarray, idf: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute ``A'A basis``, where the rows of ``A`` are L2-normalised passages weighted by collection."""
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(
        (idf * basis).astype(np.float32)
    )
    idf_squared = idf.ravel() ** 2

    def update_product(batch: pa.RecordBatch, product: np.ndarray) -> None:
        terms, collections = _disjoint_passages(batch)
        scales = (weights[collections] / idf_squared[terms].sum(axis=1)).astype(
            np.float32
        )
        projected = np.zeros((len(terms) + 1, product.shape[1]), np.float32)
        projected[:-1] = (
            _sum_gathered_rows(broadcast_basis.value, terms) * scales[:, None]
        )
        _accumulate_by_term(projected, terms, product)

    return idf * _aggregate_matrix(texts, update_product, basis.shape, np.float32)


def _accumulate_by_term(
    vectors: np.ndarray, terms: np.ndarray, totals: np.ndarray
) -> None:
    """Add each passage's vector to the totals of its terms. ``vectors`` must end with an extra zero row for padding.

    The most frequent terms use a dense matrix multiplication. The rest are summed in groups of similar frequency.
    """
    counts = np.bincount(terms.ravel(), minlength=N_TERMS)[:N_TERMS]
    postings = np.argsort(terms.ravel(), kind="stable") // terms.shape[1]
    starts = arrays.lengths_to_bounds(counts)
    common_terms, rare_terms = np.split(
        np.argsort(-counts)[: np.count_nonzero(counts)], [_COMMON_TERMS]
    )

    occurrences = np.zeros((len(common_terms), len(vectors)), np.float32)
    for row, term in zip(occurrences, common_terms):
        row[:] = np.bincount(
            postings[starts[term] : starts[term + 1]], minlength=len(vectors)
        )
    totals[common_terms] += occurrences @ vectors

    for group_start in range(0, len(rare_terms), _COMMON_TERMS):
        group = rare_terms[group_start : group_start + _COMMON_TERMS, None]
        offsets = np.arange(counts[group].max())
        rows = np.where(
            offsets < counts[group],
            postings.take(starts[group] + offsets, mode="clip"),
            len(terms),
        )
        totals[group[:, 0]] += _sum_gathered_rows(vectors, rows)


def _aggregate_matrix(
    texts: DataFrame,
    update_fn: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Accumulate one matrix per partition and sum them by stripe, so only the total is collected to the driver."""

    def serialize_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        payloads = pa.array(
            [stripe.astype(dtype).tobytes() for stripe in stripes.values()], pa.binary()
        )
        return pa.record_batch(
            {"stripe": pa.array(list(stripes), pa.int32()), "numbers": payloads}
        )

    def aggregate_partition(batches: Batches) -> Batches:
        matrix = np.zeros(shape, dtype)
        for batch in slices(batches, _SKETCH_SLICE_BYTES):
            update_fn(batch, matrix)
        if matrix.any():
            yield serialize_stripes(
                dict(enumerate(np.array_split(matrix.ravel(), _STRIPES)))
            )

    def merge_stripes(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for stripe, payload in zip(batch["stripe"].to_pylist(), batch["numbers"]):
                totals[stripe] = totals.get(stripe, 0) + np.frombuffer(
                    payload.as_buffer(), dtype
                ).astype(np.float64)
        yield serialize_stripes(totals)

    schema = "stripe int, numbers binary"
    total = np.zeros(shape, dtype)
    stripes = np.array_split(total.reshape(-1), _STRIPES)
    merged = (
        texts.mapInArrow(aggregate_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_stripes, schema)
    )
    for stripe, payload in merged.collect():
        stripes[stripe][:] = np.frombuffer(payload, dtype)
    return total
