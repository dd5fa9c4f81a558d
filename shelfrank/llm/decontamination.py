"""Detect verbatim and paraphrased benchmark items in a training corpus.

Document and item passages are compared by cosine similarity in a latent semantic space, which ignores word order and
tolerates rewording. Each hit is verified by the longest common subsequence (LCS) of the item and the nearby words.
A match is a copy if it covers most of the item, or a paraphrase if it covers half and also includes the answer.

A long n-gram shared with an item is a quotation, however little of the item it covers. These n-grams are looked up
by hash at every word position of every document, independently of the semantic search.

Words are Unicode case-folded runs of letters and digits, so matching ignores case, punctuation and layout.
Null and empty texts match nothing. Documents with a null id are dropped, and the rest are deduplicated by id.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays
from shelfrank.llm.common.documents import (
    encode_documents,
    deduplicate_by_id,
    total_bytes,
)
from shelfrank.llm.common.parcels import Batches
from shelfrank.llm.common.staging import staged_result
from shelfrank.llm.common.words import PUNCTUATION, TokenizedTexts, slices
from shelfrank.llm.latent_space import N_TERMS, STEP_WORDS, LatentSpace, Passages
from shelfrank.operators.grouping import first_per_key
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize

# Target bytes of item text per broadcast block. A larger benchmark needs one corpus scan per block.
BLOCK_BYTES = 8 << 20
# Document passages are one step longer than item passages, so any copied passage fits entirely within one of them.
_ITEM_STEPS, _DOCUMENT_STEPS = 2, 3
_TILE_SIZE = 2_048
_SLOTS_PER_NGRAM = 8
_MATCH_FIELDS = {
    "doc_id": pa.int64(),
    "item_id": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "answer_found": pa.bool_(),
    "quoted": pa.bool_(),
}
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, cosine double, overlap double, answer_found boolean, quoted boolean"


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for finding candidate hits and classifying them as contamination.

    A hit needs a cosine similarity of at least ``min_cosine``, and its projection onto the item's vector must reach
    ``min_extent`` of that vector's norm, which rules out hits on a single shared rare word. Overlap thresholds are
    fractions of an item's words. Items shorter than ``min_words`` words are ignored because they match by chance.
    A match of ``run_words`` consecutive words counts as a quotation.
    """

    min_cosine: float = 0.2
    min_extent: float = 0.4
    copy_overlap: float = 0.75
    paraphrase_overlap: float = 0.5
    min_words: int = 5
    run_words: int = 13


@staged_result
def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    rank: int = 128,
) -> DataFrame:
    """Return the best match for each document-item pair that meets the paraphrase overlap or shares a quotation.

    The output columns are ``doc_id``, ``item_id``, ``cosine``, ``overlap``, ``answer_found``, ``quoted`` and
    ``contaminated``. ``cosine`` is null for matches found only by the n-gram lookup.
    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which must appear verbatim in or after the
    match to count as found. Without an answer, the item's last quarter is used, and at least half of it must match.
    """
    texts = encode_documents(documents)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    binary_cols = (
        column.cast("string").cast("binary") for column in (F.col("text"), answer)
    )
    items = benchmark.select(F.col("item_id").cast("bigint"), *binary_cols).toDF(
        "item_id", "text", "answer"
    )
    space = LatentSpace.fit([texts, items], rank)

    n_blocks = max(1, math.ceil(total_bytes(items) / BLOCK_BYTES))
    blocks = (
        items.where(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block).distinct()
        for block in range(n_blocks)
    )
    matches = reduce(
        DataFrame.union,
        (
            _find_matches(texts, _BenchmarkBlock.of(block.toArrow(), space, criteria))
            for block in blocks
        ),
    )
    is_copy = F.col("overlap") >= criteria.copy_overlap
    labeled = matches.withColumn(
        "contaminated", is_copy | F.col("answer_found") | F.col("quoted")
    )
    severity_order = [
        F.desc(name)
        for name in ("contaminated", "overlap", "answer_found", "quoted", "cosine")
    ]
    return first_per_key(labeled, ["doc_id", "item_id"], severity_order)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents that contain a copy, paraphrase or quotation of a benchmark item, preserving all columns."""
    matches = benchmark_matches(documents, benchmark, **options)
    contaminated_ids = Lookup(
        matches.where("contaminated").select("doc_id").distinct(), "doc_id"
    )
    return deduplicate_by_id(documents).join(
        contaminated_ids.hinted(), "doc_id", "left_anti"
    )


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel method of Crochemore et al. (2001)."""
    position_masks = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        unmatched = ((unmatched + (unmatched & mask)) | (unmatched & ~mask)) & full_mask
    return len(pattern) - unmatched.bit_count()


@dataclass(frozen=True)
class _NgramIndex:
    """An index of the items' ``width``-word n-grams, sorted by hash, with each n-gram's item and first offset in it.

    ``occupied`` is a bitmap over the low bits of the hashes, which lets most document n-grams skip the binary search.
    """

    width: int
    keys: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, width: int) -> Self:
        keys, item_idx, offsets = _hash_word_ngrams(words.hashes(), words.bounds, width)
        order = np.argsort(keys, kind="stable")
        order = order[arrays.run_start_mask(keys[order], item_idx[order])]
        occupied = np.zeros(_SLOTS_PER_NGRAM << len(order).bit_length(), bool)
        occupied[keys & (len(occupied) - 1)] = True
        return cls(width, keys[order], item_idx[order], offsets[order], occupied)

    def quotations(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, word offset where the item would start in the text) for shared n-grams."""
        keys, text_idx, text_offsets = _hash_word_ngrams(hashes, bounds, self.width)
        candidates = np.flatnonzero(self.occupied[keys & (len(self.occupied) - 1)])
        starts, ends = (
            np.searchsorted(self.keys, keys[candidates], side)
            for side in ("left", "right")
        )
        hits = np.repeat(candidates, ends - starts)
        entries = arrays.concat_ranges(starts, ends - starts)
        return set(
            zip(
                text_idx[hits].tolist(),
                self.owners[entries].tolist(),
                (text_offsets[hits] - self.offsets[entries]).tolist(),
            )
        )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items: id, words and answer per item, and position, terms and vector per passage."""

    space: LatentSpace
    criteria: ContaminationCriteria
    runs: _NgramIndex
    ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    owners: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(
        cls, items: pa.Table, space: LatentSpace, criteria: ContaminationCriteria
    ) -> Self:
        texts = TokenizedTexts.caseless(items["text"], PUNCTUATION)
        answers = TokenizedTexts.caseless(items["answer"], PUNCTUATION)
        passages = Passages.of(texts.hashes(), texts.bounds, _ITEM_STEPS)
        (item_idx, offsets), vectors = passages.places(), space.vectors(passages)
        usable = (np.diff(texts.bounds)[item_idx] >= criteria.min_words) & vectors.any(
            axis=1
        )
        hashes_by_item = (
            np.split(words.hashes(), words.bounds[1:-1]) for words in (texts, answers)
        )
        passage_columns = (
            column[usable] for column in (item_idx, offsets, _terms(passages), vectors)
        )
        ngram_index = _NgramIndex.of(texts, criteria.run_words)
        return cls(
            space,
            criteria,
            ngram_index,
            items["item_id"].to_pylist(),
            *hashes_by_item,
            *passage_columns,
        )

    def matches(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        words = TokenizedTexts.caseless(batch["text"], PUNCTUATION)
        hashes = words.hashes()
        quoted_windows = self._quoting_windows(hashes, words.bounds)
        windows = dict.fromkeys(quoted_windows) | self._windows(
            Passages.of(hashes, words.bounds, _DOCUMENT_STEPS)
        )
        for (text_idx, item_idx, start), cosine in windows.items():
            quoted = (text_idx, item_idx, start) in quoted_windows
            if result := self._verify(
                item_idx,
                hashes[words.bounds[text_idx] + start : words.bounds[text_idx + 1]],
                quoted,
            ):
                yield batch["doc_id"][text_idx].as_py(), self.ids[
                    item_idx
                ], cosine, *result, quoted

    def _quoting_windows(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return the windows that contain a quotation, as (text index, item index, word offset)."""
        return {
            (
                text_idx,
                item_idx,
                max(expected_start, 0)
                // self._stride(item_idx)
                * self._stride(item_idx),
            )
            for text_idx, item_idx, expected_start in self.runs.quotations(
                hashes, bounds
            )
            if len(self.words[item_idx]) >= self.criteria.min_words
        }

    def _stride(self, item_idx: int) -> int:
        return max(len(self.words[item_idx]) // 2, 1)

    def _hits(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage index, item passage index, cosine similarity) for each similar pair."""
        vectors = self.space.vectors(passages)
        terms = _terms(passages)
        doc_norms, item_norms = (
            np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
            for matrix in (vectors, self.vectors)
        )
        for row_start, col_start in product(
            range(0, len(vectors), _TILE_SIZE), range(0, len(self.vectors), _TILE_SIZE)
        ):
            dots = (
                vectors[row_start : row_start + _TILE_SIZE]
                @ self.vectors[col_start : col_start + _TILE_SIZE].T
            )
            candidates = np.flatnonzero(
                dots
                >= self.criteria.min_extent
                * item_norms[col_start : col_start + _TILE_SIZE] ** 2
            )
            rows = row_start + candidates // dots.shape[1]
            cols = col_start + candidates % dots.shape[1]
            cosines = dots.ravel()[candidates] / (doc_norms[rows] * item_norms[cols])
            hits = np.flatnonzero(cosines >= self.criteria.min_cosine)
            hits = hits[self._could_overlap(terms[rows[hits]], self.terms[cols[hits]])]
            yield from zip(
                rows[hits].tolist(), cols[hits].tolist(), cosines[hits].tolist()
            )

    def _could_overlap(
        self, doc_terms: np.ndarray, item_terms: np.ndarray
    ) -> np.ndarray:
        """Prefilter passage pairs by their shared word count, which is an upper bound on the LCS length."""
        shared = np.zeros(item_terms.shape, bool)
        is_word = item_terms < N_TERMS
        for column in doc_terms.T:
            shared |= item_terms == column[:, None]
        return (shared & is_word).sum(
            axis=1
        ) >= self.criteria.paraphrase_overlap * is_word.sum(axis=1)

    def _windows(self, passages: Passages) -> dict[tuple[int, int, int], float]:
        """Map each candidate window (text index, item index, word offset) to the highest cosine among its hits.

        Windows are twice the item's length with a stride of half its length, so any match up to 1.5 times the
        item's length fits within one window.
        """
        (text_indices, text_offsets), windows = passages.places(), {}
        for doc_passage, item_passage, cosine in self._hits(passages):
            item_idx = int(self.owners[item_passage])
            stride = self._stride(item_idx)
            expected_start = int(text_offsets[doc_passage] - self.offsets[item_passage])
            earliest = expected_start - stride - STEP_WORDS
            latest = expected_start + _DOCUMENT_STEPS * STEP_WORDS
            for start in range(
                max(earliest, 0) // stride * stride, max(latest, 1), stride
            ):
                key = int(text_indices[doc_passage]), item_idx, start
                windows[key] = max(cosine, windows.get(key, 0))
        return windows

    def _verify(
        self, item_idx: int, doc_suffix: np.ndarray, quoted: bool
    ) -> tuple[float, bool] | None:
        words = self.words[item_idx].tolist()
        answer = self.answers[item_idx]
        window = doc_suffix[: 2 * len(words)].tolist()
        overlap = lcs_length(words, window) / len(words)
        if overlap < self.criteria.paraphrase_overlap and not quoted:
            return None
        if len(answer):
            return (
                overlap,
                answer.tobytes()
                in doc_suffix[: 3 * len(words) + len(answer)].tobytes(),
            )
        fallback_answer = words[len(words) * 3 // 4 :]
        return overlap, 2 * lcs_length(fallback_answer, window) >= len(fallback_answer)


def _hash_word_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and word offset of every ``width``-word n-gram in each text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    offsets = arrays.concat_ranges(0, counts)
    return (
        arrays.rolling_hashes(hashes, width)[bounds[text_idx] + offsets].view(np.int64),
        text_idx,
        offsets,
    )


def _terms(passages: Passages) -> np.ndarray:
    return passages.terms[passages.rows()].reshape(-1, passages.n_steps * STEP_WORDS)


def _find_matches(texts: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def match_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            rows = [
                dict(zip(_MATCH_FIELDS, match))
                for match in broadcast_block.value.matches(batch)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_MATCH_FIELDS))

    matches = materialize(texts.mapInArrow(match_batches, _MATCH_SCHEMA))
    broadcast_block.unpersist()
    return matches
