"""Detect repeated passages within and across documents using MinHash LSH on paragraphs.

A paragraph is a line or a run of short lines. Candidate pairs are verified by exact Jaccard similarity and clustered
into connected components. Only the first paragraph of each cluster, by document id and position, is kept.

A passage embedded in otherwise different paragraphs does not make them similar. To catch this case, every
passage-length sliding window is also hashed, using a single band of one MinHash over long shingles. Identical windows
always collide, and the shingle they collide on is an exact duplicate. Each match is then extended to its full length
by comparing all shingles around the collisions.

Words are split on ASCII whitespace, with ASCII letters lowercased. Null and empty texts have no paragraphs. Rows
with a null id are dropped, and the rest are deduplicated by id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays
from shelfrank.llm.common.documents import encode_documents, total_bytes
from shelfrank.llm.common.parcels import Batches, find_duplicate_key_rows
from shelfrank.llm.common.staging import staged_result
from shelfrank.llm.common.words import TokenizedTexts, slices
from shelfrank.llm.dedup.banding import assign_components
from shelfrank.llm.dedup.shingles import SKETCH_SCHEMA, Banding, ShingleSets
from shelfrank.llm.dedup.spans import SPAN_SCHEMA
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize_with_stats

_BYTES_PER_WORD = 6
_BYTES_PER_ENTRY = 24


def repeated_passages(
    documents: DataFrame, similarity: float = 0.75, passage_words: int = 50
) -> DataFrame:
    """Return spans to remove (``SPAN_SCHEMA``): similar paragraphs and exact repeats after their first occurrence."""
    paragraphs = (
        paragraph_clusters(documents, similarity)
        .where("NOT kept")
        .select("doc_id", "start", "end")
    )
    return paragraphs.union(embedded_repeats(documents, passage_words))


@staged_result
def paragraph_clusters(
    documents: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    min_words: int = 20,
    recall: float = 0.999,
    max_signature: int = 80,
) -> DataFrame:
    """Return the span, ``cluster`` id and ``kept`` flag of each paragraph that has a near-duplicate.

    Consecutive lines of fewer than ``min_words`` words form one paragraph. Paragraphs still below that length, such as
    headings or stock phrases, repeat naturally and are skipped unless they make up a whole document.
    The bands are tuned so that a pair at exactly ``similarity`` collides with probability ``recall``.
    """
    banding = Banding.tuned(similarity, recall, max_signature)
    texts = encode_documents(documents)

    def compute_sketches(batches: Batches) -> Batches:
        for batch in slices(batches):
            spans, sets = _extract_paragraphs(batch, width, min_words)
            yield pa.record_batch(
                spans | sets.sketch(banding.keys(sets.minhash(banding.size)))
            )

    def compute_shingle_sets(batches: Batches) -> Batches:
        for batch in slices(batches):
            spans, sets = _extract_paragraphs(batch, width, min_words)
            candidates = pa.Table.from_struct_array(batch["wanted"].flatten())
            matched = pa.table(spans | {"row": np.arange(len(sets.bounds) - 1)}).join(
                candidates, ["doc_id", "start"], join_type="inner", use_threads=False
            )
            yield from pa.table(
                {"id": matched["id"], "shingles": sets.as_lists().take(matched["row"])}
            ).to_batches()

    def get_shingle_sets(candidates: DataFrame) -> DataFrame:
        by_document = candidates.groupBy("doc_id").agg(
            F.collect_list(F.struct("doc_id", "start", "id")).alias("wanted")
        )
        candidate_texts = Lookup(by_document, "doc_id").fetch(texts)
        return candidate_texts.mapInArrow(
            compute_shingle_sets, "id bigint, shingles array<bigint>"
        )

    sketches = texts.mapInArrow(
        compute_sketches, f"{SPAN_SCHEMA}, {SKETCH_SCHEMA}"
    ).withColumn("id", F.monotonically_increasing_id())
    clustered = assign_components(
        sketches, get_shingle_sets, similarity
    ).withColumnRenamed("component", "cluster")
    position = F.struct("doc_id", "start")
    clusters = (
        clustered.groupBy("cluster")
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    members = Lookup(clusters.drop("n"), "cluster").join(clustered, "id")
    return members.select(
        "doc_id", "start", "end", "cluster", (position == F.col("first")).alias("kept")
    )


@staged_result
def embedded_repeats(documents: DataFrame, passage_words: int = 50) -> DataFrame:
    """Return spans (``SPAN_SCHEMA``) covering repeated passages of at least ``passage_words`` words, at any offset.

    Every occurrence after the first is covered in full. Shingles are four fifths of ``passage_words`` long, and
    nothing shorter than a shingle is removed.
    """
    texts = encode_documents(documents)
    width = passage_words - passage_words // 5
    shingles_per_window = passage_words - width + 1

    def compute_window_minhashes(batches: Batches) -> Batches:
        for batch in slices(batches):
            words = TokenizedTexts.of(batch["text"])
            shingles = arrays.rolling_hashes(words.hashes(), width)
            windows = arrays.concat_ranges(
                words.bounds[:-1],
                np.maximum(np.diff(words.bounds) - passage_words + 1, 0),
            )
            minimizers = arrays.rolling_argmin(shingles >> 32, shingles_per_window)[
                windows
            ]
            minimizers = minimizers[arrays.run_start_mask(minimizers)]
            text_idx = np.searchsorted(words.bounds, minimizers, "right") - 1
            positions = {
                "doc_id": batch["doc_id"].to_numpy()[text_idx],
                "word": (minimizers - words.bounds[text_idx]).astype(np.int32),
            }
            yield pa.record_batch(
                {"key": shingles[minimizers].view(np.int64), **positions}
            )

    def hash_nearby_shingles(batches: Batches) -> Batches:
        for batch in slices(batches):
            words = TokenizedTexts.of(batch["text"])
            starts = _shingles_near(
                *arrays.from_list_array(batch["collisions"]),
                words.bounds,
                width,
                shingles_per_window - 1,
            )
            keys = arrays.rolling_hashes(words.hashes(), width)[starts].view(np.int64)
            yield pa.record_batch(
                {
                    "key": keys,
                    **_word_ranges_to_spans(batch, words, starts, starts + width),
                }
            )

    n_words = total_bytes(texts) / _BYTES_PER_WORD
    n_bytes = n_words * 2 / (shingles_per_window + 1) * _BYTES_PER_ENTRY
    duplicate_minhashes = find_duplicate_key_rows(
        texts, compute_window_minhashes, "key bigint, doc_id bigint, word int", n_bytes
    )
    collisions, n_collisions, _ = materialize_with_stats(
        duplicate_minhashes.drop("key")
    )

    # Compare all occurrences again, since a later one may overlap more with another occurrence than with the first.
    by_document = collisions.groupBy("doc_id").agg(
        F.collect_list("word").alias("collisions")
    )
    candidate_texts = (
        Lookup(by_document, "doc_id")
        .fetch(texts)
        .select("doc_id", "text", "collisions")
    )
    n_bytes = n_collisions * shingles_per_window * _BYTES_PER_ENTRY
    return find_duplicate_key_rows(
        candidate_texts,
        hash_nearby_shingles,
        f"key bigint, {SPAN_SCHEMA}",
        n_bytes,
        but_first=True,
    ).drop("key")


def _shingles_near(
    positions: np.ndarray,
    position_bounds: np.ndarray,
    word_bounds: np.ndarray,
    width: int,
    radius: int,
) -> np.ndarray:
    """Return the start indices of shingles that begin within ``radius`` words of any of their text's ``positions``."""
    text_idx = arrays.owners(position_bounds)
    min_starts = word_bounds[text_idx] + np.maximum(positions - radius, 0)
    max_starts = np.minimum(
        word_bounds[text_idx] + positions + radius, word_bounds[text_idx + 1] - width
    )
    in_range = np.zeros(word_bounds[-1], bool)
    in_range[arrays.concat_ranges(min_starts, max_starts - min_starts + 1)] = True
    return np.flatnonzero(in_range)


def _extract_paragraphs(
    batch: pa.RecordBatch, width: int, min_words: int
) -> tuple[dict[str, np.ndarray], ShingleSets]:
    words = TokenizedTexts.of(batch["text"])
    bounds = np.union1d(
        words.bounds,
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
    )
    is_long_line = np.diff(bounds) >= min_words
    is_text_boundary = np.isin(bounds, words.bounds)
    is_paragraph_boundary = (
        is_text_boundary
        | np.append(is_long_line, False)
        | np.append(False, is_long_line)
    )
    bounds = bounds[is_paragraph_boundary]
    is_text_boundary = is_text_boundary[is_paragraph_boundary]
    eligible = np.flatnonzero(
        (np.diff(bounds) >= min_words) | (is_text_boundary[:-1] & is_text_boundary[1:])
    )
    starts = bounds[eligible]
    ends = bounds[eligible + 1]
    return _word_ranges_to_spans(batch, words, starts, ends), ShingleSets.of(
        words.hashes(), starts, ends, width
    )


def _word_ranges_to_spans(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert word index ranges to byte spans with the columns of ``SPAN_SCHEMA``."""
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    return {
        "doc_id": batch["doc_id"].to_numpy()[text_idx],
        "start": (words.starts[starts] - words.text_starts[text_idx]).astype(np.int32),
        "end": (words.ends[ends - 1] - words.text_starts[text_idx]).astype(np.int32),
    }
