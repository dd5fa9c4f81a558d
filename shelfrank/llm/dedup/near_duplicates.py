"""Detect near-duplicate documents using SuperMinHash signatures, LSH banding, exact verification and union-find.

Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased. A document with
fewer words has a single shingle. Null or blank texts have an empty set and never match. Rows with a null id are
dropped, and the rest are deduplicated by id.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common.documents import encode_documents, deduplicate_by_id
from shelfrank.llm.common.parcels import Batches
from shelfrank.llm.common.staging import staged_result
from shelfrank.llm.common.words import TokenizedTexts, slices
from shelfrank.llm.dedup.banding import assign_components
from shelfrank.llm.dedup.shingles import SKETCH_SCHEMA, Banding, ShingleSets
from shelfrank.operators.lookup import Lookup


@staged_result
def near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    recall: float = 0.99999,
    max_signature: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for each document.

    Every match is verified on the full shingle sets. The bands are tuned so that a pair at exactly ``similarity``
    collides with probability ``recall``, and more similar pairs with higher probability.
    """
    banding = Banding.tuned(similarity, recall, max_signature)
    texts = encode_documents(documents).withColumnRenamed("doc_id", "id")

    def shingle_batch(batch: pa.RecordBatch) -> ShingleSets:
        words = TokenizedTexts.of(batch["text"])
        return ShingleSets.of(
            words.hashes(), words.bounds[:-1], words.bounds[1:], width
        )

    def compute_sketches(batches: Batches) -> Batches:
        for batch in slices(batches):
            sets = shingle_batch(batch)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    **sets.sketch(banding.keys(sets.superminhash(banding.size))),
                }
            )

    def compute_shingle_sets(batches: Batches) -> Batches:
        for batch in slices(batches):
            yield pa.record_batch(
                {"id": batch["id"], "shingles": shingle_batch(batch).as_lists()}
            )

    def get_shingle_sets(candidates: DataFrame) -> DataFrame:
        candidate_texts = Lookup(candidates.select("id"), "id").fetch(texts)
        return candidate_texts.mapInArrow(
            compute_shingle_sets, "id bigint, shingles array<bigint>"
        )

    groups = assign_components(
        texts.mapInArrow(compute_sketches, f"id bigint, {SKETCH_SCHEMA}"),
        get_shingle_sets,
        similarity,
    )
    result = groups.select(
        "id", "n_shingles", "component", F.col("id") == F.col("component")
    )
    return result.toDF("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns."""
    duplicate_ids = Lookup(
        near_duplicate_groups(documents, **options).where("NOT kept").select("doc_id"),
        "doc_id",
    )
    return deduplicate_by_id(documents).join(
        duplicate_ids.hinted(), "doc_id", "left_anti"
    )
