import math

import numpy as np
import pytest

from shelfrank.llm import plans
from shelfrank.llm.common.tables import read_corpus_table
from shelfrank.llm.neighbours import ProjectedIndex
from tests.llm.corpora import table

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int
) -> list[tuple[int, float]]:
    query = vectors[query_id]
    candidates = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(query)
    }
    similarities = {
        vec_id: math.sumprod(query, vector) / math.hypot(*query) / math.hypot(*vector)
        for vec_id, vector in candidates.items()
    }
    return sorted(similarities.items(), key=lambda hit: (-hit[1], hit[0]))[:5]


def test_recall_against_brute_force(spark, data_dir):
    vectors = dict(read_corpus_table(spark, data_dir, "embeddings").collect())
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 50 == 0
        for vec_id, _ in brute_force_neighbours(vectors, query_id)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in plans.embedding_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)


def test_full_confidence_search_is_exact_with_ties_and_edge_case_vectors(
    spark, at_scale
):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(300, 12)).tolist()))
    vectors |= dict.fromkeys(range(300, 450), vectors[0]) | {
        -10: [1.0, 0.0],
        500: [3e-20, 3e-20],
        510: [7.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, vectors[0]),
        *((600 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    df = table(spark, rows, SCHEMA)

    hits = sorted(
        ProjectedIndex.build(df)
        .search(df.where("vec_id % 10 = 0"), confidence=1)
        .collect()
    )
    query_ids = sorted(query_id for query_id in vectors if query_id % 10 == 0)
    expected = [
        (query_id, rank, *hit)
        for query_id in query_ids
        for rank, hit in enumerate(brute_force_neighbours(vectors, query_id), 1)
    ]
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit.score for hit in hits] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-14
    )


def test_empty_input_returns_no_neighbours(spark):
    df = table(spark, [], SCHEMA)
    assert ProjectedIndex.build(df).search(df).collect() == []
