"""Accuracy tests for approximate queries and trained models, against brute-force results or held-out data."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.word_vectors import learn_word_vectors
from shelfrank.plans import (
    combined,
    dense,
    dense_sql,
    index,
    index_sql,
    reports,
    request_log,
)
from shelfrank.plans.common_sql import BATCH_QUERIES, build_statement, unit_vectors_cte
from shelfrank.plans.request_log_sql import REQUEST_RANKING
from tests.comparison import run_duckdb_query

QUERY_VECTORS_SQL = build_statement(
    BATCH_QUERIES,
    unit_vectors_cte("encoded", "queries", "query_id", "query_text"),
    "SELECT * FROM encoded",
)


def rows(data_dir, sql):
    return run_duckdb_query(data_dir, sql)[1]


def get_nonzero_vectors(vector_rows) -> pd.DataFrame:
    vectors = pd.DataFrame({row[0]: row[-1] for row in vector_rows}).T
    return vectors[vectors.any(axis=1)]


@pytest.fixture(scope="module")
def product_vectors(data_dir):
    return get_nonzero_vectors(rows(data_dir, dense_sql.PRODUCT_VECTORS))


@pytest.fixture(scope="module")
def words_of(data_dir):
    stop_words = {word for (word,) in rows(data_dir, "SELECT word FROM stop_words")}
    return lambda text: [
        word
        for word in re.findall("[a-z0-9]+", (text or "").lower())
        if word not in stop_words
    ]


@pytest.fixture(scope="module")
def known_words(data_dir, words_of):
    counts = Counter(
        word
        for (name,) in rows(data_dir, "SELECT name FROM products")
        for word in words_of(name)
    )
    return {word: count for word, count in counts.items() if count >= 5}


def assert_ranked(hits: pd.DataFrame) -> None:
    """Assert that each query's hits are unique and ranked by descending score, with ties broken by hit ID.

    Expects columns in the order: query, rank, hit ID, score.
    """
    query_col, _, hit_col, _ = hits.columns
    sorted_hits = hits.assign(key=-hits.score.round(6)).sort_values(
        [query_col, "key", hit_col]
    )
    assert (sorted_hits.groupby(query_col).cumcount() == sorted_hits["rank"]).all()
    assert not hits.duplicated([query_col, hit_col]).any()


def compute_recall_at_10(hits: pd.DataFrame, similarities: pd.DataFrame) -> float:
    query_col, _, hit_col, _ = hits.columns
    assert_ranked(hits)
    assert hits.groupby(query_col).size().to_dict() == dict.fromkeys(
        similarities.index, 10
    )
    query_idx = similarities.index.get_indexer(hits[query_col])
    hit_idx = similarities.columns.get_indexer(hits[hit_col])
    np.testing.assert_allclose(
        hits.score, similarities.to_numpy()[query_idx, hit_idx], atol=1e-9
    )
    tenth_best_scores = np.partition(similarities.to_numpy(), -10, axis=1)[:, -10]
    return (hits.score >= tenth_best_scores[query_idx] - 1e-6).mean()


def test_approx_dense_search_recall_is_at_least_90_percent(
    spark, data_dir, product_vectors
):
    similarities = (
        get_nonzero_vectors(rows(data_dir, QUERY_VECTORS_SQL)) @ product_vectors.T
    )
    assert (
        compute_recall_at_10(
            dense.approx_dense_search(spark, data_dir).toPandas(), similarities
        )
        >= 0.9
    )


def test_approx_similar_products_recall_is_at_least_80_percent(
    spark, data_dir, product_vectors
):
    similarities = product_vectors @ product_vectors.T
    np.fill_diagonal(similarities.values, -2)
    assert (
        compute_recall_at_10(
            dense.approx_similar_products(spark, data_dir).toPandas(), similarities
        )
        >= 0.8
    )


def test_approx_bm25_search_recall_is_at_least_90_percent_with_exact_scores(
    spark, data_dir
):
    columns, exact_hits = run_duckdb_query(
        data_dir, build_statement(REQUEST_RANKING, "SELECT * FROM lexical")
    )
    exact_hits = pd.DataFrame(exact_hits, columns=columns).rename(
        columns={"query_id": "query_text"}
    )
    top_scores = exact_hits[exact_hits["rank"] < 10].groupby("query_text").score
    hits = request_log.approx_bm25_search(spark, data_dir).toPandas()
    assert_ranked(hits)
    assert hits.groupby("query_text").size().to_dict() == top_scores.size().to_dict()
    np.testing.assert_allclose(
        hits.score,
        hits.merge(exact_hits, "left", ["query_text", "product_id"]).score_y,
        atol=1e-9,
    )
    assert (hits.score >= hits.query_text.map(top_scores.min()) - 1e-6).mean() >= 0.9


def test_clusters_are_compact_and_converged(spark, data_dir, product_vectors):
    assignments = (
        dense.vector_clusters(spark, data_dir).toPandas().set_index("product_id")
    )
    assert sorted(assignments.index) == sorted(product_vectors.index)
    assert assignments.cell.between(0, 31).all()
    vectors = product_vectors.loc[assignments.index]
    centroids = vectors.groupby(assignments.cell).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(assignments)), centroids.index.get_indexer(assignments.cell)
    ]
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum() / 2
    assert (
        assignments.cell.groupby(vectors.round(12).apply(tuple, axis=1)).nunique().max()
        == 1
    )


def test_trained_word_vectors_capture_word_similarity(spark, data_dir, known_words):
    word_vectors = (
        dense.train_word_vectors(spark, data_dir).toPandas().set_index("word")
    )
    assert word_vectors.n_occurrences.to_dict() == known_words
    vectors = np.stack(word_vectors.embedding)
    assert vectors.shape[1] == 32
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1)
    reference = (
        get_nonzero_vectors(rows(data_dir, "SELECT * FROM token_vectors"))
        .reindex(word_vectors.index)
        .to_numpy()
    )
    reference = np.nan_to_num(
        reference / np.linalg.norm(reference, axis=1, keepdims=True)
    )
    pairs = np.triu_indices(len(word_vectors), 1)
    similarities = (vectors @ vectors.T)[pairs]
    is_similar = (reference @ reference.T)[pairs] > 0.8
    assert (similarities[is_similar] > np.median(similarities)).mean() >= 0.75


def test_rare_words_with_shared_context_have_similar_vectors_in_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    names = [
        " ".join(f"common{word_id}" for word_id in word_ids)
        for word_ids in rng.integers(0, 2_100, (20_000, 4))
    ]
    for group, member, _ in np.ndindex(20, 2, 12):
        names.append(
            " ".join(
                [
                    f"rare{group}x{member}",
                    *(f"beside{group}x{i}" for i in rng.permutation(6)[:2]),
                ]
            )
        )
    word_vectors = learn_word_vectors(
        spark.createDataFrame(pd.DataFrame({"name": names})), Analyzer()
    ).toPandas()
    assert len(word_vectors) > 2_000
    vectors = word_vectors.set_index("token").embedding
    first, second = (
        np.stack(vectors[[f"rare{group}x{member}" for group in range(20)]].tolist())
        for member in (0, 1)
    )
    similarities = first @ second.T
    assert similarities.diagonal().min() > 0.9
    assert np.abs(similarities[~np.eye(20, dtype=bool)]).mean() < 0.3


def test_learned_dense_search_hits_often_contain_a_query_token(
    spark, data_dir, words_of, known_words
):
    def load_known_tokens(sql):
        return {
            key: sorted(filter(known_words.get, words_of(text)))
            for key, text in rows(data_dir, sql)
        }

    name_tokens = load_known_tokens("SELECT product_id, name FROM products")
    query_tokens = load_known_tokens("SELECT query_id, query_text FROM search_queries")
    hits = dense.learned_dense_search(spark, data_dir).toPandas()
    assert_ranked(hits)
    assert hits.groupby("query_id").size().to_dict() == {
        query_id: 10 for query_id, tokens in query_tokens.items() if tokens
    }
    assert hits.score.between(-1, 1).all()
    assert all(name_tokens[product_id] for product_id in hits.product_id)
    assert (
        hits.groupby([hits.query_id.map(query_tokens).map(tuple), "rank"])
        .product_id.nunique()
        .max()
        == 1
    )
    has_overlap = [
        bool(set(query_tokens[hit.query_id]) & set(name_tokens[hit.product_id]))
        for hit in hits.itertuples()
    ]
    assert np.mean(has_overlap) >= 0.4


def test_learned_ranker_beats_mean_baseline_on_held_out_queries(spark, data_dir):
    mean_grades_sql = """
        SELECT query_id, product_id, avg(grade), query_text, name
        FROM relevance_labels JOIN products USING (product_id) JOIN search_queries USING (query_id)
        WHERE grade IS NOT NULL GROUP BY ALL"""
    expected = pd.DataFrame(
        rows(data_dir, mean_grades_sql),
        columns=["query_id", "product_id", "grade", "query_text", "name"],
    )
    pairs = (
        combined.learned_ranker(spark, data_dir)
        .toPandas()
        .merge(expected, "outer", validate="1:1")
    )
    np.testing.assert_allclose(pairs.mean_grade, pairs.grade)
    assert (pairs.held_out == (pairs.query_id % 5 == 0)).all()
    assert pairs.predicted.between(0, 3).all()
    assert (
        pairs.groupby(["query_text", "name"], dropna=False).predicted.nunique().max()
        == 1
    )
    held_out = pairs[pairs.held_out]
    baseline = pairs[~pairs.held_out].grade.mean()
    assert ((held_out.predicted - held_out.grade) ** 2).mean() / (
        (baseline - held_out.grade) ** 2
    ).mean() <= 0.7


@pytest.mark.parametrize(
    "query",
    [dense.approx_dense_search, dense.approx_similar_products],
    ids=lambda q: q.__name__,
)
def test_vector_index_handles_small_catalogue_with_many_duplicates(
    spark, odd_dir, query
):
    vectors = get_nonzero_vectors(rows(odd_dir, dense_sql.PRODUCT_VECTORS))
    if query is dense.approx_similar_products:
        similarities = (vectors @ vectors.T).mask(np.eye(len(vectors), dtype=bool), -2)
    else:
        similarities = get_nonzero_vectors(rows(odd_dir, QUERY_VECTORS_SQL)) @ vectors.T
    assert compute_recall_at_10(query(spark, odd_dir).toPandas(), similarities) >= 0.9


def test_cluster_distances_are_zero_with_fewer_distinct_vectors_than_cells(
    spark, odd_dir
):
    assignments = dense.vector_clusters(spark, odd_dir).toPandas()
    assert sorted(assignments.product_id) == sorted(
        get_nonzero_vectors(rows(odd_dir, dense_sql.PRODUCT_VECTORS)).index
    )
    np.testing.assert_allclose(assignments.distance, 0, atol=1e-9)


@pytest.mark.parametrize(
    "query",
    [
        dense.vector_clusters,
        dense.approx_dense_search,
        dense.learned_dense_search,
        combined.learned_ranker,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_catalogue_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_approx_frequent_terms_are_complete_and_within_error_bounds(spark, data_dir):
    ((n_products,),) = rows(data_dir, "SELECT count(*) FROM products")
    exact_counts = {
        term: doc_freq for term, doc_freq, *_ in rows(data_dir, index_sql.TERM_IDF)
    }
    estimates = dict(index.approx_frequent_terms(spark, data_dir).collect())
    assert {
        term for term, doc_freq in exact_counts.items() if doc_freq >= 0.02 * n_products
    } <= estimates.keys()
    for term, estimate in estimates.items():
        assert exact_counts[term] >= 0.015 * n_products
        assert 0 <= exact_counts[term] - estimate <= 0.002 * n_products


def test_approx_distinct_counts_are_within_5_percent(spark, data_dir):
    landed = pd.DataFrame(
        rows(data_dir, "SELECT folder_date, product_id FROM landed_products"),
        columns=["day", "id"],
    )
    estimates = reports.approx_distinct_landed(spark, data_dir).collect()
    assert {row.folder_date: row.n_rows for row in estimates} == landed.groupby(
        "day"
    ).size().to_dict()
    for day, _, daily_count, cumulative_count in estimates:
        assert daily_count == pytest.approx(
            landed[landed.day == day].id.nunique(), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            landed[landed.day <= day].id.nunique(), rel=0.05, abs=2
        )


def test_approx_price_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sql = "SELECT category_id, list(price ORDER BY price) FROM products WHERE isfinite(price) GROUP BY ALL"
    prices = dict(rows(data_dir, sql))
    estimates = reports.approx_price_quantiles(spark, data_dir).collect()
    assert {row.category_id: row.n_products for row in estimates} == {
        key: len(value) for key, value in prices.items()
    }
    for category_id, n_products, *values in estimates:
        assert values == sorted(values)
        for quantile, value in zip((0.25, 0.5, 0.75, 0.95), values):
            ranks = np.flatnonzero(np.array(prices[category_id]) == value) + 1
            assert np.abs(ranks - quantile * n_products).min() <= 0.01 * n_products + 1
