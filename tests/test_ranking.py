"""Tests for lexical and dense ranking on examples small enough to verify by hand."""

import numpy as np
import pytest

from shelfrank.jobs import training
from shelfrank.jobs.searching import answer_requests, create_query_batch, search
from shelfrank.operators import dense, lexical, ranker
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.encoders import ModelEncoder, WordVectorEncoder
from shelfrank.operators.index import Corpus, SearchIndex
from shelfrank.sources.table_set import TableSet


def make_products_df(spark, *names):
    return spark.createDataFrame(
        list(enumerate(names, start=1)), "product_id bigint, name string"
    )


def group_hits_by_query(hits) -> dict[int, list[tuple[int, float]]]:
    hits_by_query = {}
    for hit in sorted(hits.collect()):
        hits_by_query.setdefault(hit.query_id, []).append(
            (hit.product_id, round(hit.score, 6))
        )
    return hits_by_query


@pytest.fixture(scope="module")
def sportswear(spark):
    names = (
        "Acme running shoes",
        "running shorts and running socks",
        "red t-shirt",
        "The red shoes",
    )
    return SearchIndex.of(make_products_df(spark, *names), Analyzer.english())


@pytest.fixture(scope="module")
def compass(spark):
    vectors = [("north", [0.0, 2.0]), ("east", [2.0, 0.0]), ("south", [0.0, -2.0])]
    encoder = WordVectorEncoder(
        spark.createDataFrame(vectors, "token string, embedding array<float>")
    )
    return dense.ProductVectors.of(
        make_products_df(spark, "south", "north south", "North", "north-east", None),
        encoder,
    )


def test_lexical_scores(spark, sportswear):
    assert sportswear.corpus == Corpus(n_docs=4, n_empty=0, n_words=11, n_postings=10)
    queries = create_query_batch(
        spark, ["red shoes", "red shoes!", "t-shirt", "running", "absent"]
    )
    assert group_hits_by_query(lexical.search(sportswear, queries)) == {
        0: [(4, 0.094664), (3, 0.047332), (1, 0.028417)],
        1: [(4, 0.056834), (3, 0.028417), (1, 0.017061)],
        2: [(3, 0.274778)],
        3: [(2, 0.058356), (1, 0.050801)],
    }


def test_symmetric_queries_ignore_punctuation_and_stop_words(spark, sportswear):
    hits = lexical.search(
        sportswear, create_query_batch(spark, ["the red shoes!"]), n=2, symmetric=True
    )
    assert group_hits_by_query(hits) == {0: [(4, 0.094664), (3, 0.047332)]}


def test_terms_with_zero_or_negative_idf_still_match(spark):
    index = SearchIndex.of(
        make_products_df(spark, "all most", "all most", "all few"), Analyzer()
    )
    hits = group_hits_by_query(
        lexical.search(index, create_query_batch(spark, ["most", "all"]))
    )
    assert hits[0] == [(1, 0.0), (2, 0.0)]
    assert [product_id for product_id, score in hits[1] if score > 0] == [1, 2, 3]


def test_dense_search_skips_top_hit_by_default(spark, compass):
    ranking = [(3, 1.0), (4, 0.707107), (2, 0.0), (1, -1.0)]
    assert group_hits_by_query(
        dense.search(compass, create_query_batch(spark, ["north"]), skip=0)
    ) == {0: ranking}
    assert group_hits_by_query(
        dense.search(compass, create_query_batch(spark, ["north"]))
    ) == {0: ranking[1:]}


def test_out_of_vocabulary_query_scores_all_products_zero(spark, compass):
    hits = dense.search(compass, create_query_batch(spark, ["west", None]), n=2)
    assert group_hits_by_query(hits) == {0: [(2, 0.0), (3, 0.0)]}


def test_model_encoder_accepts_any_callable(spark):
    encoder = ModelEncoder(
        lambda: lambda texts: np.array(
            [[text.count("a"), text.count("b")] for text in texts]
        )
    )
    product_vectors = dense.ProductVectors.of(
        make_products_df(spark, "bb", "ab", "aaa"), encoder
    )
    hits = dense.search(product_vectors, create_query_batch(spark, ["a"]), skip=0)
    assert group_hits_by_query(hits) == {0: [(3, 1), (2, 0.707107), (1, 0)]}


def test_search_rejects_unknown_model_type(spark, odd):
    with pytest.raises(ValueError, match="unknown model type"):
        search(odd.layout, create_query_batch(spark, ["boots"]), "BM25")


def test_reports_unknown_models_and_answers_valid_requests(
    spark, tmp_path, sportswear, compass
):
    rows = [
        (1, "shorts", "bm25"),
        (2, "north", "BERT"),
        (3, "north", "bert"),
        (3, "north", "bert"),
        (4, "red", None),
    ]
    requests = spark.createDataFrame(
        rows, "request_id bigint, query_text string, model_type string"
    )
    hits = answer_requests(
        requests.selectExpr("*", "1 AS top_n"), sportswear, compass, str(tmp_path)
    )
    assert dict(hits.select("request_id", "name").collect()) == {
        1: "running shorts and running socks",
        2: "north-east",
    }
    assert sorted(
        row.request_id
        for row in TableSet(spark, str(tmp_path)).read("unknown_models").collect()
    ) == [3, 4]


def test_holdout_grades_do_not_leak_into_saved_ranker(spark, tmp_path):
    def train_and_predict(holdout_grade: float):
        features = {
            name: f"id * {step} % 7 / 7 AS {name}"
            for step, name in enumerate(ranker.FEATURES, start=1)
        }
        grade_expr = f"DOUBLE(if(id % {ranker.HOLDOUT_MODULUS} = 0, {holdout_grade}, id % 7 / 3)) AS mean_grade"
        examples = spark.range(100).selectExpr(
            "id AS query_id", grade_expr, *features.values()
        )
        path = str(tmp_path / str(holdout_grade))
        training.train_ranker(examples, path)
        predictions = ranker.predict(training.load_ranker(path), examples)
        return dict(
            predictions.select("query_id", "predicted").collect()
        ), training.read_ranker_report(spark, path)

    (predicted, report), (predicted_with_other_holdout, _) = train_and_predict(
        0.0
    ), train_and_predict(3.0)
    assert predicted == pytest.approx(predicted_with_other_holdout)
    training_mean = np.mean(
        [query_id % 7 / 3 for query_id in range(100) if query_id % 5]
    )
    expected_mses = (
        np.mean([predicted[query_id] ** 2 for query_id in range(0, 100, 5)]),
        training_mean**2,
    )
    assert tuple(report.first()) == pytest.approx((80, 20, *expected_mses))
