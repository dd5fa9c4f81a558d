"""Tests for tokenization and stemming."""

import re
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.functions import porter
from shelfrank.functions.text import (
    _stem_batches,
    count_stems,
    tokenize_query,
    stem_words,
)
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.index import SearchIndex
from shelfrank.plans.common_sql import build_statement, stems_cte

# Examples from Porter's paper, run through the full algorithm, plus some apparel terms.
EXPECTED_STEMS = {
    "caresses": "caress",
    "ponies": "poni",
    "cats": "cat",
    "feed": "feed",
    "agreed": "agre",
    "plastered": "plaster",
    "bled": "bled",
    "motoring": "motor",
    "sing": "sing",
    "conflated": "conflat",
    "sized": "size",
    "hopping": "hop",
    "falling": "fall",
    "fizzed": "fizz",
    "filing": "file",
    "happy": "happi",
    "sky": "sky",
    "relational": "relat",
    "rational": "ration",
    "hopefulness": "hope",
    "adoption": "adopt",
    "replacement": "replac",
    "rate": "rate",
    "cease": "ceas",
    "controll": "control",
    "roll": "roll",
    "generalizations": "gener",
    "oscillators": "oscil",
    "dresses": "dress",
    "grey": "grei",
    "leggings": "leg",
    "90s": "90",
    "as": "as",
    "": "",
}
SUFFIXES = [
    *porter.PLURAL_SUFFIXES,
    *porter.DOUBLE_SUFFIXES,
    *porter.DERIVATIONAL_SUFFIXES,
    *porter.RESIDUAL_SUFFIXES,
    "ed",
    "ing",
    "y",
    "e",
    "ll",
]
word_parts = st.text("abeilnostwy_1", max_size=4) | st.sampled_from(SUFFIXES)


@pytest.mark.parametrize("word", EXPECTED_STEMS)
def test_known_stems(word):
    assert porter.stem(word) == EXPECTED_STEMS[word]


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(word_parts, min_size=1, max_size=4).map("".join),
        min_size=50,
        max_size=100,
    )
)
def test_stemmer_matches_reference_sql(words):
    sql = build_statement(
        "words AS (SELECT unnest(?) AS word)",
        stems_cte("stemmed", "words"),
        "SELECT * FROM stemmed",
    )
    assert dict(duckdb.connect().execute(sql, [words]).fetchall()) == {
        word: porter.stem(word) for word in words
    }


def test_analyzer_tokenizes_then_removes_stop_words_then_stems(spark):
    names = [(1, "Crêpe T-Shirts"), (2, "the under_score WILLS"), (3, None)]
    trace_df = Analyzer.english().trace(
        spark.createDataFrame(names, "product_id bigint, name string")
    )
    assert sorted(trace_df.collect()) == [
        (1, ["cr", "pe", "t", "shirts"], ["cr", "pe", "shirts"], ["cr", "pe", "shirt"]),
        (
            2,
            ["the", "under_score", "wills"],
            ["under_score", "wills"],
            ["under_scor", "will"],
        ),
        (3, [], [], []),
    ]


def test_large_batches_are_stemmed_in_bounded_chunks():
    batch = pa.repeat(pa.scalar(["boots"] * 1_000), 3_000)
    words_per_chunk = [
        len(codes) for _, codes, _ in _stem_batches(iter([batch, batch[500:]]))
    ]
    assert sum(words_per_chunk) == 5_500_000
    assert max(words_per_chunk) <= 251_000


def test_stemming_long_texts_preserves_all_stems_and_row_alignment(spark):
    lengths = [None, 0, 200_000, 1, 100_000, None, 600_000, 0, 2, None]
    lengths_df = spark.createDataFrame(
        [(length,) for length in lengths], "length int"
    ).coalesce(1)
    words = F.array_repeat(F.lit("boots"), F.col("length"))
    rows = lengths_df.select(
        "length", count_stems(words), F.size(stem_words(words))
    ).collect()
    assert rows == [
        (length, {"boot": length} if length else {}, length or 0) for length in lengths
    ]


def test_indexing_long_texts_limits_arrow_batch_size(spark):
    @F.arrow_udf("bigint")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts = spark.range(200, numPartitions=1).select(
        F.concat(F.repeat(F.lit("x"), 100_000), "id").alias("name")
    )
    original_conf = spark.conf.getAll
    index = SearchIndex.of(
        texts.withColumn("product_id", get_batch_bytes("name")),
        Analyzer(),
        keep_names=False,
    )
    assert index.corpus.n_postings == 200
    assert index.documents.agg(F.max("product_id")).first()[0] < 5_000_000
    assert spark.conf.getAll == original_conf


def test_tokenize_query_matches_regex_split(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a_\n👜", repeat=length)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    tokens_by_text = dict(df.select("text", tokenize_query(df.text)).collect())
    assert tokens_by_text == {text: re.split("[^a-z0-9]+", text) for text in texts}


@pytest.mark.parametrize(
    ("symmetric", "expected"),
    [
        (False, {("the", 1, 6), ("boot", 2, 6), ("a", 1, 6), ("b", 1, 6), ("", 1, 6)}),
        (True, {("boot", 2, 3), ("a_b", 1, 3)}),
    ],
)
def test_queries_keep_stop_words_and_empty_tokens_unless_symmetric(
    spark, symmetric, expected
):
    queries = spark.createDataFrame(
        [("The boot, boots a_b!",), (None,)], "query_text string"
    )
    assert (
        set(
            Analyzer(["the"])
            .query_terms(queries, symmetric)
            .drop("query_text")
            .collect()
        )
        == expected
    )
