import math
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from shelfrank.llm import plans, plans_sql
from shelfrank.llm.common.words import slices
from shelfrank.llm.lm import blocks, trie
from shelfrank.llm.lm.model import NgramModel, score_documents, train_ngram_model
from tests.comparison import assert_equals_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, words


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[b""] * (order - 1), *words(text), b""]
    return list(zip(*(tokens[start:] for start in range(order))))


def brute_force_scores(
    train_texts: list, texts: list, order: int, discount: float
) -> list[float]:
    def quantize(probability: float) -> float:
        return (
            trie.PROBABILITIES[trie.quantize_probabilities(np.array(probability))]
            if probability > 0
            else 0
        )

    counts = Counter(
        ngram
        for text in train_texts
        for length in range(1, order + 1)
        for ngram in extract_ngrams(text, length)
    )
    context_totals = Counter()
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def estimate_probability(ngram: tuple) -> float:
        context = ngram[:-1]
        total = context_totals[ngram[:-1]]
        if not context:
            return (counts[ngram] + 1) / (total + successor_counts[context] + 1)
        if not total:
            return estimate_probability(ngram[1:])
        backoff = quantize(discount * successor_counts[context] / total)
        return quantize(
            (counts[ngram] - discount) / total
        ) + backoff * estimate_probability(ngram[1:])

    return [
        sum(
            n * math.log10(estimate_probability(ngram))
            for ngram, n in Counter(extract_ngrams(text, order)).items()
        )
        for text in texts
    ]


def test_scores_match_brute_force(spark, tmp_path, at_scale):
    rng = random.Random(0)
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(n))
        for n in [*range(60), 50_000]
    ] + EDGE_CASE_TEXTS
    train_texts = texts[::2]
    train_ngram_model(corpus(spark, train_texts), str(tmp_path), order=4, discount=0.7)
    scored = sorted(
        score_documents(
            corpus(spark, texts), NgramModel.load(spark, str(tmp_path))
        ).collect()
    )
    assert [row.n_tokens for row in scored] == [len(words(text)) + 1 for text in texts]
    assert [row.score for row in scored] == pytest.approx(
        brute_force_scores(train_texts, texts, 4, 0.7)
    )
    with pytest.raises(FileExistsError):
        train_ngram_model(corpus(spark, train_texts), str(tmp_path))


def test_splitting_shards_across_tasks_preserves_scores(
    spark, tmp_path, at_scale, monkeypatch
):
    rng = random.Random(1)
    texts = [
        " ".join(f"the w{rng.randrange(2_000)}" for _ in range(300)) for _ in range(12)
    ]
    model = train_ngram_model(corpus(spark, texts[:8]), str(tmp_path))
    monkeypatch.setattr("shelfrank.llm.common.parcels.PART_BYTES", 500)
    scored = sorted(score_documents(corpus(spark, texts), model).collect())
    assert [row.score for row in scored] == pytest.approx(
        brute_force_scores(texts[:8], texts, 3, 0.9)
    )


@pytest.mark.parametrize(
    "part_bytes", [32 << 20, 3_000], ids=["quiet shards", "busy shards"]
)
def test_training_scores_match_separate_scoring_pass(
    spark, tmp_path, at_scale, monkeypatch, part_bytes
):
    rng = random.Random(2)
    texts = [
        " ".join(f"the w{rng.randrange(2_000)}" for _ in range(60)) for _ in range(6)
    ] + [None, "", " ", "the"]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "zebra under a repeated id"),
        (None, "no id"),
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    monkeypatch.setattr("shelfrank.llm.common.parcels.PART_BYTES", part_bytes)
    monkeypatch.setattr(blocks, "slices", partial(slices, n_bytes=1))
    served_calls, original_served = [], blocks.served
    monkeypatch.setattr(
        blocks,
        "served",
        lambda *args: served_calls.append(True) or original_served(*args),
    )
    model = train_ngram_model(documents, str(tmp_path), with_scores=True)
    assert bool(served_calls) == (part_bytes == 3_000)
    scored = sorted(model.training_scores(spark).collect())
    assert scored == sorted(score_documents(documents, model).collect())
    texts[1] = "zebra under a repeated id"
    assert [row.score for row in scored] == pytest.approx(
        brute_force_scores(texts, texts, 3, 0.9)
    )


def test_each_document_is_tokenized_once(spark, small_data_dir, monkeypatch):
    row_counts = []
    original_tokenised = blocks.tokenised
    monkeypatch.setattr(
        blocks,
        "tokenised",
        lambda df: row_counts.append(df.count()) or original_tokenised(df),
    )
    assert plans.document_likelihoods(spark, small_data_dir).count() == sum(row_counts)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    scored_df = plans.document_likelihoods(spark, data_dir)
    assert_equals_sql(
        scored_df.drop("held_out", "score"), data_dir, plans_sql.UNIGRAM_SCORES
    )
    held_out = scored_df.where("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_training_and_scoring_handle_empty_corpus(spark, tmp_path):
    model = train_ngram_model(corpus(spark, []), str(tmp_path), order=2)
    assert list(
        map(tuple, score_documents(corpus(spark, ["two words"]), model).collect())
    ) == [(0, 3, 0, 0, 0)]
    assert score_documents(corpus(spark, []), model).collect() == []


def test_empty_corpus_has_no_training_scores(spark, tmp_path):
    assert (
        train_ngram_model(corpus(spark, []), str(tmp_path), with_scores=True)
        .training_scores(spark)
        .collect()
        == []
    )
