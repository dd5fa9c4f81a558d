"""Tests for the language identification and toxicity classifiers, including accuracy on held-out documents."""

import re
from statistics import median

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import plans
from shelfrank.llm.common.tables import read_corpus_table
from shelfrank.llm.language_id import (
    identify_languages,
    train_language_model,
    median_scores_by_language,
)
from shelfrank.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparison import get_sample_data_dir
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    table,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The three in the same family (da, sv, no) differ by a single letter.
ALPHABETS = {
    "da": "aeiklmnrstø",
    "sv": "aeiklmnrstö",
    "no": "aeiklmnrstå",
    "fr": "aeioudpqé",
    "xx": "zwyh",
}
# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["grobnak", "zzarfle", "wuxquid"]


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    documents = read_corpus_table(spark, data_dir, "documents")
    rows = (
        plans.document_languages(spark, data_dir)
        .join(documents.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
    assert (
        sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out) > 0
    )


def test_language_id_handles_related_languages_and_edge_cases(spark):
    rows = [
        (n, generate_text(n, 40, letters), lang)
        for n, (lang, letters) in enumerate(list(ALPHABETS.items()) * 30)
    ]
    rows += [rows[0], (None, "unlabelled", None), (900, None, "yy"), (901, "123", "yy")]
    model = train_language_model(
        table(spark, rows, LABELLED_SCHEMA), examples_per_language=25
    )
    assert model.languages == {
        "Germanic": ["da", "no", "sv"],
        "Romance": ["fr"],
        "xx": ["xx"],
    }
    assert len(model.pair_machines) == 3

    expected = {
        generate_text(1_000, 60, letters).upper(): lang
        for lang, letters in ALPHABETS.items()
    }
    expected[
        generate_text(1, 3_000, ALPHABETS["fr"])
        + " "
        + generate_text(2, 200_000, ALPHABETS["sv"])
    ] = "sv"
    expected |= dict.fromkeys([None, "", " \n", "12 + 3 🙂"], "und")
    predictions = identify_languages(corpus(spark, list(expected)), model).collect()
    assert len(predictions) == len(expected) + 2
    for row in predictions:
        assert (row.lang_pred, row.score > 0) == (
            expected[row.text],
            expected[row.text] != "und",
        )
        assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"extra"}


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([(1, "only", "en")], ("en", 1))]
)
def test_language_id_with_zero_or_one_training_language(spark, rows, verdict):
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(corpus(spark, ["text"]), model).collect()
    } == {verdict}
    assert identify_languages(corpus(spark, []), model).collect() == []


def test_median_scores_use_all_distinct_texts(spark):
    rows = [
        (n, generate_text(n, 2 + n % 9, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["da", "sv"] * 1_100 + ["fr"] * 2)
    ]
    ignored_rows = [(None, rows[0][1], "da")] * 1_500 + [
        (-1, "123", "sv"),
        (-2, None, "fr"),
        (-3, "unlabelled", None),
    ]
    labelled_df = table(spark, rows + ignored_rows, LABELLED_SCHEMA)
    model = train_language_model(labelled_df)
    predictions = identify_languages(
        table(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    expected = {
        lang: median(row.score for row in predictions if row.lang == lang)
        for lang in ("da", "sv", "fr")
    }
    assert median_scores_by_language(labelled_df, model) == pytest.approx(
        expected, abs=1e-5
    )


def test_training_uses_multiple_shards_and_deduplicates_texts(spark):
    # The two synthetic languages share an alphabet, so the model can only classify texts it was trained on.
    rows = [
        (n, generate_text(n, 12, "abcdefghijklmnopqrstuvwxyz"), lang)
        for n, lang in enumerate(["da", "sv"] * 200)
    ]
    rare_rows = [(-n, generate_text(n, 40, ALPHABETS["xx"]), "xx") for n in (1, 2, 3)]
    duplicates = (
        [(None, *rows[0][1:])] * 150
        + [(1_000 + n, *rows[1][1:]) for n in range(150)]
        + rows[2:5]
    )
    labelled_df = table(spark, rows + rare_rows, LABELLED_SCHEMA)
    predictions, predictions_with_duplicates = (
        identify_languages(
            labelled_df, train_language_model(train_df, examples_per_language=50)
        )
        .sort("doc_id")
        .collect()
        for train_df in (
            labelled_df,
            table(spark, duplicates + rare_rows + rows, LABELLED_SCHEMA),
        )
    )
    assert [row.lang_pred for row in predictions[:3]] == ["xx"] * 3
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.8 * len(
        predictions
    )
    assert [row.score for row in predictions_with_duplicates] == pytest.approx(
        [row.score for row in predictions]
    )


def test_training_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    rows = [
        (n, generate_text(n, 12, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["da", "sv"] * 10)
    ]
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    original_collect = type(labelled_df).collect
    monkeypatch.setattr(
        type(labelled_df), "collect", lambda df: df.explain() or original_collect(df)
    )
    train_language_model(labelled_df)
    stages = re.split("Physical Plan|Exchange", capsys.readouterr().out)
    assert (
        max(len(re.findall("InArrow|InPandas|EvalPython", stage)) for stage in stages)
        == 1
    )


def test_training_is_independent_of_batch_size_and_partition_count(spark):
    rows = [
        (n, generate_text(n, 6, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["da", "sv"] * 600)
    ]
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    classifiers = []
    for batch_size, n_partitions in ((10_000, 1), (7, 40)):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        model = train_language_model(
            session.read.parquet(*labelled_df.inputFiles()), examples_per_language=50
        )
        classifiers.append(model.pair_machines["da", "sv"])
    assert (
        abs(classifiers[0].weights - classifiers[1].weights).max()
        < 1e-6
        < abs(classifiers[0].weights).max()
    )
    assert classifiers[0].probability.slope == pytest.approx(
        classifiers[1].probability.slope
    )


def test_toxicity_accuracy_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels")
    rows = (
        plans.document_toxicity(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    toxic_preds, non_toxic_preds = (
        [row.predicted for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.85 * len(toxic_preds) > 50
    assert sum(non_toxic_preds) <= 0.02 * len(non_toxic_preds)


def test_detects_single_toxic_word_in_long_text_and_unseen_inflections(spark):
    texts = [
        generate_text(n, 60)
        + (f" {TOXIC_WORDS[n % 3]}{n} " if n % 4 == 0 else " ")
        + generate_text(-n, 9)
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (200, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        corpus(spark, [*texts, None]), table(spark, labels, "doc_id bigint, toxic int")
    )

    long_text = generate_text(500, 100_000)
    expected = {
        long_text: False,
        long_text + " GROBNAKS!": True,
        "Zzarfled.": True,
        "xgrobnak": False,
    } | dict.fromkeys(EDGE_CASE_TEXTS, False)
    scored = score_toxicity(corpus(spark, list(expected)), model).collect()
    assert len(scored) == len(expected) + 2
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == expected[row.text]
        for row in scored
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity_model(
        corpus(spark, []), table(spark, [], "doc_id bigint, toxic int")
    )
    assert (
        score_toxicity(corpus(spark, ["text", None]), model)
        .agg(F.max("score"))
        .first()[0]
        < 0.5
    )
    assert score_toxicity(corpus(spark, []), model).collect() == []
