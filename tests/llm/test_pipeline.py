import corpus_pipeline
from shelfrank.llm.common.tables import CORPUS_TABLES
from shelfrank.sources.workspace import materialize
from tests.llm.corpora import replace_words, generate_text, table

PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 20)


def save(spark, output_dir, **tables) -> str:
    for name, rows in tables.items():
        table(spark, rows, CORPUS_TABLES[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = {
        n: generate_text(100 + n, 20_000 if n == 0 else 150) for n in range(12)
    }
    dirty_texts = {
        20: None,
        21: "12 34",
        22: clean_texts[1],
        23: replace_words(clean_texts[2], [70]),
        24: f"{generate_text(3, 90)}<{PASSAGE}>{generate_text(4, 90)}",
        25: f"{generate_text(5, 90)}[{PASSAGE}]{generate_text(6, 90)}",
        26: PASSAGE,
        27: f"{generate_text(7, 90)} {ITEM} {generate_text(8, 90)}",
    }
    sources = ["web", "books", None]
    rows = [
        (n, text, "en" if n != 3 else None, sources[n % 3], None)
        for n, text in (clean_texts | dirty_texts).items()
    ]
    input_dir = save(
        spark,
        tmp_path,
        documents=[*rows, rows[4], (None, "no id", "en", "web", 5)],
        benchmark=[(0, ITEM, None)],
    )

    documents = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    remaining_ids = set(clean_texts | dirty_texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {22, 23}, {26}, {27}]
    ):
        documents, remaining_ids = (
            materialize(stage(spark, documents, input_dir)),
            remaining_ids - dropped_ids,
        )
        assert documents.dtypes == input_df.dtypes
        assert {row.doc_id for row in documents.collect()} - {None} == remaining_ids

    expected_texts = clean_texts | {
        n: dirty_texts[n].replace(PASSAGE, "") for n in (24, 25)
    }
    assert sorted(row[:3] + (row.n_chars,) for row in documents.collect()) == [
        (n, text, "en", len(text)) for n, text in expected_texts.items()
    ]
    excerpts = corpus_pipeline.STAGES[-1][1](spark, documents, input_dir).collect()
    assert all(
        row.text.split()
        == expected_texts[row.doc_id].split()[row.first_token :][: row.n_tokens]
        for row in excerpts
    )
    assert (
        abs(
            sum(row.n_tokens for row in excerpts)
            - 1.5 * sum(len(text.split()) for text in expected_texts.values())
        )
        <= 2
    )


def test_drops_unknown_languages_and_keeps_clean_documents(spark, data_dir):
    clean_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Synthetic data: random words simulate languages the model was not trained on.
    alphabets = ["abcdefghiklmnoprstuvé", "aeiouklmnst", "абвгдежзиклмн"]
    unknown_lang_rows = [
        (-1 - n, generate_text(n, 150, alphabets[n % 3]), None, "web", None)
        for n in range(30)
    ]
    documents = materialize(
        clean_df.union(
            spark.createDataFrame(unknown_lang_rows, CORPUS_TABLES["documents"])
        )
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, documents, data_dir)
    assert sorted(filtered_df.select("doc_id").collect()) == sorted(
        clean_df.select("doc_id").collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, save(spark, tmp_path, documents=[], benchmark=[])
        ).collect()
        == []
    )
