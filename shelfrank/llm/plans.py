"""Predefined queries that apply each corpus operator to a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontamination, language_id, mixing, neighbours, toxicity
from shelfrank.llm.common.documents import in_fold
from shelfrank.llm.common.tables import read_corpus_table
from shelfrank.llm.dedup import near_duplicates, paragraphs, repeats
from shelfrank.llm.dedup.spans import cut_spans
from shelfrank.llm.lm.model import score_documents, train_ngram_model
from shelfrank.llm.warc import pages
from shelfrank.sources.workspace import new_folder_path


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC with revisit records, read the archives back, and hash each page's payload."""
    archive_dir = new_folder_path(spark, "archive")
    pages.archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    restored = pages.read_pages(
        spark,
        archive_dir,
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=F.sha1("payload"),
    )
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    model = language_id.train_language_model(documents.where(~F.col("held_out")))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a five-word shingle similarity of at least 75%, and keep the first of each group."""
    return near_duplicates.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a fifth of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and count the tokens sampled from each document."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents")).usage()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.ProjectedIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out a seventh of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_ngram_model(
        documents.where(~held_out),
        new_folder_path(spark, "ngram-model"),
        with_scores=True,
    )
    scores = model.training_scores(spark).unionByName(
        score_documents(documents.where(held_out), model)
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Deduplicate paragraphs and passages across the corpus, keeping the first occurrence of each."""
    documents = read_corpus_table(spark, data_dir, "documents")
    deduped = cut_spans(
        documents.select("doc_id", "text"), paragraphs.repeated_passages(documents)
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return deduped.select(
        *_removal_summary_columns(),
        (F.col("n_removed") > 0).alias("has_repeat"),
        text.alias("text")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of leaked items and the one it overlaps most."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches = decontamination.benchmark_matches(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks = (
        matches.where("contaminated")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("overlap"), "item_id")).alias(
                "item_id"
            ),
            F.max("overlap").alias("overlap"),
        )
    )
    summary = (
        documents.select("doc_id")
        .join(leaks, "doc_id", "left")
        .fillna(0, ["n_items", "overlap"])
    )
    return summary.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "overlap",
    )


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and hash each document's remaining content."""
    documents = read_corpus_table(spark, data_dir, "documents")
    deduped = cut_spans(
        documents.select("doc_id", "text"), repeats.repeated_spans(documents)
    )
    return deduped.select(
        *_removal_summary_columns(), F.sha2("kept", 256).alias("kept_sha256")
    )


def _removal_summary_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        F.col("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
    ]
