"""Build a training mix from raw documents: language filtering, two deduplication passes, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve the input columns. From the second stage on, rows with
a null id are dropped and rows are deduplicated by id. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontamination, language_id, mixing
from shelfrank.llm.common.documents import unique_column_name
from shelfrank.llm.common.staging import working_space
from shelfrank.llm.common.tables import read_corpus_table
from shelfrank.llm.dedup import near_duplicates, repeats, spans
from shelfrank.sources.workspace import materialize, new_folder_path

MIN_LANGUAGE_SCORE = 0.3
# Even gibberish gets a predicted language, so a text must reach this fraction of that language's median score.
TYPICAL_SCORE_RATIO = 0.65
# Short texts give less evidence in any language, so below this letter count the threshold falls linearly to the minimum.
FULL_CONFIDENCE_LETTERS = 200


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident language prediction, and fill in null ``lang`` values.

    The model is trained on the documents that have a ``lang``. Without any, no language can be identified.
    """
    label_col = unique_column_name(docs, "language")
    score_col = unique_column_name(docs, "language_score")
    model = language_id.train_language_model(docs)
    scored_docs = language_id.identify_languages(docs, model, label_col, score_col)
    valid_docs = scored_docs.where(
        _meets_language_threshold(
            F.col(label_col),
            F.col(score_col),
            language_id.median_scores_by_language(docs, model),
        )
    )
    return valid_docs.withColumn("lang", F.coalesce("lang", label_col)).drop(
        label_col, score_col
    )


def _meets_language_threshold(
    language: Column, score: Column, median_scores: dict[str, float]
) -> Column:
    median_map = F.create_map(
        *(F.lit(part) for entry in median_scores.items() for part in entry)
    )
    threshold = TYPICAL_SCORE_RATIO * F.try_element_at(
        median_map.cast("map<string, double>"), language
    )
    threshold = F.greatest(threshold, F.lit(MIN_LANGUAGE_SCORE))
    length_factor = F.least(
        F.regexp_count("text", F.lit(r"\p{L}")) / FULL_CONFIDENCE_LETTERS, F.lit(1.0)
    )
    # The first comparison short-circuits the letter count for most texts.
    return (score >= threshold) | (
        score >= MIN_LANGUAGE_SCORE + length_factor * (threshold - MIN_LANGUAGE_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts without words are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings, recompute ``n_chars``, and drop documents that lose all their words."""
    deduplicated_docs = spans.remove_spans_from_text(docs, repeats.repeated_spans(docs))
    return deduplicated_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy or a paraphrase of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as document excerpts, each with its shard, block and position within the block."""
    return mixing.mix_sources(docs).excerpts()


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder_path(spark, name)
        with working_space(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs
