"""Autocomplete suggestions for the search box."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.grouping import top_n_per_key
from shelfrank.operators.index import with_term_stats
from shelfrank.sources.workspace import materialize

MAX_COMPLETIONS = 10


def completions(
    requests: DataFrame, index_terms: DataFrame, n: int = MAX_COMPLETIONS
) -> DataFrame:
    """For each prefix (``typed``), return the ``n`` most requested phrases that start with it and match a product.

    A phrase is the lowercased query text with whitespace normalized. ``rank`` is zero-based, and ties are broken by
    phrase in ascending order. Each task keeps only its top ``n`` per prefix, so short prefixes do not cause skew.
    """
    phrase = F.trim(F.regexp_replace(F.lower("query_text"), r"[\x20\x09-\x0D]+", " "))
    phrase_counts = requests.groupBy(phrase.alias("query_text")).agg(
        F.count_distinct("request_id").alias("n_requests")
    )
    terms = materialize(Analyzer().query_terms(phrase_counts))
    indexed_terms = with_term_stats(terms, index_terms, "query_text")
    matching_phrases = indexed_terms.selectExpr(
        "query_text AS phrase", "n_requests"
    ).distinct()
    prefix_lengths = matching_phrases.withColumn(
        "n_typed", F.explode(F.sequence(F.lit(1), F.length("phrase")))
    )
    prefixes = prefix_lengths.select(
        F.left("phrase", "n_typed").alias("typed"), "phrase", "n_requests"
    )
    top_completions = top_n_per_key(
        prefixes, ["typed"], [F.desc("n_requests"), "phrase"], n
    )
    return top_completions.select("typed", "rank", "phrase", "n_requests")
