"""Spelling suggestions for query words, based on the product name vocabulary.

Candidates are matched with an equi-join on edit patterns, which avoids pairwise comparisons. Each dictionary word
is indexed by itself and by every variant with one letter replaced by '?'. A misspelt word is looked up by all of
its single-edit patterns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import plain_words, stem_words
from shelfrank.operators.analysis import Analyzer, build_stem_dictionary
from shelfrank.operators.grouping import fingerprint, first_per_key

# Edit patterns for ``word`` at position ``i``, which ranges from 0 to the word length.
_SUBSTITUTION_PATTERN = (
    "concat(left(word, i), if(i < length(word), '?', ''), substr(word, i + 2))"
)
_INSERTION_PATTERN = "concat(left(word, i), '?', substr(word, i + 1))"
_DELETION_PATTERN = "concat(left(word, i), substr(word, i + 2))"
_TRANSPOSITION_PATTERN = (
    "concat(left(word, i), reverse(substr(word, i + 1, 2)), substr(word, i + 3))"
)


def suggest_corrections(
    requests: DataFrame, products: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return each query ``word`` that matches no product name, with its ``n_requests`` and a ``suggestion``.

    The suggestion is the most frequent dictionary word within one substitution, insertion, deletion or adjacent
    transposition, or null if there is none.
    """
    dictionary = build_stem_dictionary(products, analyzer)
    unmatched_words = _count_query_words(requests, analyzer).join(
        dictionary, "stem", "left_anti"
    )
    frequency_order = [F.desc("n_occurrences"), F.asc_nulls_last("suggestion")]
    # Queries are split on '_', so words containing an underscore are not searchable.
    dictionary_patterns = _with_edit_patterns(
        dictionary.where("NOT contains(word, '_')"), _SUBSTITUTION_PATTERN
    )
    candidates = first_per_key(
        dictionary_patterns.selectExpr(
            "pattern", "word AS suggestion", "n_occurrences"
        ),
        ["pattern"],
        frequency_order,
    )
    query_patterns = _with_edit_patterns(
        unmatched_words,
        _SUBSTITUTION_PATTERN,
        _INSERTION_PATTERN,
        _DELETION_PATTERN,
        _TRANSPOSITION_PATTERN,
    )
    suggestions = first_per_key(
        query_patterns.join(candidates, "pattern", "left"), ["word"], frequency_order
    )
    return suggestions.select("word", "n_requests", "suggestion", "n_occurrences")


def _count_query_words(requests: DataFrame, analyzer: Analyzer) -> DataFrame:
    query_counts = requests.groupBy("query_text").agg(
        F.count_distinct("request_id").alias("n_requests")
    )
    return (
        analyzer.split(query_counts, "query_text", plain_words)
        .select(F.explode_outer(F.array_distinct("kept")).alias("word"), "n_requests")
        .dropna()
        .groupBy("word")
        .agg(F.sum("n_requests").alias("n_requests"))
        .withColumn("stem", stem_words(F.array("word"))[0])
    )


def _with_edit_patterns(words: DataFrame, *patterns: str) -> DataFrame:
    return (
        words.withColumn("i", F.explode(F.sequence(F.lit(0), F.length("word"))))
        .withColumn("pattern", F.explode(F.array(*map(F.expr, patterns))))
        .withColumn("pattern", fingerprint(F.col("pattern")))
    )
