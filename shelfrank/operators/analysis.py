"""Text analysis for product names and queries: tokenization, stop word removal and stemming."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import (
    count_stems,
    index_words,
    tokenize_query,
    stem_words,
    to_sql_in_list,
)
from shelfrank.sources.workspace import collect_if_small, materialize

MAX_STOP_WORDS = 50_000


class Analyzer:
    """Text analyzer for a search index, configured entirely by its stop word list."""

    def __init__(self, stop_words: Iterable[str] = ()):
        self.stop_words = sorted(set(stop_words))

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> "Analyzer":
        """Load the stop words from the ``word`` column of a small table."""
        words = collect_if_small(stop_words.select("word"), MAX_STOP_WORDS)
        if words is None:
            raise ValueError(
                f"a stop word list may hold at most {MAX_STOP_WORDS} words"
            )
        return cls(words["word"].to_pylist())

    @classmethod
    def english(cls) -> "Analyzer":
        """Use Spark's default English stop words. Requires an active SparkSession."""
        return cls(StopWordsRemover.loadDefaultStopWords("english"))

    def split(
        self,
        df: DataFrame,
        text_col: str,
        tokenizer: Callable[[Column], Column] = index_words,
    ) -> DataFrame:
        """Tokenize a text column into ``words``, and add ``kept`` with the stop words removed."""
        filtered_words = F.expr(
            f"filter(words, word -> word NOT IN {to_sql_in_list(self.stop_words)})"
        )
        return df.withColumn("words", tokenizer(F.col(text_col))).withColumn(
            "kept", filtered_words
        )

    def trace(self, products: DataFrame) -> DataFrame:
        """Return the output of every analysis step for each product name."""
        return self.split(products, "name").select(
            "product_id", "words", "kept", stem_words("kept").alias("terms")
        )

    def documents(self, products: DataFrame) -> DataFrame:
        """Add each name's ``term_counts``, its length ``doc_len`` and its number of distinct terms ``n_unique``."""
        return (
            self.split(products, "name")
            .withColumns(
                {"doc_len": F.size("kept"), "term_counts": count_stems("kept")}
            )
            .select(
                *products.columns,
                "doc_len",
                F.size("term_counts").alias("n_unique"),
                "term_counts",
            )
        )

    def query_terms(self, queries: DataFrame, symmetric: bool = False) -> DataFrame:
        """Explode ``query_text`` into one row per distinct ``term``, with ``occurrences`` and ``query_len``.

        By default a query keeps its stop words and the empty tokens from leading or trailing punctuation. These
        rarely match but count towards the query length. With ``symmetric`` it is analysed exactly like a product name.
        """
        if symmetric:
            tokenized = self.split(queries, "query_text")
        else:
            tokenized = queries.withColumn("kept", tokenize_query(F.col("query_text")))
        terms = F.explode(count_stems("kept")).alias("term", "occurrences")
        return tokenized.select(
            *queries.columns, terms, F.size("kept").alias("query_len")
        )


def build_stem_dictionary(products: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct word in the product names with its stem, count and number of words sharing that stem."""
    words = (
        analyzer.split(products, "name")
        .select(F.explode_outer("kept").alias("word"))
        .dropna()
    )
    word_counts = words.groupBy("word").agg(F.count("*").alias("n_occurrences"))
    stemmed = materialize(
        word_counts.withColumn("stem", stem_words(F.array("word"))[0])
    )
    form_counts = stemmed.groupBy("stem").agg(F.count("*").alias("n_forms"))
    return stemmed.join(form_counts, "stem").select(
        "word", "stem", "n_occurrences", "n_forms"
    )


def find_frequent_terms(
    products: DataFrame, analyzer: Analyzer, support: float = 0.02, error: float = 0.002
) -> DataFrame:
    """Find every term that occurs in at least a ``support`` fraction of products, without shuffling the long tail.

    Uses lossy counting: each batch emits only the terms in more than an ``error`` fraction of its names, so
    ``df_estimate`` never overcounts, and undercounts by at most ``error`` times the number of products.
    """

    def count_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch["terms"].flatten().value_counts().flatten()
            yield pa.record_batch({"term": terms, "df": counts}).filter(
                pc.greater(counts, error * batch.num_rows)
            )

    terms = analyzer.documents(products.select("name")).select(
        F.map_keys("term_counts").alias("terms")
    )
    return (
        terms.mapInArrow(count_frequent_terms, "term string, df bigint")
        .groupBy("term")
        .agg(F.sum("df").alias("df_estimate"))
        .where(F.col("df_estimate") >= (support - 1.5 * error) * products.count())
    )
