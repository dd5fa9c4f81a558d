"""Lexical scoring of given query-product pairs.

The cost scales with the number of pairs, not with posting list length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import B, K, impact
from shelfrank.operators.index import Corpus
from shelfrank.operators.query_batch import QueryBatch


def with_shared_terms(batch: QueryBatch, pairs: DataFrame) -> DataFrame:
    """Keep the pairs whose product is indexed, and add its ``name``, its ``doc_len`` and the ``shared`` terms."""
    terms = F.sort_array(
        F.collect_list(F.struct("term", "idf", "occurrences", "query_len"))
    )
    query_terms = batch.lookup(
        batch.weighted_terms().groupBy(batch.key).agg(terms.alias("asked")), batch.key
    )
    terms_with_tf = F.transform(
        "asked",
        lambda term: term.withField("tf", F.try_element_at("term_counts", term.term)),
    )
    shared_terms = F.coalesce(
        F.filter(terms_with_tf, lambda term: term.tf.isNotNull()), F.array()
    )
    joined = query_terms.join(
        pairs.join(batch.index.documents, "product_id"), "product_id", "left"
    )
    return joined.select(
        *pairs.columns, "name", "doc_len", shared_terms.alias("shared")
    )


def term_weights(
    term: Column, corpus: Corpus, k: float | Column = K, b: float | Column = B
) -> tuple[Column, Column]:
    """Return the query weight and the document (product name) weight of one element of ``shared``."""
    return (
        term.idf * impact(term.occurrences, term.query_len, corpus.avg_len, k, b),
        term.idf * impact(term.tf, F.col("doc_len"), corpus.avg_len, k, b),
    )


def pair_score(corpus: Corpus, k: float | Column = K, b: float | Column = B) -> Column:
    """Return the score of a row from ``with_shared_terms``, or 0 if it has no shared terms."""

    def add_term_score(score: Column, term: Column) -> Column:
        query_weight, doc_weight = term_weights(term, corpus, k, b)
        return score + query_weight * doc_weight

    return F.aggregate("shared", F.lit(0.0), add_term_score)
