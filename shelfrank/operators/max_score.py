"""Exact lexical search that prunes products which cannot reach the top hits.

Each query has a threshold (``bar``), a lower bound on the scores of its top hits. It is initialized from single terms
and raised by fully scoring their highest-impact matches. MaxScore (Turtle and Flood, 1995) is then applied per length
class. The most frequent terms, whose combined contribution cannot reach the threshold in that class, are non-essential
and their postings are skipped. A product matched by the essential terms is a candidate only if its partial score plus
the upper bound of the non-essential terms reaches the threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.scoring import ranking_order
from shelfrank.operators.grouping import top_n_per_key
from shelfrank.operators.index import length_class
from shelfrank.operators.lookup import Lookup
from shelfrank.operators.query_batch import QueryBatch
from shelfrank.sources.workspace import materialize

_SEEDS_PER_HIT = 4
# Skipping terms up to the full threshold is also exact, but would make every match of an essential term a candidate.
_NON_ESSENTIAL_SHARE = 0.5


class PrunedSearch:
    """MaxScore search for the top ``n`` hits of each query in a batch, comparing scores to ``decimals`` places."""

    def __init__(self, batch: QueryBatch, n: int, decimals: int):
        self._batch = batch
        self._index = batch.index
        self._key = batch.key
        self._n = n
        self._decimals = decimals
        self._terms = materialize(
            batch.terms_with_bar(n, decimals=decimals, with_products=True)
        )
        weighted_terms = F.sort_array(F.collect_list(F.struct("term", "weight"))).alias(
            "terms"
        )
        self._asked = batch.lookup(
            self._terms.groupBy(batch.key).agg(weighted_terms), batch.key
        )

    def hits(self) -> DataFrame:
        return self._best_of(Lookup(self.candidates(), "product_id"))

    def candidates(self) -> DataFrame:
        """Return the query-product pairs whose score may reach the query's threshold."""
        blocks = Lookup(self._walks(), "term")
        matches = self._index.join_on_term(self._index.postings, blocks).where(
            F.col("length_class") == length_class()
        )
        is_candidate = (
            F.sum(self._gain()) + F.max(F.col("unwalked") - F.col("bar")) >= 0
        )
        pairs = matches.where(self._gain() + F.col("others") >= F.col("bar")).groupBy(
            self._key, "product_id"
        )
        return pairs.agg(is_candidate.alias("hopeful")).where("hopeful").drop("hopeful")

    def _walks(self) -> DataFrame:
        """Return the posting blocks, by term and length class, that each query must scan.

        Within a length class, ``others`` is an upper bound on the contribution of all other query terms, and
        ``unwalked`` is an upper bound on the contribution of the non-essential terms.
        """
        upper_bound = F.col("weight") * F.col("peak")
        class_window = Window.partitionBy(self._key, "length_class")
        cumulative_window = class_window.orderBy(F.desc("df"), "term").rowsBetween(
            Window.unboundedPreceding, 0
        )
        bound_columns = {
            "others": F.sum(upper_bound).over(class_window) - upper_bound,
            "unwalked": F.sum(F.when(F.col("walked"), 0.0).otherwise(upper_bound)).over(
                class_window
            ),
        }
        return (
            self._terms_with_raised_bar()
            .select(
                self._key,
                "term",
                "df",
                "weight",
                "bar",
                F.posexplode("peaks").alias("length_class", "peak"),
            )
            .where("peak IS NOT NULL")
            .withColumn(
                "walked",
                F.sum(upper_bound).over(cumulative_window)
                >= _NON_ESSENTIAL_SHARE * F.col("bar"),
            )
            .withColumns(bound_columns)
            .where("walked")
            .select(self._key, "term", "length_class", "weight", "bar", *bound_columns)
        )

    def _terms_with_raised_bar(self) -> DataFrame:
        n_seeds = _SEEDS_PER_HIT * self._n
        top_postings = self._terms.select(self._key, "weight", F.inline("ladder"))
        scored_postings = top_postings.withColumn(
            "gain", F.col("weight") * F.col("impact")
        )
        seeds = top_n_per_key(
            scored_postings, [self._key], [F.desc("gain"), "product_id"], n_seeds
        )
        pairs = Lookup(
            seeds.select(self._key, "product_id").distinct(),
            "product_id",
            self._batch.max_hits(n_seeds),
        )
        nth_scores = (
            self._best_of(pairs)
            .where(F.col("rank") == self._n - 1)
            .select(self._key, "score")
        )
        threshold = F.greatest("bar", F.col("score") - 2 * 10.0**-self._decimals)
        return self._terms.join(nth_scores, self._key, "left").withColumn(
            "bar", threshold
        )

    def _gain(self) -> Column:
        return F.col("weight") * self._index.posting_impact()

    def _best_of(self, pairs: Lookup) -> DataFrame:
        candidate_docs = pairs.fetch(
            self._index.documents.select("product_id", "doc_len", "term_counts")
        )
        score = self._index.score_of("terms").alias("score")
        scores = self._asked.join(candidate_docs, "product_id").select(
            self._key, "product_id", score
        )
        top_hits = top_n_per_key(
            scores, [self._key], ranking_order(decimals=self._decimals), self._n
        )
        return top_hits.select(self._key, "rank", "product_id", "score")
