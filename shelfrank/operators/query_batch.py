"""Tokenize queries and weight their terms using index statistics.

A product's score is the sum of query weight times document weight over the terms its name shares with the query.
Both weights include the IDF, so scores are never negative. A score of 0 still counts as a match.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.scoring import SCORE_DECIMALS
from shelfrank.operators.index import SearchIndex, with_term_stats
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import collect_if_small, materialize

# Maximum number of query terms to broadcast and push down as a filter on the index scan.
MAX_PUSHED_TERMS = 20_000
# Upper bound on the size of the weight and score-bound columns added to each term.
_DERIVED_BYTES_PER_TERM = 256


@dataclass(frozen=True)
class QueryBatch:
    """A batch of tokenized queries. ``terms`` has one row per query and distinct term; ``key`` is its query id column.

    For a small batch, ``n_terms`` and ``n_bytes`` hold the row count and size of ``terms``, which bound the size of
    derived data, and ``index`` is filtered to those terms. For a larger batch, both are None.
    """

    index: SearchIndex
    terms: DataFrame
    key: str
    n_terms: int | None = None
    n_bytes: int | None = None

    @classmethod
    def of(
        cls,
        index: SearchIndex,
        queries: DataFrame,
        key: str = "query_id",
        symmetric: bool = False,
    ) -> "QueryBatch":
        """Build a batch by tokenizing each ``query_text``, preserving the other query columns."""
        terms = index.analyzer.query_terms(queries, symmetric)
        if key != "query_text":
            terms = terms.drop("query_text")
        local_terms = collect_if_small(terms, MAX_PUSHED_TERMS)
        if local_terms is None:
            return cls(index, materialize(terms), key)
        filtered_index = index.narrowed_to(set(local_terms["term"].to_pylist()))
        return cls(
            filtered_index,
            terms.sparkSession.createDataFrame(local_terms),
            key,
            len(local_terms),
            local_terms.nbytes,
        )

    def where(self, condition: Column | str) -> "QueryBatch":
        """Filter the batch by a condition on query-level columns."""
        return replace(self, terms=self.terms.where(condition))

    def max_hits(self, n: int) -> int | None:
        """Return an upper bound on the row count for ``n`` hits per query or per term, or None if unknown."""
        return None if self.n_terms is None else self.n_terms * n

    def lookup(self, df: DataFrame, key: str) -> Lookup:
        """Build a lookup from ``df``, which must hold each batch term at most once, plus derived numeric values."""
        if self.n_terms is None:
            return Lookup(df, key)
        return Lookup(
            df, key, self.n_terms, self.n_bytes + self.n_terms * _DERIVED_BYTES_PER_TERM
        )

    def weighted_terms(self) -> DataFrame:
        """Return the query terms present in the index, with ``df``, ``idf`` and ``weight``.

        A posting's contribution to the query's score is its impact multiplied by ``weight``.
        """
        return self._weighted(self.index.terms.select("term", "df"))

    def terms_with_bar(
        self,
        max_depth: int,
        depth: Column | None = None,
        decimals: int = SCORE_DECIMALS,
        with_products: bool = False,
    ) -> DataFrame:
        """Return the weighted terms with ``top_impact`` and ``bar``, a score threshold that the query's top hits reach.

        If ``depth`` postings of a term reach a given impact, that term alone guarantees a minimum score for ``depth``
        products. The threshold is the highest such score, minus a margin for ties after rounding.
        ``with_products`` keeps each term's ``ladder``, including the ids of its highest-impact products.
        """
        depth = F.lit(max_depth) if depth is None else depth
        impact_at_depth = F.array_max(
            F.filter("ladder", lambda entry: entry.reached_by >= depth).impact
        )
        threshold = F.max(
            F.col("weight") * F.coalesce(impact_at_depth, F.lit(0.0))
        ).over(Window.partitionBy(self.key))
        bounds = {
            "bar": threshold - 2 * 10.0**-decimals,
            "top_impact": F.array_max("ladder.impact"),
        }
        terms = self._weighted(
            self.index.impact_ladders(max_depth, with_products)
        ).withColumns(bounds)
        return terms if with_products else terms.drop("ladder")

    def _weighted(self, term_stats: DataFrame) -> DataFrame:
        if self.n_terms is None:
            terms = with_term_stats(self.terms, term_stats, self.key)
        else:
            terms = term_stats.join(F.broadcast(self.terms), "term")
        idf = self.index.idf()
        return terms.withColumns(
            {"idf": idf, "weight": idf * idf * self.index.query_impact()}
        )
