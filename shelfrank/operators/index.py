"""The inverted index and its statistics.

Each product name is analysed and its terms are counted within a single row. Postings therefore need only an explode,
and the only shuffle in an index build is the pre-aggregated document count per term.
"""

import operator
from collections.abc import Callable, Collection
from dataclasses import astuple, dataclass, replace
from zlib import crc32

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfrank.functions.scoring import idf, impact
from shelfrank.functions.text import to_sql_in_list
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.lookup import Lookup
from shelfrank.session import small_arrow_batches
from shelfrank.sources.workspace import materialize

POSTING_COLUMNS = ["term", "product_id", "tf", "doc_len"]
_LENGTH_CLASSES = 14


@dataclass(frozen=True)
class Corpus:
    """Statistics for a set of analysed documents, including documents with no terms."""

    n_docs: int
    n_empty: int
    n_words: int
    n_postings: int

    @classmethod
    def of(cls, documents: DataFrame | Observation) -> "Corpus":
        """Compute corpus statistics. An ``Observation`` recorded during the write avoids rescanning the documents."""
        totals = (
            documents.get.values()
            if isinstance(documents, Observation)
            else documents.agg(*_corpus_aggregates()).first()
        )
        return cls(*(value or 0 for value in totals))

    @property
    def avg_len(self) -> float | None:
        return self.n_words / self.n_docs if self.n_docs else None

    def __add__(self, other: "Corpus") -> "Corpus":
        return Corpus(*map(operator.add, astuple(self), astuple(other)))

    def __sub__(self, other: "Corpus") -> "Corpus":
        return Corpus(*map(operator.sub, astuple(self), astuple(other)))


def save_with_corpus_stats(
    documents: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Corpus]:
    """Save analysed documents and return the saved DataFrame with its corpus statistics.

    The write tasks collect the statistics. Spark accepts only one attempt per task, so retries are not double-counted.
    """
    observation = Observation()
    saved = save(documents.observe(observation, *_corpus_aggregates()))
    return saved, Corpus.of(observation)


def _corpus_aggregates() -> list[Column]:
    return [
        F.count("*"),
        F.count(F.when(F.col("doc_len") == 0, 1)),
        F.sum("doc_len"),
        F.sum("n_unique"),
    ]


@dataclass(frozen=True)
class SearchIndex:
    """The analyzer, index tables and corpus statistics used by lexical search.

    * ``documents``: product_id, name, doc_len, n_unique, term_counts
    * ``postings``: term, product_id, tf, doc_len, term_hash, peak_tf (the document's maximum term frequency)
    * ``terms``: term, df, total_tf
    """

    analyzer: Analyzer
    documents: DataFrame
    postings: DataFrame
    terms: DataFrame
    corpus: Corpus

    @classmethod
    def of(
        cls, products: DataFrame, analyzer: Analyzer, keep_names: bool = True
    ) -> "SearchIndex":
        """Index product names for one-off use. Only the analysed documents are materialized; the rest are views.

        With ``keep_names=False`` the original text is not stored, which is worthwhile for long documents.
        """
        documents = analyzer.documents(products.select("product_id", "name"))
        with small_arrow_batches(products.sparkSession):
            documents, corpus = save_with_corpus_stats(
                documents if keep_names else documents.drop("name"), materialize
            )
        postings = build_postings(documents)
        return cls(analyzer, documents, postings, compute_term_stats(postings), corpus)

    def narrowed_to(self, terms: Collection[str]) -> "SearchIndex":
        """Filter the index to ``terms`` with predicates that push down to the Parquet scan of a saved index.

        Hash collisions may retain postings for a few other terms.
        """
        hashes = (
            ", ".join(str(crc32(term.encode())) for term in sorted(terms)) or "NULL"
        )
        postings = self.postings.where(f"term_hash IN ({hashes})")
        return replace(
            self,
            postings=postings,
            terms=self.terms.where(f"term IN {to_sql_in_list(terms)}"),
        )

    def impact_ladders(self, depth: int, with_products: bool = False) -> DataFrame:
        """Return each term's ``df`` and ``ladder``: its top impacts, each with a cumulative posting count.

        The list is truncated once it covers ``depth`` postings. Impact depends only on term frequency and document
        length, so even the most common term aggregates to a few rows before the window. ``peaks`` holds the term's
        maximum impact in each length class.

        With ``with_products``, each entry is one posting with its ``product_id``: the highest-impact posting in one of
        ``depth`` hash buckets per length class. This may skip a few postings, so the counts are lower bounds.
        """
        impacts = self.posting_impact()
        if with_products:
            bucket_keys = length_class().alias("length_class"), F.pmod(
                F.xxhash64("product_id"), F.lit(max(depth, 1))
            )
            top_posting = F.max(impacts).alias("impact"), F.max_by(
                "product_id", impacts
            ).alias("product_id")
            groups = self.postings.groupBy("term", *bucket_keys).agg(
                F.count("*").alias("count"), *top_posting
            )
            n_postings = F.lit(1)
            entry_fields = ["impact", "product_id"]
        else:
            groups = self.postings.groupBy("term", "tf", "doc_len").count()
            groups = groups.withColumns(
                {"impact": impacts, "length_class": length_class()}
            )
            n_postings = F.col("count")
            entry_fields = ["impact"]
        impact_window = (
            Window.partitionBy("term")
            .orderBy(F.desc("impact"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        entry = F.when(
            F.col("reached_by") - n_postings < depth,
            F.struct("reached_by", *entry_fields),
        )
        max_impacts = F.array(
            *(
                F.max(F.when(F.col("length_class") == n, F.col("impact")))
                for n in range(_LENGTH_CLASSES)
            )
        )
        return (
            groups.withColumn("reached_by", F.sum(n_postings).over(impact_window))
            .groupBy("term")
            .agg(
                F.sum("count").alias("df"),
                F.collect_list(entry).alias("ladder"),
                max_impacts.alias("peaks"),
            )
        )

    def join_on_term(self, postings: DataFrame, term_lookup: Lookup) -> DataFrame:
        """Join postings to a lookup keyed by term, splitting long posting lists across tasks to avoid skew."""
        return term_lookup.join(
            postings,
            "product_id",
            sizes=self.terms.select("term", F.col("df").alias("count")),
        )

    def idf(self) -> Column:
        """Return the inverse document frequency computed from the ``df`` column."""
        return idf(F.col("df"), self.corpus.n_docs)

    def posting_impact(self) -> Column:
        """Return the impact of a posting's term in its document."""
        return impact(F.col("tf"), F.col("doc_len"), self.corpus.avg_len)

    def peak_impact(self) -> Column:
        """Return the maximum impact of any term in a posting's document."""
        return impact(F.col("peak_tf"), F.col("doc_len"), self.corpus.avg_len)

    def score_of(self, terms: Column | str) -> Column:
        """Score a row with ``term_counts`` and ``doc_len`` against an array of (``term``, ``weight``) structs."""

        def add_term_score(acc: Column, term: Column) -> Column:
            tf = F.try_element_at("term_counts", term.term)
            return acc + F.coalesce(
                term.weight * impact(tf, F.col("doc_len"), self.corpus.avg_len),
                F.lit(0.0),
            )

        # The explode ensures the score is computed once; Spark would inline a plain column into downstream filters.
        return F.explode(F.array(F.aggregate(terms, F.lit(0.0), add_term_score)))

    def query_impact(self) -> Column:
        """Return the impact of a query term in its query."""
        return impact(F.col("occurrences"), F.col("query_len"), self.corpus.avg_len)


def length_class() -> Column:
    """Bucket document lengths by powers of two. Impacts fall steeply as the length class increases."""
    return F.least(F.floor(F.log2("doc_len")), F.lit(_LENGTH_CLASSES - 1)).cast("int")


def build_postings(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document and distinct term, including any ``extra_columns`` from the document."""
    with_peak_tf = documents.withColumn(
        "peak_tf", F.array_max(F.map_values("term_counts"))
    )
    exploded = with_peak_tf.select("*", F.explode("term_counts").alias("term", "tf"))
    postings = exploded.withColumns(
        {"tf": F.col("tf").cast("bigint"), "term_hash": F.crc32("term")}
    )
    return postings.select(*POSTING_COLUMNS, "term_hash", "peak_tf", *extra_columns)


def compute_term_stats(postings: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``df``) and total term frequency (``total_tf``)."""
    return postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def with_term_stats(
    rows: DataFrame, stats: DataFrame, salt_column: str, how: str = "inner"
) -> DataFrame:
    """Join rows to term statistics on ``term`` with a skew-resistant join, first filtering out unused terms."""
    matching_stats = stats.join(rows.select("term").distinct(), "term", "left_semi")
    return Lookup(matching_stats, "term").join(rows, salt_column, how)


def with_document_frequency(
    rows: DataFrame, terms: DataFrame, salt_column: str
) -> DataFrame:
    """Add the document frequency (``df``) of each row's ``term``, or 0 if the term is not indexed."""
    return with_term_stats(
        rows, terms.select("term", "df"), salt_column, "left"
    ).fillna(0, ["df"])


def summarize_corpus(documents: DataFrame) -> DataFrame:
    """Return one row with the corpus statistics and index size, computed in a single pass over the documents.

    Each document is counted under its first term; empty documents are counted under the null term.
    """
    exploded = documents.select(
        F.posexplode_outer("term_counts").alias("position", "term", "tf")
    )
    by_term = exploded.groupBy("term").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("docs"),
        F.sum("tf").alias("words"),
        F.count("tf").alias("postings"),
    )

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return by_term.agg(
        sum_or_zero("docs").alias("n_docs"),
        sum_or_zero(F.when(F.col("term").isNull(), F.col("docs"))).alias("n_empty"),
        sum_or_zero("words").alias("n_words"),
        F.try_divide(sum_or_zero("words"), sum_or_zero("docs")).alias("avg_len"),
        F.count("term").alias("n_terms"),
        sum_or_zero("postings").alias("n_postings"),
    )


def weighted_postings(index: SearchIndex) -> DataFrame:
    """Return each posting's ranking weight and relative term frequency (``tf_share``)."""
    idf_lookup = Lookup(index.terms.select("term", index.idf().alias("idf")), "term")
    return index.join_on_term(index.postings, idf_lookup).select(
        "term",
        "product_id",
        (F.col("tf") / F.col("doc_len")).alias("tf_share"),
        (F.col("idf") * index.posting_impact()).alias("weight"),
    )


def diff_postings(renamed_products: DataFrame) -> DataFrame:
    """Compare ``old.term_counts`` with ``term_counts`` and return a row per product and term whose count changed."""

    def build_tf_struct(_term: Column, old_tf: Column, new_tf: Column) -> Column:
        counts = {"old_tf": old_tf, "new_tf": new_tf}
        return F.struct(
            *(
                F.coalesce(tf, F.lit(0)).cast("bigint").alias(name)
                for name, tf in counts.items()
            )
        )

    tf_pairs = F.explode(
        F.map_zip_with("old.term_counts", "term_counts", build_tf_struct)
    ).alias("term", "counts")
    changes = renamed_products.select("product_id", tf_pairs).select(
        "product_id", "term", "counts.*"
    )
    return changes.where(F.col("old_tf") != F.col("new_tf"))
