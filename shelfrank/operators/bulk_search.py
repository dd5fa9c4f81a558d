"""Bulk lexical search that scales to all distinct queries in a request log.

Scoring every match would cost the number of queries times the length of the common terms' posting lists, and
both grow with the data. Instead, a query's terms are sorted from rare to common, and each suffix of that list is a
*probe*: it scans only the postings of its first term and scores those products on all of its terms. Every matching
product gets its full score from the probe that starts at the rarest term it contains, and no other probe scores it
higher, so the top hits of a query are among the top hits of its probes. Queries that end in the same common
terms share those probes, so a long posting list is scanned once for all of them.

For example, "zorvette black dress" and "melnora black dress" each scan the short posting list of their own style
name, and share the two probes "dress black" and "black".
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import ranking_order
from shelfrank.operators.grouping import fingerprint, repartition_by_key, top_n_per_key
from shelfrank.operators.index import SearchIndex
from shelfrank.operators.lexical import get_top_hits
from shelfrank.operators.lookup import Lookup
from shelfrank.operators.query_batch import QueryBatch
from shelfrank.sources.workspace import materialize

# The total size of a query's suffixes is quadratic in its length, so longer queries are searched without probes.
MAX_PROBED_LENGTH = 40
_BYTES_PER_HIT = 64


def search_texts(index: SearchIndex, queries: DataFrame, max_depth: int) -> DataFrame:
    """Return the exact top ``depth`` products (at most ``max_depth``) for each distinct ``query_text``."""
    batch = QueryBatch.of(index, queries.select("query_text", "depth"), "query_text")
    is_long = F.col("query_len") > MAX_PROBED_LENGTH
    columns = ["query_text", "rank", "product_id", "score"]
    hits = _search_by_probes(batch.where(~is_long), max_depth).select(*columns)
    long_batch = batch.where(is_long)
    if long_batch.terms.isEmpty():
        return hits
    return hits.union(
        get_top_hits(long_batch, max_depth)
        .join(queries, "query_text")
        .where("rank < depth")
        .select(*columns)
    )


def _search_by_probes(batch: QueryBatch, max_depth: int) -> DataFrame:
    def select_top_hits(scores: DataFrame, key: str) -> DataFrame:
        return top_n_per_key(scores, [key], ranking_order(), max_depth).where(
            "rank < depth"
        )

    probes = materialize(_build_probes(batch, max_depth))
    unique_probes = probes.groupBy("probe", "terms").agg(
        F.max("depth").alias("depth"), F.min("bar").alias("bar")
    )
    probe_hits = select_top_hits(_score_probes(batch, unique_probes), "probe").select(
        "probe", "product_id", "score"
    )
    max_hits = batch.max_hits(max_depth)
    query_scores = (
        Lookup(probe_hits, "probe", max_hits, max_hits and max_hits * _BYTES_PER_HIT)
        .join(probes.select("query_text", "depth", "probe"), "query_text")
        .repartition("query_text")
        .groupBy("query_text", "depth", "product_id")
        .agg(F.max("score").alias("score"))
    )
    return select_top_hits(query_scores, "query_text")


def _build_probes(batch: QueryBatch, max_depth: int) -> DataFrame:
    """Return one row per query and suffix of its weighted ``terms``; identical suffixes share a ``probe`` key.

    A suffix is pruned if the upper bound on its score is below the query's score threshold (``bar``).
    """
    terms_by_frequency = F.sort_array(
        F.collect_list(F.struct("df", "term", "weight", "top_impact"))
    )
    suffixes = F.transform(
        "terms", lambda _, position: F.slice("terms", position + 1, F.size("terms"))
    )
    upper_bound = F.aggregate(
        "terms", F.lit(0.0), lambda total, term: total + term.weight * term.top_impact
    )
    return (
        batch.terms_with_bar(max_depth, F.col("depth"))
        .groupBy("query_text", "depth", "bar")
        .agg(terms_by_frequency.alias("terms"))
        .withColumn("terms", F.explode(suffixes))
        .where(upper_bound >= F.col("bar"))
        .withColumn("probe", fingerprint(F.col("terms")))
    )


def _score_probes(batch: QueryBatch, probes: DataFrame) -> DataFrame:
    """Scan the postings of each probe's first term, and keep the products that meet its score threshold (``bar``).

    A posting is pruned early if its product would miss the threshold even with all the probe's other terms.
    Single-term probes are scored from the posting alone. For multi-term probes, a product's term counts are fetched
    once, regardless of how many of its postings remain.
    """
    index = batch.index
    rest = F.slice("terms", 2, MAX_PROBED_LENGTH)
    probe_columns = {
        "term": F.col("terms")[0].term,
        "weight": F.col("terms")[0].weight,
        "rest": F.transform(rest, lambda term: term.dropFields("df", "top_impact")),
        "rest_weight": F.aggregate(
            rest, F.lit(0.0), lambda total, term: total + term.weight
        ),
        "rest_ceiling": F.aggregate(
            rest, F.lit(0.0), lambda total, term: total + term.weight * term.top_impact
        ),
    }
    probe_lookup = Lookup(probes.withColumns(probe_columns).drop("terms"), "term")

    def scan_postings(postings: DataFrame, condition: str) -> DataFrame:
        matches = index.join_on_term(postings, probe_lookup).where(condition)
        matches = matches.withColumn("gain", F.col("weight") * index.posting_impact())
        rest_upper_bound = F.least(
            "rest_ceiling", F.col("rest_weight") * index.peak_impact()
        )
        return matches.where(F.col("gain") + rest_upper_bound >= F.col("bar"))

    postings = probe_lookup.narrow(index.postings)
    single_term = scan_postings(postings, "size(rest) = 0").withColumn(
        "more", F.lit(0.0)
    )
    # Repartition postings by product before the broadcast join fans them out, to avoid shuffling the matches.
    multi_term = scan_postings(
        (
            repartition_by_key(postings, "product_id")
            if probe_lookup.is_small
            else postings
        ),
        "size(rest) > 0",
    )
    with_counts = multi_term.join(
        index.documents.select("product_id", "term_counts"), "product_id"
    )
    scored = (
        with_counts.withColumn("more", index.score_of("rest"))
        .drop("term_counts")
        .unionByName(single_term)
    )
    return scored.selectExpr(
        "probe", "depth", "bar", "product_id", "gain + more AS score"
    ).where("score >= bar")
