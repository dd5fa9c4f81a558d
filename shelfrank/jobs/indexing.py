"""Jobs that build and update the saved inverted index.

An index folder contains the tables ``documents``, ``postings`` and ``terms``. The corpus statistics and the
stop words are committed with them, so that updates and queries always use the same text analysis as the build.

Updates are incremental: only the changed products are analysed and written.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.index import (
    Corpus,
    SearchIndex,
    diff_postings,
    build_postings,
    save_with_corpus_stats,
    compute_term_stats,
)
from shelfrank.operators.lookup import find_unmatched_rows
from shelfrank.session import run_concurrently
from shelfrank.sources import generations
from shelfrank.sources.counters import CounterTable
from shelfrank.sources.table_set import TableSet, changing
from shelfrank.sources.workspace import materialize

_TERM_COUNTERS = CounterTable("terms", keys=("term",))


def build_index(products: DataFrame, analyzer: Analyzer, path: str) -> None:
    """Index all product names. An existing index at ``path`` stays in use until the new one is committed."""
    save_index(
        analyzer.documents(products.select("product_id", "name")), analyzer, path
    )


def save_index(documents: DataFrame, analyzer: Analyzer, path: str) -> None:
    """Save analysed documents as an index, with their postings and statistics."""
    with changing(documents.sparkSession, path) as tables:
        tables.notes["stop_words"] = analyzer.stop_words
        _overwrite_index(tables, documents)


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load a snapshot of the index as of its latest commit. Later updates do not affect the snapshot."""
    tables = TableSet(spark, path)
    documents, postings = (
        generations.read_active_rows(tables, table).drop("generation")
        for table in ("documents", "postings")
    )
    terms = _TERM_COUNTERS.read(tables).where("df > 0")
    return SearchIndex(
        _load_analyzer(tables), documents, postings, terms, _load_corpus_stats(tables)
    )


def apply_additions(tables: TableSet, products: DataFrame) -> None:
    """Index the products that are not indexed yet, without committing. Expects one row per product."""
    new_products = find_unmatched_rows(
        products.select("product_id", "name"),
        generations.read_active_rows(tables, "documents"),
        "product_id",
    )
    _add_documents(tables, _load_analyzer(tables).documents(new_products))


def add_products(products: DataFrame, path: str) -> None:
    """Add products to a saved index. Existing products are skipped, so this is idempotent."""
    with changing(products.sparkSession, path) as tables:
        apply_additions(tables, products)


def rename_products(names: DataFrame, path: str) -> DataFrame:
    """Rename indexed products and return the changed postings with their ``old_tf`` and ``new_tf``."""
    with changing(names.sparkSession, path) as tables:
        renamed = materialize(
            _load_analyzer(tables).documents(
                generations.find_renamed_products(tables, "documents", names)
            )
        )
        if not renamed.isEmpty():
            _remove_documents(tables, renamed.select("old.*"))
            _add_documents(tables, renamed.drop("old"))
    return diff_postings(renamed)


def keep_only(products: DataFrame, path: str) -> None:
    """Remove all products that are not in ``products`` from a saved index and its statistics."""
    with changing(products.sparkSession, path) as tables:
        to_remove = materialize(
            generations.read_excluding_products(tables, "documents", products).drop(
                "name"
            )
        )
        if not to_remove.isEmpty():
            _remove_documents(tables, to_remove)


def compact_index(spark: SparkSession, path: str) -> None:
    """Rewrite an index to merge small files and drop tombstoned rows left by updates. Names are not re-analysed."""
    with changing(spark, path) as tables:
        _overwrite_index(
            tables, generations.read_active_rows(tables, "documents").hint("rebalance")
        )


def _overwrite_index(tables: TableSet, documents: DataFrame) -> None:
    documents, corpus_stats = save_with_corpus_stats(
        generations.first(tables, documents), partial(tables.replace, "documents")
    )
    run_concurrently(
        tables.spark,
        lambda: tables.replace("postings", _build_sorted_postings(documents)),
        lambda: _TERM_COUNTERS.reset(
            tables, compute_term_stats(build_postings(documents))
        ),
    )
    tables.notes["corpus"] = asdict(corpus_stats)


def _add_documents(tables: TableSet, documents: DataFrame) -> None:
    documents = tables.append(
        "documents", generations.with_next_generation(tables, documents)
    )
    added_stats, *_ = run_concurrently(
        tables.spark,
        lambda: Corpus.of(documents),
        lambda: tables.append("postings", _build_sorted_postings(documents)),
        lambda: _TERM_COUNTERS.add(
            tables, compute_term_stats(build_postings(documents))
        ),
    )
    tables.notes["corpus"] = asdict(_load_corpus_stats(tables) + added_stats)


def _remove_documents(tables: TableSet, documents: DataFrame) -> None:
    term_deltas = compute_term_stats(build_postings(documents)).selectExpr(
        "term", "-df AS df", "-total_tf AS total_tf"
    )
    removed_stats, *_ = run_concurrently(
        tables.spark,
        lambda: Corpus.of(documents),
        lambda: generations.write_tombstones(tables, documents),
        lambda: _TERM_COUNTERS.add(tables, term_deltas),
    )
    tables.notes["corpus"] = asdict(_load_corpus_stats(tables) - removed_stats)


def _build_sorted_postings(documents: DataFrame) -> DataFrame:
    """Build postings sorted by term hash within each file, so that a search can skip other terms' Parquet pages.

    This needs no shuffle, and the hash sorts much faster than the term itself.
    """
    return build_postings(documents, "generation").sortWithinPartitions("term_hash")


def _load_analyzer(tables: TableSet) -> Analyzer:
    return Analyzer(tables.notes["stop_words"])


def _load_corpus_stats(tables: TableSet) -> Corpus:
    return Corpus(**tables.notes["corpus"])
