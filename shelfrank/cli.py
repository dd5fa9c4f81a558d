"""Run a job to crawl, load, index or search a shop's catalogue."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from shelfrank.functions.scoring import DEFAULT_TOP_K
from shelfrank.jobs import (
    crawling,
    daily,
    embedding,
    exchange,
    indexing,
    loading,
    retiring,
    searching,
)
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.requests import DENSE_MODEL, LEXICAL_MODEL
from shelfrank.plans import (
    combined,
    crawl,
    dense,
    index,
    lexical,
    reports,
    request_log,
    store,
    streams,
)
from shelfrank.session import build_session
from shelfrank.sources.landing import LandingArea
from shelfrank.sources.layout import Layout
from shelfrank.sources.table_set import TableSet
from shelfrank.sources.tables import read_table
from shelfrank.sources.workspace import scratch_space

# CLI options are derived from each command's parameter names. Parameters without a default are required.
_OPTIONS = {
    "shop": {"type": Layout.under, "help": "the folder of the shop's saved tables"},
    "data": {"help": "the folder of the input tables"},
    "day": {"type": date.fromisoformat, "help": "the run date as YYYY-MM-DD"},
    "categories": {"type": int, "help": "how many pending categories to fetch"},
    "stop_words": {
        "help": "a Parquet table with the column 'word'; by default Spark's English list"
    },
    "encoder": {"help": "the path of word vectors or of a sentence model"},
    "text": {"nargs": "+", "help": "one or more texts to search for"},
    "model": {"choices": [LEXICAL_MODEL, DENSE_MODEL]},
    "hits": {"type": int, "help": "the number of hits per text"},
    "name": {"help": "the name of a function in shelfrank.plans"},
    "output": {"help": "a new folder for the result"},
    "source": {"help": "the folder of an exported index"},
    "typed": {"help": "the beginning of a search"},
}


def adopt(spark: SparkSession, shop: Layout, data: str) -> None:
    """Initialize a new shop from existing category and product tables."""
    if TableSet(spark, shop.store).exists:
        raise SystemExit(f"{shop.store} already holds a store")
    crawling.create_crawl(read_table(spark, data, "categories"), shop.crawl)
    loading.create_store(read_table(spark, data, "products"), shop.store)


def sync_categories(spark: SparkSession, shop: Layout, data: str) -> None:
    """Sync the category table with the recorded category trees."""
    crawling.sync_categories(read_table(spark, data, "category_trees"), shop.crawl)


def fetch(
    spark: SparkSession,
    shop: Layout,
    data: str,
    day: date,
    categories: int = crawling.CATEGORIES_PER_RUN,
) -> None:
    """Fetch a batch of pending categories and write their products to the day's landing directory."""
    crawling.ensure_categories(read_table(spark, data, "category_trees"), shop.crawl)
    pages = read_table(spark, data, "product_pages")
    crawling.fetch_products(
        pages, shop.crawl, LandingArea(spark, shop.landing), day, categories
    )


def load(spark: SparkSession, shop: Layout, day: date | None = None) -> None:
    """Load new products into the store for the given day, or for all unloaded days if none is given."""
    if day:
        loading.load_day(LandingArea(spark, shop.landing), day, shop.store)
    else:
        loading.load_missed_days(LandingArea(spark, shop.landing), shop.store)


def ingest(
    spark: SparkSession,
    shop: Layout,
    data: str,
    day: date,
    categories: int | None = None,
) -> None:
    """Run the daily ingestion: fetch all pending categories, then load the landed products."""
    crawling.ensure_categories(read_table(spark, data, "category_trees"), shop.crawl)
    daily.ingest(day, read_table(spark, data, "product_pages"), shop, categories)


def backfill(spark: SparkSession, shop: Layout, data: str) -> None:
    """Load the landed records for all days that have not been loaded yet."""
    loading.backfill(read_table(spark, data, "landed_products"), shop.store)


def refresh(spark: SparkSession, shop: Layout, data: str) -> None:
    """Replace each stored product with its latest landed version."""
    loading.refresh(read_table(spark, data, "landed_products"), shop.store)


def retire(spark: SparkSession, shop: Layout, data: str) -> None:
    """Remove products that a completed crawl no longer lists from the store, the index and the vectors."""
    tables = (
        read_table(spark, data, name)
        for name in ("categories", "landed_products", "landed_files")
    )
    retiring.retire_unlisted(*tables, shop)


def build_index(
    spark: SparkSession, shop: Layout, stop_words: str | None = None
) -> None:
    """Build the inverted index from the store."""
    analyzer = (
        Analyzer.from_table(spark.read.parquet(stop_words))
        if stop_words
        else Analyzer.english()
    )
    indexing.build_index(loading.read_products(spark, shop.store), analyzer, shop.index)


def export_index(spark: SparkSession, shop: Layout, output: str) -> None:
    """Export the index as JSON for systems that do not read Parquet."""
    exchange.export_json(indexing.load_index(spark, shop.index), output)


def import_index(spark: SparkSession, shop: Layout, source: str) -> None:
    """Import a JSON export as this shop's index."""
    exchange.import_json(spark, source, shop.index)


def build_completions(spark: SparkSession, shop: Layout, data: str) -> None:
    """Build the autocomplete table from the search request log."""
    terms = indexing.load_index(spark, shop.index).terms
    searching.build_completions(
        read_table(spark, data, "search_requests"), terms, shop.results
    )


def complete(spark: SparkSession, shop: Layout, typed: str) -> None:
    """Print the most frequent queries that start with the typed prefix."""
    for phrase in searching.complete(spark, shop.results, typed):
        print(phrase)


def train_encoder(spark: SparkSession, shop: Layout, encoder: str) -> None:
    """Train word vectors on the store's product names and save them to a new path."""
    embedding.train_encoder(
        loading.read_products(spark, shop.store), Analyzer.english(), encoder
    )


def build_vectors(spark: SparkSession, shop: Layout, encoder: str) -> None:
    """Encode the store's product names for dense search."""
    embedding.build_vectors(
        loading.read_products(spark, shop.store), encoder, shop.vectors
    )


def update(spark: SparkSession, shop: Layout) -> None:
    """Update the index and the vectors with the store's new and renamed products."""
    daily.update_search(spark, shop)


def compact(spark: SparkSession, shop: Layout) -> None:
    """Compact the small files that daily updates leave in the store, the index and the vectors."""
    daily.compact(spark, shop)


def list_unused(spark: SparkSession, shop: Layout) -> None:
    """Print directories left by old versions and interrupted jobs. They are safe to delete while no job is running."""
    for path in (shop.crawl, shop.store, shop.index, shop.vectors, shop.results):
        for folder in TableSet(spark, path).unused_folders():
            print(folder)


def search(
    spark: SparkSession,
    shop: Layout,
    text: list[str],
    model: str = LEXICAL_MODEL,
    hits: int = DEFAULT_TOP_K,
) -> None:
    """Print the top-ranked products for each query."""
    results = searching.search(
        shop, searching.create_query_batch(spark, text), model, hits
    )
    for hit in sorted(results.collect()):
        print(
            text[hit.query_id],
            hit.rank,
            hit.product_id,
            f"{hit.score:.6f}",
            " ".join(hit.name.split()),
            sep="\t",
        )


def query(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a predefined query over the input tables and save its result."""
    for module in (
        crawl,
        store,
        reports,
        index,
        lexical,
        request_log,
        dense,
        combined,
        streams,
    ):
        query_fn = getattr(module, name, None)
        if inspect.isfunction(query_fn) and inspect.getmodule(query_fn) is module:
            query_fn(spark, data).write.parquet(output)
            return
    raise SystemExit(f"there is no query named {name!r}")


_COMMANDS = [
    adopt,
    sync_categories,
    fetch,
    load,
    ingest,
    backfill,
    refresh,
    retire,
    build_index,
    export_index,
    import_index,
    build_completions,
    train_encoder,
    build_vectors,
    update,
    compact,
    list_unused,
    search,
    complete,
    query,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the process arguments), then clean up its staging tables."""
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        summary = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(
                _to_kebab_case(command.__name__), help=summary, description=summary
            ),
            command,
        )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        command(spark, **options)


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if name != "spark":
            required = parameter.default is inspect.Parameter.empty
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=required,
                default=parameter.default,
                **_OPTIONS[name],
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
