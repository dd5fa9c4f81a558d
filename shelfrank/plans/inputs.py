"""Access to query input tables and commonly derived datasets."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import crawling, embedding, indexing, loading
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.dense import ProductVectors
from shelfrank.operators.encoders import WordVectorEncoder
from shelfrank.operators.index import SearchIndex, build_postings, compute_term_stats
from shelfrank.operators.query_batch import QueryBatch
from shelfrank.sources.landing import LandingArea
from shelfrank.sources.layout import Layout
from shelfrank.sources.tables import read_table, stream_table, table_path
from shelfrank.sources.workspace import new_folder_path

MAX_FILES_PER_BATCH = 10_000


class Inputs:
    """Reader for the tables in a data directory, e.g. ``inputs["products"]``.

    ``layout`` provides paths to new, empty directories for all query outputs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.layout = Layout.under(new_folder_path(spark, "shop"))

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Stream a table in bounded micro-batches, for jobs that do not depend on row order."""
        return stream_table(self.spark, self.data_dir, name, MAX_FILES_PER_BATCH)

    def ordered_stream(self, name: str) -> DataFrame:
        """Stream a table for jobs that keep the first row per key.

        Backlog files may have been written out of row order, so all pending files are read in a single
        micro-batch, which the job then sorts.
        """
        return stream_table(self.spark, self.data_dir, name)

    def landing(self) -> LandingArea:
        return LandingArea(self.spark, self.layout.landing)

    def names(self) -> DataFrame:
        """Return stored product IDs and names, partitioned for text analysis or encoding."""
        return read_table(self.spark, self.data_dir, "products", spread=True).select(
            "product_id", "name"
        )

    def queries(self) -> DataFrame:
        """Return the predefined batch of search queries, without filter columns."""
        return self["search_queries"].select("query_id", "query_text")

    def analyzer(self) -> Analyzer:
        return Analyzer.from_table(self["stop_words"])

    def encoder(self) -> WordVectorEncoder:
        return WordVectorEncoder(self["token_vectors"])

    def index(self) -> SearchIndex:
        """Build a temporary index of the stored products."""
        return SearchIndex.of(self.names(), self.analyzer())

    def terms(self) -> DataFrame:
        """Compute term statistics of the stored products, for queries that do not need the full index."""
        return compute_term_stats(
            build_postings(self.analyzer().documents(self.names()))
        )

    def query_batch(self) -> QueryBatch:
        return QueryBatch.of(self.index(), self.queries())

    def vectors(self) -> ProductVectors:
        """Compute temporary embeddings of the stored products."""
        return ProductVectors.of(self.names(), self.encoder())

    def save_index(self) -> str:
        """Build and save the index of the stored products, and return its path."""
        indexing.build_index(self.names(), self.analyzer(), self.layout.index)
        return self.layout.index

    def save_vectors(self) -> ProductVectors:
        """Encode the stored products using ``token_vectors``, and save the embeddings to ``layout.vectors``."""
        encoder_path = table_path(self.data_dir, "token_vectors")
        return embedding.build_vectors(self.names(), encoder_path, self.layout.vectors)

    def copy_categories(self) -> str:
        """Create a writable copy of the category table, and return its path."""
        crawling.create_crawl(self["categories"], self.layout.crawl)
        return self.layout.crawl

    def copy_store(self) -> str:
        """Create a writable copy of the product store, and return its path."""
        loading.create_store(self["products"], self.layout.store)
        return self.layout.store
