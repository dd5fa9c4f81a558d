import pytest

from shelfrank.plans.inputs import Inputs
from shelfrank.session import build_session
from tests.comparison import get_sample_data_dir
from tests.odd_catalogue import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # These reduce per-job overhead, since the tests run thousands of tiny Spark jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A dataset with only reference data: queries, benchmark items, stop words and token vectors."""
    reference_tables = {
        name: make_edge_case_tables()[name]
        for name in ("search_queries", "benchmark", "stop_words", "token_vectors")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), reference_tables)


@pytest.fixture
def odd(spark, odd_dir):
    """Inputs for the edge-case catalogue, with fresh output folders for each test."""
    return Inputs(spark, odd_dir)
