"""Jobs that maintain the category table and fetch each category's products.

A crawl directory contains the ``categories`` table and two reports: ``skipped`` (invalid tree responses and
links) and ``failed_requests``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import paging
from shelfrank.operators.catch_up import crawl_until_done
from shelfrank.operators.categories import (
    CATEGORY_COLUMNS,
    listings,
    get_pending_cursors,
    parse_category_trees,
    update_cursors,
    upsert_categories,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.landing import LandingArea
from shelfrank.sources.table_set import TableSet, changing, save_table
from shelfrank.sources.workspace import materialize

CATEGORIES_PER_RUN = 5
# Maximum number of category ids to push down as a filter on the pages scan.
MAX_PUSHED_CATEGORIES = 1_000


def create_crawl(categories: DataFrame, path: str) -> None:
    """Initialize the crawl state from an existing category table."""
    save_table(categories.select(*CATEGORY_COLUMNS), path, "categories")


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read the category table and its cursors as of the crawl's latest commit."""
    return TableSet(spark, path).read("categories").select(*CATEGORY_COLUMNS)


def apply_trees(
    crawl: TableSet, trees: DataFrame, report_part: str | None = None
) -> None:
    """Upsert categories from the given tree responses and record skipped entries, without committing."""
    entries = materialize(parse_category_trees(trees))
    existing_categories = crawl.read("categories") if crawl.has("categories") else None
    run_concurrently(
        crawl.spark,
        lambda: crawl.replace(
            "categories", upsert_categories(listings(entries), existing_categories)
        ),
        lambda: crawl.append(
            "skipped", entries.where("status != 'ok'"), part=report_part
        ),
    )


def sync_categories(trees: DataFrame, path: str) -> None:
    """Sync the category table with all tree responses, resetting the cursors of newly listed categories."""
    with changing(trees.sparkSession, path) as crawl:
        apply_trees(crawl, trees, report_part="sync")


def ensure_categories(trees: DataFrame, path: str) -> None:
    """Create the category table from the trees if it does not exist. An existing table keeps its cursors."""
    if not TableSet(trees.sparkSession, path).has("categories"):
        sync_categories(trees, path)


def advance_cursors(responses: DataFrame, path: str) -> DataFrame:
    """Crawl all pending categories once, save the cursors, and return the run's state per category."""
    with changing(responses.sparkSession, path) as crawl:
        categories = crawl.read("categories")
        crawl_state = materialize(
            paging.crawl(get_pending_cursors(categories), responses)
        )
        crawl.replace("categories", update_cursors(categories, crawl_state))
    return crawl_state


def catch_up_cursors(pages: DataFrame, path: str) -> DataFrame:
    """Repeat the crawl until no category makes progress, save the cursors, and return the final state and run statistics."""
    with changing(pages.sparkSession, path) as crawl:
        categories = crawl.read("categories")
        final_state = materialize(
            crawl_until_done(get_pending_cursors(categories), pages)
        )
        crawl.replace("categories", update_cursors(categories, final_state))
    return final_state


def fetch_products(
    pages: DataFrame,
    path: str,
    landing: LandingArea,
    run_date: date,
    n_categories: int | None = CATEGORIES_PER_RUN,
) -> None:
    """Fetch the first ``n_categories`` pending categories (all if None) and write their products to the landing area.

    Cursors are committed only after the products are written. If a run fails in between, the retry repeats its
    requests and skips pages already in the day's landing directory, so no data is lost or duplicated.
    """
    with changing(pages.sparkSession, path) as crawl:
        categories = crawl.read("categories")
        cursors = get_pending_cursors(categories, n_categories)
        if n_categories is not None and n_categories <= MAX_PUSHED_CATEGORIES:
            pages = pages.where(
                F.col("category_id").isin(
                    [cursor.category_id for cursor in cursors.collect()]
                )
            )
            crawl_state = materialize(
                paging.crawl(cursors, paging.get_first_responses(pages))
            )
        else:
            crawl_state = paging.crawl_pages(cursors, pages)
        requests = paging.explode_requests(crawl_state).withColumn(
            "run_date", F.lit(run_date)
        )
        dated_pages = pages.withColumn("folder_date", F.lit(run_date))
        is_failed = F.isnull("n_products")
        run_concurrently(
            crawl.spark,
            lambda: _land_new_pages(
                dated_pages, requests.where(~is_failed), landing, run_date
            ),
            lambda: crawl.append(
                "failed_requests", requests.where(is_failed).drop("n_products")
            ),
            lambda: crawl.replace(
                "categories", update_cursors(categories, crawl_state)
            ),
        )
        crawl.notes["fetch_dates"] = sorted(
            {*crawl.notes.get("fetch_dates", []), str(run_date)}
        )


def is_fetch_complete(spark: SparkSession, path: str, run_date: date) -> bool:
    """Return whether a fetch has completed for the given date."""
    return str(run_date) in TableSet(spark, path).notes.get("fetch_dates", [])


def land_pages(pages: DataFrame, landing: LandingArea) -> None:
    """Write all valid pages not yet in the landing area, partitioned by fetch date."""
    dated_pages = pages.withColumn("folder_date", F.to_date("fetched_at"))
    _land_new_pages(dated_pages, pages.select("response_id").distinct(), landing)


def _land_new_pages(
    pages: DataFrame,
    responses: DataFrame,
    landing: LandingArea,
    day: date | None = None,
) -> None:
    landed_ids = (
        landing.fetched(day).select(F.col("responseId").alias("response_id")).distinct()
    )
    new_pages = paging.select_response_pages(
        pages, responses.join(landed_ids, "response_id", "left_anti")
    )
    landing.add_fetched(paging.extract_tagged_products(new_pages))
