"""Build the category table and its crawl cursors from category tree responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.payloads import parse_strict_json
from shelfrank.functions.values import (
    category_name,
    parse_category_id,
    extract_url_slug,
)
from shelfrank.operators.grouping import first_per_key
from shelfrank.sources.schemas import BRAND_JSON, CHILD_JSON, TREE_JSON

CATEGORY_COLUMNS = [
    "category_id",
    "web_url",
    "category_name",
    "complete",
    "next_offset",
]


def parse_category_trees(trees: DataFrame) -> DataFrame:
    """Flatten ``brands[].children[]`` into one row per entry, with a ``status`` showing whether its link is valid.

    A response that contains no tree produces a single row with the status ``bad_body``.
    """
    status = (
        F.when(F.col("no_tree"), "bad_body")
        .when(F.isnull("link"), "no_link")
        .when(F.isnull("category_id"), "bad_id")
        .when(extract_url_slug(F.col("link.webUrl")).isNull(), "bad_url")
        .otherwise("ok")
    )
    return (
        trees.withColumn("brands", parse_strict_json(F.col("body"), TREE_JSON).brands)
        .withColumn("no_tree", F.isnull("brands"))
        .select("*", F.posexplode_outer("brands").alias("brand_pos", "brand"))
        .select(
            "*",
            F.posexplode_outer(F.from_json("brand", BRAND_JSON).children).alias(
                "child_pos", "child"
            ),
        )
        .where("no_tree OR child_pos IS NOT NULL")
        .withColumn("link", F.from_json("child", CHILD_JSON).link)
        .withColumn("category_id", parse_category_id(F.col("link.categoryId")))
        .withColumns(
            {
                "web_url": F.col("link.webUrl"),
                "app_url": F.col("link.appUrl"),
                "status": status,
            }
        )
        .select(
            "tree_id",
            "fetched_at",
            "brand_pos",
            "child_pos",
            "category_id",
            "web_url",
            "app_url",
            "status",
        )
    )


def listings(entries: DataFrame) -> DataFrame:
    """Return one row per tree and valid category, with a new cursor; ``listed_at`` and ``tree_id`` identify the tree.

    Category ids are deduplicated within each tree by keeping the last link, even if that link is invalid.
    """
    with_id = entries.where("category_id IS NOT NULL")
    last_in_tree = first_per_key(
        with_id, ["tree_id", "category_id"], [F.desc("brand_pos"), F.desc("child_pos")]
    )
    return last_in_tree.where("status = 'ok'").select(
        "category_id",
        "web_url",
        category_name(F.col("web_url")).alias("category_name"),
        F.lit(False).alias("complete"),
        F.lit(0).cast("bigint").alias("next_offset"),
        F.col("fetched_at").alias("listed_at"),
        "tree_id",
    )


def upsert_categories(
    updates: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Upsert each category's latest listing, keeping the ``existing`` row if it is from the same or a newer tree.

    A late-arriving older tree therefore overwrites nothing, and a redelivered tree does not reset crawl cursors.
    """
    versions = updates.withColumn("is_saved", F.lit(False))
    if existing is not None:
        versions = versions.unionByName(
            existing.withColumn("is_saved", F.lit(True)), allowMissingColumns=True
        )
    latest_first = [F.desc("listed_at"), F.desc("tree_id"), F.desc("is_saved")]
    return first_per_key(versions, ["category_id"], latest_first).drop("is_saved")


def get_pending_cursors(
    categories: DataFrame, n_categories: int | None = None
) -> DataFrame:
    """Return the id and offset of each incomplete category, optionally limited to the ``n_categories`` lowest ids."""
    pending = (
        categories.where("NOT complete")
        .select("category_id", "next_offset")
        .fillna(0, ["next_offset"])
    )
    return (
        pending
        if n_categories is None
        else pending.orderBy("category_id").limit(n_categories)
    )


def update_cursors(categories: DataFrame, cursors: DataFrame) -> DataFrame:
    """Update ``next_offset`` and ``complete`` for the categories in ``cursors``, leaving everything else unchanged."""
    new_cursors = cursors.select(
        "category_id", F.struct("next_offset", "complete").alias("moved")
    )
    updates = {
        field: F.coalesce(f"moved.{field}", field)
        for field in ("next_offset", "complete")
    }
    return (
        categories.join(new_cursors, "category_id", "left")
        .withColumns(updates)
        .drop("moved")
    )
