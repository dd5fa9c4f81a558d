"""Reports on the distribution of products across categories and brands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.values import is_finite, normalize_label
from shelfrank.operators.components import find_connected_components
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize


def catalogue_summary(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate product counts, fast-seller counts and price statistics by category and brand."""
    brand = F.coalesce(normalize_label(F.col("brand_name")), F.lit(""))
    price = F.when(is_finite(F.col("price")), F.col("price"))
    summary = products.groupBy("category_id", brand.alias("brand")).agg(
        F.count("*").alias("n_products"),
        F.count_if("is_selling_fast").alias("n_selling_fast"),
        F.min(price).alias("min_price"),
        F.avg(price).alias("mean_price"),
        F.max(price).alias("max_price"),
    )
    with_names = summary.join(
        categories.select("category_id", "category_name"), "category_id", "left"
    )
    return with_names.select(
        "category_id", "brand", "category_name", *summary.columns[2:]
    )


def collect_product_categories(records: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each product's landed and stored categories, with its first and last landing dates."""
    landed = records.where(F.col("product_id").isNotNull()).select(
        "product_id", "category_id", "folder_date"
    )
    stored = products.select(
        "product_id", "category_id", F.col("category_id").alias("stored_category_id")
    )
    category_ids = F.sort_array(F.collect_set("category_id"))
    return (
        landed.unionByName(stored, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            category_ids.alias("category_ids"),
            F.size(category_ids).alias("n_categories"),
            F.max("stored_category_id").alias("stored_category_id"),
            F.min("folder_date").alias("first_landed"),
            F.max("folder_date").alias("last_landed"),
        )
    )


def group_overlapping_categories(records: DataFrame) -> DataFrame:
    """Group the categories that share products, directly or transitively.

    Each product adds an edge from each of its categories to its lowest category id. This yields the same connected
    components as linking every pair.
    """
    listings = materialize(records.select("product_id", "category_id").distinct())
    shared_products = (
        listings.groupBy("product_id")
        .agg(F.min("category_id").alias("lowest"), F.count("*").alias("n_categories"))
        .where("n_categories > 1")
    )
    edges = materialize(
        Lookup(shared_products.drop("n_categories"), "product_id")
        .join(listings, "category_id", "left")
        .groupBy("category_id", "lowest")
        .agg(F.count("lowest").alias("n_shared"))
    )
    components = find_connected_components(edges.select("category_id", "lowest")).toDF(
        "category_id", "root"
    )
    group_sizes = components.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        edges.groupBy("category_id")
        .agg(F.sum("n_shared").alias("n_shared"))
        .join(components, "category_id", "left")
        .withColumn("group_id", F.coalesce("root", "category_id"))
    )
    with_sizes = (
        Lookup(group_sizes, "group_id")
        .join(members, "category_id", "left")
        .fillna(1, ["group_size"])
    )
    return with_sizes.select("category_id", "group_id", "group_size", "n_shared")
