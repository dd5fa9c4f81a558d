"""Remove products that the shop no longer lists from the store, the index and the vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.jobs import daily
from shelfrank.operators.cleaning import parse_file_records
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.layout import Layout
from shelfrank.sources.table_set import TableSet, changing
from shelfrank.sources.workspace import materialize


def retire_unlisted(
    categories: DataFrame, records: DataFrame, files: DataFrame, layout: Layout
) -> None:
    """Retire stored products that belong to a fully crawled category but appear in no landed record or file.

    A category with no landed records does not count as crawled, so a failed crawl cannot empty it. Retired rows are
    archived in full in the store's ``retired_products`` table. The store is updated first, then the index and the
    vectors, each in one commit. Searches keep working if the job is interrupted, and a rerun completes it.

    Finally, the tables are compacted, and the obsolete files written by this process are deleted.
    """
    spark = categories.sparkSession
    with changing(spark, layout.store) as store:
        products = store.read("products")
        unlisted, landed_categories = _compare_with_landed(products, records, files)
        crawled_categories = (
            categories.where("complete")
            .select("category_id")
            .intersect(landed_categories)
        )
        retired = store.append(
            "retired_products",
            Lookup(crawled_categories, "category_id").join(unlisted, "product_id"),
        )
        retired_ids = Lookup(retired.select("product_id"), "product_id")
        store.replace(
            "products", products.join(retired_ids.hinted(), "product_id", "left_anti")
        )
    daily.remove_orphaned_products(spark, layout)
    daily.compact_search(spark, layout)
    for path in (layout.store, layout.index, layout.vectors):
        TableSet(spark, path).delete_own_unused_folders()


def _compare_with_landed(
    products: DataFrame, records: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the products that appear in no record or file, and the categories with at least one record.

    Product and category ids are aggregated together, so the records are scanned once and only the small result is staged.
    """

    def unpivot_ids(df: DataFrame, *columns: str) -> DataFrame:
        return df.unpivot([], list(columns), "kind", "id").selectExpr(
            "kind = 'category_id' AS is_category", "id"
        )

    landed_ids = unpivot_ids(records, "product_id", "category_id").union(
        unpivot_ids(parse_file_records(files), "product_id")
    )
    stored_ids = unpivot_ids(products, "product_id").withColumn("landed", F.lit(False))
    id_statuses = materialize(
        landed_ids.withColumn("landed", F.isnotnull("id"))
        .union(stored_ids)
        .groupBy("is_category", "id")
        .agg(F.bool_or("landed").alias("landed"))
        .where("IF(is_category, landed, NOT landed)")
    )
    unlisted_ids = Lookup(id_statuses.where("NOT is_category").select("id"), "id")
    unlisted = products.join(
        unlisted_ids.hinted(), F.col("product_id").eqNullSafe(F.col("id")), "left_semi"
    )
    return unlisted, id_statuses.where("is_category").select(
        F.col("id").alias("category_id")
    )
