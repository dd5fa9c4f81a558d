"""Reports on price history, price distribution and stale stored prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.values import is_finite
from shelfrank.operators.cleaning import (
    ARRIVAL_ORDER,
    get_latest_versions,
    get_valid_records,
)
from shelfrank.operators.grouping import first_per_key

# Prices within half a cent are treated as equal.
PRICE_TOLERANCE = 0.005
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def find_stale_prices(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return the products whose stored price differs from the price in their latest landed record."""
    stored = products.where(is_finite(F.col("price"))).select(
        "product_id", F.col("price").alias("stored_price")
    )
    landed = get_latest_versions(records).select(
        "product_id", F.col("price").alias("landed_price"), "folder_date"
    )
    difference = F.col("landed_price") - F.col("stored_price")
    return (
        stored.join(landed, "product_id")
        .where(F.abs(difference) > PRICE_TOLERANCE)
        .select(
            "product_id",
            "stored_price",
            "landed_price",
            difference.alias("difference"),
            "folder_date",
        )
    )


def build_price_periods(records: DataFrame) -> DataFrame:
    """Collapse each product's daily prices into periods of constant price (SCD Type 2).

    Records are first deduplicated by product and day, so each window partition is bounded by the number of days.
    """
    daily = first_per_key(
        get_valid_records(records),
        ["product_id", "folder_date"],
        [F.desc(c) for c in ARRIVAL_ORDER],
    )
    date_window = Window.partitionBy("product_id").orderBy("folder_date")
    period_starts = daily.select(
        "product_id",
        "folder_date",
        "price",
        F.lag("price").over(date_window).alias("previous"),
        (
            F.count("*").over(Window.partitionBy("product_id"))
            - F.row_number().over(date_window)
            + 1
        ).alias("days_left"),
    ).where(~F.col("price").eqNullSafe(F.col("previous")))
    return period_starts.select(
        "product_id",
        F.col("folder_date").alias("valid_from"),
        F.lead("folder_date").over(date_window).alias("valid_to"),
        "price",
        (F.col("days_left") - F.lead("days_left", 1, 0).over(date_window)).alias(
            "n_days"
        ),
    )


def estimate_price_quantiles(
    products: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate price quantiles per category using mergeable sketches to avoid a full sort."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        products.where(is_finite(F.col("price")))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("n_products"),
            *(quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES))
        )
    )
