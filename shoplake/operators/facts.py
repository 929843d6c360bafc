"""Marts over the dimensions: the purchase fact and the product summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import occurring_quarters, point_in_time_join


def items_with_purchase(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Inner join of item versions to purchase versions on the purchase id.

    Every pair of versions is kept; items without a purchase are dropped.
    """
    p = purchases.select(
        F.col("id").alias("_p_id"), F.col("total_price"), F.col("user"))
    return items.join(p, items["purchase_id"] == p["_p_id"], "inner").drop("_p_id")


def purchase_data(items: DataFrame, purchases: DataFrame, products: DataFrame, categories: DataFrame,
                  latest_only: bool = False, times: DataFrame | None = None) -> DataFrame:
    """Point-in-time purchase fact.

    Each item version with its purchase, then the product version valid at
    the item's ``created_date`` and the category version that product version
    pointed to at the same instant. ``times`` may name a cheaper table than
    ``items`` that holds their ``created_date`` values, such as the typed rows
    that the history was built from.
    """
    if latest_only:
        items = items.where(F.col("dwh_is_latest") == 1)
        purchases = purchases.where(F.col("dwh_is_latest") == 1)
    base = items_with_purchase(items, purchases)
    # One subquery serves both lookups.
    quarters = occurring_quarters(items if times is None else times, "created_date")
    with_product = point_in_time_join(
        base, products, "product_id", "created_date", quarters=quarters, dim_cols=
        {"dwh_sk": "product_sk", "id": "matched_product_id", "title": "product_title",
         "stock": "stock", "rating": "rating", "category_id": "_version_category_id"},
    )
    with_category = point_in_time_join(
        with_product, categories, "_version_category_id", "created_date", quarters=quarters, dim_cols=
        {"dwh_sk": "category_sk", "id": "category_id", "title": "category_title"},
    )
    return with_category.drop("_version_category_id")


def products_summary(scd2_products: DataFrame) -> DataFrame:
    """Latest version of every product, active or not, with its stored rating."""
    return scd2_products.where(F.col("dwh_is_latest") == 1).select(
        "id", "title", "price", "sales_count",
        F.col("rating").alias("average_rating"), "rating_count",
        F.col("stock").alias("available_stock"), "updated_date", "is_active",
    )
