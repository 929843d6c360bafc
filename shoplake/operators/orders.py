"""Cancelled orders: what goes with them, and how the warehouse forgets them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cancelled_orders(deliveries: DataFrame, purchases: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """(table_name, id, purchase) of every row that goes when cancelled orders are deleted.

    An order is a purchase that deliveries name; it is cancelled if all of them are. Its deliveries go, the purchase, its
    items and all reviews of these, whether or not the rows between still exist. Lake rows are given as current images.
    """
    cancelled = F.bool_and(F.coalesce(F.col("status") == "Cancelled", F.lit(False)))
    orders = deliveries.groupBy("purchase").agg(cancelled.alias("_cancelled")).where("_cancelled and purchase is not null").select("purchase")
    sold = items.select("id", "purchase").join(orders, "purchase")
    gone = {
        "deliveries": deliveries.select("id", "purchase").join(orders, "purchase"),
        "lake_purchases": purchases.select("id", F.col("id").alias("purchase")).join(orders, "purchase"),
        "lake_purchase_items": sold,
        "lake_reviews": reviews.select("id", "purchase_item").join(sold.withColumnRenamed("id", "purchase_item"), "purchase_item"),
    }
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), "id", "purchase") for name, rows in gone.items()]).distinct()


def without_current(history: DataFrame, deleted: DataFrame) -> DataFrame:
    """``history`` with all its versions, of which none counts as the latest any more if its ``id`` is in ``deleted``."""
    gone = deleted.select(F.col("id").cast("string").alias("_gone")).distinct()
    latest = F.when(F.col("_gone").isNull(), F.col("dwh_is_latest")).otherwise(0)
    return history.join(gone, F.col("id") == F.col("_gone"), "left").withColumn("dwh_is_latest", latest).select(history.columns)
