"""Close a sale evening: settle its requests against the shop and land what changed as the next batch of each entity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import iso_utc_text, utc_time
from shoplake.operators.checkout import Settlement, sale_demand, settle_checkouts
from shoplake.operators.generate import sorted_positions
from shoplake.operators.requests import item_owners, rating_count_changes
from shoplake.plans.warehouse import Warehouse
from shoplake.session import home_dir
from shoplake.sources.extract import land_batch
from shoplake.sources.lake import latest_images, read_lake
from shoplake.sources.store import TableStore, stored
from shoplake.sources.tables import LAKE_SCHEMAS, read_table


def _later(text: str, *times: str) -> Column:
    """The latest of a stored ISO time and the times of changes, as ISO text."""
    return iso_utc_text(F.greatest(utc_time(text), *(F.col(t).cast("timestamp_ntz") for t in times)))


def changed_products(products: DataFrame, sold: DataFrame, reviews: DataFrame) -> DataFrame:
    """Whole rows of the products that were sold or reviewed.

    ``sold`` has cart lines of accepted checkouts (product_id, quantity, ts), ``reviews`` the change of each product's
    rating count (product_id, change, last_ts). Products whose values stay the same are left out.
    """
    units = sold.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("_units"), F.max("ts").alias("_sold_at"))
    rated = reviews.where("change <> 0").select(F.col("product_id").alias("id"), "change", "last_ts")
    both = units.join(rated, "id", "full_outer")
    n = F.coalesce("_units", F.lit(0))
    new = {"stock": (F.col("stock") - n).cast("int"), "sales_count": (F.col("sales_count") + n).cast("int"),
           "rating_count": (F.col("rating_count") + F.coalesce("change", F.lit(0))).cast("int"), "updated_date": _later("updated_date", "_sold_at", "last_ts")}
    return products.join(both, "id").withColumns(new).select(products.columns)


def changed_users(users: DataFrame, outcomes: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Whole rows of the users who bought something: tokens moved from what they have to what they have spent."""
    spent = outcomes.where("outcome = 'accepted'").join(checkouts.select(F.col("id").alias("request_id"), "created_date"), "request_id")
    spent = spent.groupBy(F.col("user_id").alias("id")).agg(F.sum(F.col("cart_value").cast("decimal(20,3)")).cast("double").alias("_spent"), F.max("created_date").alias("_at"))
    return users.join(spent, "id").withColumns({
        "total_purchased_amount": F.round(F.col("total_purchased_amount") + F.col("_spent"), 3),
        "available_tokens": F.round(F.col("available_tokens") - F.col("_spent"), 3), "updated_date": _later("updated_date", "_at"),
    }).select(users.columns)


def new_orders(settled: Settlement, purchases: DataFrame, items: DataFrame, deliveries: DataFrame) -> dict[str, DataFrame]:
    """Purchases, items and deliveries of accepted checkouts, with ids that follow those already given.

    The ids depend on the requests alone, so closing an evening again gives the same ones.
    """
    last = {name: F.coalesce(df.agg(F.max("id")).scalar(), F.lit(0)) for name, df in (("purchase", purchases), ("item", items), ("delivery", deliveries))}
    audit = [iso_utc_text(F.col("created_date").cast("timestamp_ntz")).alias(c) for c in ("created_date", "updated_date")]
    audit += [F.lit(False).alias("is_auto_generated"), F.lit(None).cast("string").alias("generated_date")]
    purchase = (F.col("purchase") + last["purchase"]).alias("purchase")
    placed = sorted_positions(settled.items.drop("id").withColumn("_order", F.struct("purchase", "product")), "_order", "_position")
    return {
        "purchases": settled.purchases.select((F.col("id") + last["purchase"]).alias("id"), "user", "total_price", "is_invalid", *audit),
        "purchase_items": placed.select((F.col("_position") + 1 + last["item"]).alias("id"), purchase, F.col("product").cast("double").alias("product"),
                                        "product_name", "price_at_purchase", "quantity", *audit),
        "deliveries": settled.deliveries.withColumns({"id": F.col("id") + last["delivery"], "purchase": purchase}),
    }


def changed_ratings(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Per product, the change of its rating count by the review requests, and the time of the last one.

    An evening names few of all items ever sold, so only those items, and the purchases they belong to, are looked up.
    """
    named = stored(requests.where("purchase_item_id is not null").select(F.col("purchase_item_id").alias("id")).distinct())
    items = stored(latest_images(wh.lake("purchase_items").join(named, "id", "left_semi"), columns=["purchase", "product"]))
    bought = items.select(F.col("purchase").alias("id")).distinct()
    owners = item_owners(items, latest_images(wh.lake("purchases").join(bought, "id", "left_semi"), columns=["user"]))
    reviewed = latest_images(wh.lake("reviews"), columns=["purchase_item"]).select(F.col("purchase_item").alias("purchase_item_id")).distinct()
    changes = rating_count_changes(requests, owners, reviewed).join(items.withColumnRenamed("id", "purchase_item_id"), "purchase_item_id")
    return changes.groupBy(F.col("product").cast("long").alias("product_id")).agg(
        F.sum(F.col("created") - F.col("deleted")).alias("change"), F.max("last_ts").alias("last_ts"))


def close_sale_day(spark: SparkSession, root: str, run_start: dt.datetime = dt.datetime(2026, 1, 1, 6)) -> DataFrame:
    """Settle the evening in ``sale_requests``, land all changes as batches of ``run_start``, and show every product afterwards.

    Changed products and users land as whole rows, new purchases and items as new ones; new deliveries are stored beside
    them. Product history and summary are then rebuilt from all batches. The evening is always settled against the batches
    before it, so closing it again replaces its own batches by equal ones.
    """
    wh, home = Warehouse(spark, root), home_dir(spark, root, "sale_day")
    store = TableStore(spark, home)
    requests, addresses, deliveries = (read_table(spark, root, t) for t in ("sale_requests", "delivery_addresses", "deliveries"))
    # Settling reads these rows and the changed ones are landed whole, so they are looked up once for both.
    products, users = (stored(latest_images(wh.lake(e))) for e in ("products", "users"))
    settled = settle_checkouts(requests, users.select("id", "available_tokens"), products.select("id", "title", "price", "stock"), addresses)

    orders = new_orders(settled, wh.lake("purchases"), wh.lake("purchase_items"), deliveries)
    store.write("deliveries", orders.pop("deliveries"), sort_key="id")
    landed = {"products": changed_products(products, settled.lines, changed_ratings(wh, requests)), "users": changed_users(users, settled.outcomes, settled.purchases), **orders}
    lakes = {"categories": wh.lake("categories"), "products": wh.lake("products")}
    for entity, rows in landed.items():
        if land_batch(rows.drop("source_file"), f"{home}/lake", entity, run_start) and entity in lakes:
            lakes[entity] = lakes[entity].unionByName(read_lake(spark, f"{home}/lake/{entity}", LAKE_SCHEMAS[entity]), allowMissingColumns=True)
    after = Warehouse(spark, lakes=lakes)
    after.use("history", store.write("product_history", after.history("products"), sort_key="id"), "products")
    return store.write("products_summary", after.products_summary, sort_key="id").select(
        "id", "title", "price", "available_stock", "sales_count", "rating_count")


def product_demand(spark: SparkSession, root: str) -> DataFrame:
    """What became of the units of each product that the sale evening in ``sale_requests`` put into carts, lost demand included."""
    wh, requests = Warehouse(spark, root), read_table(spark, root, "sale_requests")
    products = latest_images(wh.lake("products"), columns=["title", "price", "stock"])
    users = latest_images(wh.lake("users"), columns=["available_tokens"])
    settled = settle_checkouts(requests, users, products, read_table(spark, root, "delivery_addresses"))
    return sale_demand(requests, products, settled.outcomes, settled.adds)
