"""Bulk delete propagation over the shop's tables.

Deleting rows of one entity cascades to rows that cannot live without them,
sets optional links to NULL, and is refused for a root that something else
still needs (its purchases or deliveries, for a user). A refused root
propagates nothing. The result lists every affected row with its action,
so the deletes can be applied table by table with anti joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.tree import descendants

OUT = ["root_table", "root_id", "table_name", "row_id", "action"]


def _rows(df: DataFrame, root_table: str, root_col: str, table: str, row_col: str, action: str) -> DataFrame:
    return df.select(F.lit(root_table).alias("root_table"), F.col(root_col).cast("long").alias("root_id"),
                     F.lit(table).alias("table_name"), F.col(row_col).cast("long").alias("row_id"),
                     F.lit(action).alias("action"))


def delete_users(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Users: blocked by purchases or deliveries; else cascade to addresses, cart, cart lines and reviews,
    and set deliveries' destination NULL where it pointed to a deleted address."""
    roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
    needed = tables["purchases"].select(F.col("user").cast("long").alias("root")).unionByName(
        tables["deliveries"].select(F.col("user").cast("long").alias("root")))
    blocked = roots.join(needed, "root", "left_semi")
    ok = roots.join(blocked, "root", "left_anti")
    addr = tables["delivery_addresses"].join(ok, F.col("user") == F.col("root"))
    carts = tables["carts"].join(ok, F.col("user_id") == F.col("root"))
    lines = tables["cart_entries"].join(carts.select(F.col("id").alias("_cart"), "root"), F.col("cart") == F.col("_cart"))
    reviews = tables["reviews"].join(ok, F.col("user") == F.col("root"))
    dest = tables["deliveries"].join(addr.select(F.col("id").alias("_addr"), "root"),
                                     F.col("delivery_destination") == F.col("_addr"))
    parts = [
        _rows(blocked, "users", "root", "users", "root", "blocked"),
        _rows(ok, "users", "root", "users", "root", "delete"),
        _rows(addr, "users", "root", "delivery_addresses", "id", "delete"),
        _rows(carts, "users", "root", "carts", "id", "delete"),
        _rows(lines, "users", "root", "cart_entries", "id", "delete"),
        _rows(reviews, "users", "root", "reviews", "id", "delete"),
        _rows(dest, "users", "root", "deliveries", "id", "set_null"),
    ]
    return _union(parts)


def delete_products(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Products: cascade to cart lines and reviews; purchase items keep their row with product NULL."""
    roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
    lines = tables["cart_entries"].join(roots, F.col("product").cast("long") == F.col("root"))
    reviews = tables["reviews"].join(roots, F.col("product").cast("long") == F.col("root"))
    items = tables["purchase_items"].join(roots, F.col("product").cast("long") == F.col("root"))
    return _union([
        _rows(roots, "products", "root", "products", "root", "delete"),
        _rows(lines, "products", "root", "cart_entries", "id", "delete"),
        _rows(reviews, "products", "root", "reviews", "id", "delete"),
        _rows(items, "products", "root", "purchase_items", "id", "set_null"),
    ])


def delete_categories(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Categories: cascade to every subcategory at any depth; products in them get category NULL."""
    roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
    cats = tables["categories"]
    edges = cats.where(F.col("parent_category").isNotNull()).select(
        F.col("parent_category").cast("long").cast("string").alias("parent"),
        F.col("id").cast("long").cast("string").alias("child")).distinct()
    below = descendants(edges).select(F.col("category_id").cast("long").alias("root"),
                                      F.col("descendant_id").cast("long").alias("cat"))
    below = below.join(roots, "root", "left_semi")
    gone = roots.select("root", F.col("root").alias("cat")).unionByName(below)
    products = tables["products"].join(gone, F.col("category").cast("long") == F.col("cat"))
    return _union([
        _rows(gone, "categories", "root", "categories", "cat", "delete"),
        _rows(products, "categories", "root", "products", "id", "set_null"),
    ])


def delete_brands(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Brands: cascade to their products, and from each product as ``delete_products`` does."""
    roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
    products = tables["products"].join(roots, F.col("brand").cast("long") == F.col("root")).select(
        "root", F.col("id").cast("long").alias("product"))
    via = delete_products(products.select(F.col("product").alias("id")), tables)
    via = via.join(products, via["root_id"] == products["product"]).select(
        F.lit("brands").alias("root_table"), F.col("root").alias("root_id"), "table_name", "row_id", "action")
    return _union([_rows(roots, "brands", "root", "brands", "root", "delete"), via])


def delete_purchase_items(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Purchase items: cascade to the item's review."""
    roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
    reviews = tables["reviews"].join(roots, F.col("purchase_item").cast("long") == F.col("root"))
    return _union([
        _rows(roots, "purchase_items", "root", "purchase_items", "root", "delete"),
        _rows(reviews, "purchase_items", "root", "reviews", "id", "delete"),
    ])


def delete_carts(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Carts: cascade to their lines."""
    roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
    lines = tables["cart_entries"].join(roots, F.col("cart") == F.col("root"))
    return _union([
        _rows(roots, "carts", "root", "carts", "root", "delete"),
        _rows(lines, "carts", "root", "cart_entries", "id", "delete"),
    ])


def delete_purchases(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Purchases: blocked by their items or deliveries."""
    roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
    needed = tables["purchase_items"].select(F.col("purchase").cast("long").alias("root")).unionByName(
        tables["deliveries"].select(F.col("purchase").cast("long").alias("root")))
    return _union([
        _rows(roots.join(needed, "root", "left_semi"), "purchases", "root", "purchases", "root", "blocked"),
        _rows(roots.join(needed, "root", "left_anti"), "purchases", "root", "purchases", "root", "delete"),
    ])


def delete_addresses(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Delivery addresses: deliveries there keep their row with the destination NULL."""
    roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
    deliveries = tables["deliveries"].join(roots, F.col("delivery_destination").cast("long") == F.col("root"))
    return _union([
        _rows(roots, "delivery_addresses", "root", "delivery_addresses", "root", "delete"),
        _rows(deliveries, "delivery_addresses", "root", "deliveries", "id", "set_null"),
    ])


def _delete_alone(table: str) -> Callable[[DataFrame, dict[str, DataFrame]], DataFrame]:
    """Deletes rows of a table that nothing else depends on."""

    def delete(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
        roots = ids.select(F.col("id").cast("long").alias("root")).distinct()
        return _union([_rows(roots, table, "root", table, "root", "delete")])

    return delete


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*OUT)


DELETERS = {"users": delete_users, "products": delete_products, "categories": delete_categories,
            "brands": delete_brands, "purchase_items": delete_purchase_items, "carts": delete_carts,
            "purchases": delete_purchases, "delivery_addresses": delete_addresses,
            **{table: _delete_alone(table) for table in ("reviews", "deliveries", "cart_entries")}}


def apply_deletes(tables: dict[str, DataFrame], entity: str, ids: DataFrame) -> DataFrame:
    """Affected rows of deleting ``ids`` of ``entity``: (root, table, row, delete | set_null | blocked)."""
    return DELETERS[entity](ids, tables)
