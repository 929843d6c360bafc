"""Delete as many of the wanted rows as the links between tables allow.

A link from a child row to a parent row follows one of three rules when the
parent goes: the child goes too (``cascade``), its link is emptied
(``set_null``), or the parent may not go while the child remains
(``protect``). Whether a row can go depends on whether the rows that protect
it go as well, so the answer is the largest set of wanted rows that can be
deleted together.

It is found from above. At first all wanted rows go, with everything they take
along. Any of these that a remaining row protects must stay, and so must all
that would take it along. Without them fewer rows go, which may leave further
protectors in place, so this repeats until no remaining row protects a deleted
one. There are as many rounds as protecting links in a row (an item protects its
purchase, which protects its user), and each is a few joins over one table of links.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.store import stored


@dataclass(frozen=True)
class Link:
    """``child.column`` names a row of ``parent``."""

    child: str
    column: str
    parent: str
    rule: str


SHOP_RULES = (
    Link("lake_categories", "parent_category", "lake_categories", "cascade"),
    Link("lake_products", "category", "lake_categories", "set_null"),
    Link("lake_purchases", "user", "lake_users", "protect"),
    Link("lake_purchase_items", "purchase", "lake_purchases", "protect"),
    Link("lake_purchase_items", "product", "lake_products", "set_null"),
    Link("lake_reviews", "user", "lake_users", "cascade"),
    Link("lake_reviews", "product", "lake_products", "cascade"),
    Link("lake_reviews", "purchase_item", "lake_purchase_items", "cascade"),
    Link("delivery_addresses", "user", "lake_users", "cascade"),
    Link("deliveries", "user", "lake_users", "protect"),
    Link("deliveries", "purchase", "lake_purchases", "protect"),
    Link("deliveries", "delivery_destination", "delivery_addresses", "set_null"),
    Link("carts", "user_id", "lake_users", "cascade"),
    Link("cart_entries", "cart", "carts", "cascade"),
    Link("cart_entries", "product", "lake_products", "cascade"),
)
ROW = ["table_name", "id"]


def _graph(tables: dict[str, DataFrame], rules: tuple[Link, ...]) -> DataFrame:
    """Every link between rows: (table_name, id) of the child, (to_table, to_id) of the parent, and the rule."""
    links = [tables[r.child].where(F.col(r.column).isNotNull()).select(
        F.lit(r.child).alias("table_name"), F.col("id").cast("long").alias("id"),
        F.lit(r.parent).alias("to_table"), F.col(r.column).cast("long").alias("to_id"), F.lit(r.rule).alias("rule"))
        for r in rules if r.child in tables and r.parent in tables]
    return reduce(DataFrame.unionByName, links)


def _reached(start: DataFrame, links: DataFrame) -> DataFrame:
    """``start`` and all rows that ``links`` (from_table, from_id, table_name, id) lead to from there, at any distance."""
    found = newest = stored(start.select(ROW).distinct())
    while True:
        step = links.join(newest.toDF("from_table", "from_id"), ["from_table", "from_id"]).select(ROW).distinct()
        newest = stored(step.join(found, ROW, "left_anti"))
        if newest.isEmpty():
            return found
        found = found.unionByName(newest)


def largest_deletion(tables: dict[str, DataFrame], wanted: DataFrame, rules: tuple[Link, ...] = SHOP_RULES) -> DataFrame:
    """(table_name, id, action) of every row affected by deleting as much of ``wanted`` (table_name, id) as possible.

    Actions are ``delete``, also for rows that others take along, ``set_null`` for remaining rows whose link is emptied,
    and ``blocked`` for wanted rows that stay. ``tables`` holds the current rows, one per id.
    """
    graph = stored(_graph(tables, rules))
    down = graph.where("rule = 'cascade'").select(F.col("to_table").alias("from_table"), F.col("to_id").alias("from_id"), *ROW)
    up = down.select(F.col("table_name").alias("from_table"), F.col("id").alias("from_id"),
                     F.col("from_table").alias("table_name"), F.col("from_id").alias("id"))
    protected = graph.where("rule = 'protect'").select("table_name", "id", "to_table", "to_id")
    wanted = wanted.select("table_name", F.col("id").cast("long").alias("id")).distinct()
    wanted = stored(wanted)
    roots = wanted
    while True:
        gone = _reached(roots, down)
        parents = protected.join(gone.toDF("to_table", "to_id"), ["to_table", "to_id"])
        kept = stored(parents.join(gone, ROW, "left_anti").select(F.col("to_table").alias("table_name"), F.col("to_id").alias("id")).distinct())
        if kept.isEmpty():
            break
        roots = stored(roots.join(_reached(kept, up), ROW, "left_anti"))
    emptied = graph.where("rule = 'set_null'").join(gone.toDF("to_table", "to_id"), ["to_table", "to_id"]).select(ROW)
    return (gone.withColumn("action", F.lit("delete"))
            .unionByName(emptied.distinct().join(gone, ROW, "left_anti").withColumn("action", F.lit("set_null")))
            .unionByName(wanted.join(gone, ROW, "left_anti").withColumn("action", F.lit("blocked"))))


def remaining(tables: dict[str, DataFrame], affected: DataFrame, rules: tuple[Link, ...] = SHOP_RULES) -> dict[str, DataFrame]:
    """The rows of each table that are left, with links to deleted rows emptied."""
    gone = affected.where("action = 'delete'")

    def ids(table: str, name: str) -> DataFrame:
        return gone.where(F.col("table_name") == table).select(F.col("id").alias(name))

    out = {}
    for name, rows in tables.items():
        left = rows.join(ids(name, "__gone"), F.col("id") == F.col("__gone"), "left_anti")
        for r in rules:
            if r.child == name and r.rule == "set_null" and r.parent in tables:
                parents = ids(r.parent, "__gone")
                emptied = F.when(F.col("__gone").isNull(), F.col(r.column)).alias(r.column)
                left = left.join(parents, F.col(r.column).cast("long") == F.col("__gone"), "left").select(
                    *(emptied if c == r.column else F.col(c) for c in rows.columns))
        out[name] = left
    return out
