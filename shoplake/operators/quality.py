"""Data quality checks of the warehouse and the shop tables.

Not-null checks run as one aggregate per table (``count_if`` per column,
then ``unpivot``), uniqueness as a grouped count, rules as tagged filters and
broken links as anti joins. All of them are single passes that never bring
rows to the driver; only the final pass/fail verdict is a scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import key_bytes
from shoplake.sources.tables import LAKE_ENTITIES

ERROR, WARN = "error", "warn"

# Business columns of the typed layer whose NULLs are warned about.
TYPED_WARN_COLUMNS = {
    "users": ("username", "email"),
    "categories": ("title",),
    "products": ("title", "description", "price"),
    "purchases": ("total_price", "user"),
    "purchase_items": ("product_name", "product_id", "purchase_id", "price_at_purchase", "quantity"),
    "reviews": ("rating", "user_id", "purchase_item_id", "product_id"),
}
HISTORY_NAMES = {
    "users": "user_history", "categories": "category_history", "products": "product_history",
    "purchases": "purchase_history", "purchase_items": "purchase_item_history", "reviews": "review_history",
}
DELIVERY_STATUSES = ("Collecting", "Prepared", "Shipped", "Delivered", "Cancelled")
MAX_ADDRESSES = 3
MAX_COMMENT_CHARS = 300


class QualityError(RuntimeError):
    """Raised when an error-severity check fails and the load must stop."""


def declared_not_null_checks() -> list[tuple[str, str, str, str]]:
    """(layer, entity or table, column, severity) of every declared not-null check."""
    checks = []
    for e in LAKE_ENTITIES:
        checks += [("raw", e, "dwh_file_path", WARN), ("raw", e, "dwh_batch_datetime", WARN)]
    for e in LAKE_ENTITIES:
        checks += [("typed", e, "id", ERROR), ("typed", e, "created_date", WARN)]
        checks += [("typed", e, c, WARN) for c in TYPED_WARN_COLUMNS[e]]
    for e in LAKE_ENTITIES:
        checks += [("history", e, c, ERROR) for c in ("dwh_is_latest", "dwh_delta_date", "dwh_sk")]
    for t in ("scd2_users", "scd2_categories", "scd2_products"):
        checks += [("dimension", t, c, ERROR) for c in ("dwh_effective_from", "dwh_effective_to")]
    return checks


def table_name(layer: str, name: str) -> str:
    """Report name of a checked table: the layer's output name."""
    return {"raw": f"raw_{name}", "typed": f"conform_{name}", "history": HISTORY_NAMES.get(name, name)}.get(layer, name)


def null_counts(df: DataFrame, name: str, columns: dict[str, str]) -> DataFrame:
    """(table_name, column_name, severity, failures) for ``columns`` of one table, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.unpivot([], list(columns), "column_name", "failures")
    sev = F.create_map(*[x for c, s in columns.items() for x in (F.lit(c), F.lit(s))])
    return long.select(F.lit(name).alias("table_name"), "column_name", sev[F.col("column_name")].alias("severity"),
                       F.col("failures").cast("long"))


def null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared not-null checks; ``tables`` maps report names to DataFrames.

    Report names that map to the same DataFrame object (for example the raw
    and typed layers of one entity, when the typed frame keeps the raw
    lineage columns) are counted in a single aggregate pass.
    """
    per_table: dict[str, dict[str, str]] = {}
    for layer, name, col, sev in declared_not_null_checks():
        per_table.setdefault(table_name(layer, name), {})[col] = sev
    groups: dict[int, list[str]] = {}
    for t in per_table:
        groups.setdefault(id(tables[t]), []).append(t)
    parts = []
    for names in groups.values():
        df = tables[names[0]]
        checks = [(t, c, sev) for t in names for c, sev in per_table[t].items()]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{i}") for i, (_, c, _) in enumerate(checks)])
        meta = F.create_map(*[x for i, (t, c, sev) in enumerate(checks)
                              for x in (F.lit(str(i)), F.array(F.lit(t), F.lit(c), F.lit(sev)))])
        long = agg.unpivot([], [str(i) for i in range(len(checks))], "_check", "failures")
        parts.append(long.select(meta[F.col("_check")][0].alias("table_name"),
                                 meta[F.col("_check")][1].alias("column_name"),
                                 meta[F.col("_check")][2].alias("severity"), F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicates(df: DataFrame, name: str, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in two or more rows, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
            .where(F.col("count") > 1)
            .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col("value").cast("string").alias("value"),
                    F.col("count").cast("long").alias("occurrences")))


def duplicate_key_checks(keys: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Union of ``duplicates`` over (table name, table, key column) triples."""
    parts = [duplicates(df, name, col) for name, df, col in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The 65 not-null checks plus uniqueness of ``dwh_sk`` in the six histories."""
    nulls = null_checks(tables).withColumn("check", F.lit("not_null"))
    uniques = []
    for e in LAKE_ENTITIES:
        h = HISTORY_NAMES[e]
        # Only their number is reported, so keys are compared in their short form.
        d = duplicates(tables[h].select(key_bytes("dwh_sk").alias("dwh_sk")), h, "dwh_sk").agg(F.count(F.lit(1)).alias("failures"))
        uniques.append(d.select(F.lit(h).alias("table_name"), F.lit("dwh_sk").alias("column_name"),
                                F.lit("unique").alias("check"), F.lit(ERROR).alias("severity"),
                                F.col("failures").cast("long")))
    out = nulls.select("table_name", "column_name", "check", "severity", "failures")
    for u in uniques:
        out = out.unionByName(u)
    return out


def load_may_continue(report: DataFrame) -> bool:
    """True when every error-severity check passed; warnings never stop a load."""
    return report.where((F.col("severity") == ERROR) & (F.col("failures") > 0)).isEmpty()


def _rule(df: DataFrame, table: str, id_col: str, cond, rule: str) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"),
                                 F.col(id_col).cast("long").cast("string").alias("row_id"), F.lit(rule).alias("rule"))


def domain_rule_violations(users: DataFrame, categories: DataFrame, products: DataFrame, reviews: DataFrame,
                           addresses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows that break a shop rule; NULL values break none.

    Lake entities are passed as their current images, shop tables as stored.
    """
    too_many = addresses.groupBy("user").count().where(F.col("count") > MAX_ADDRESSES)
    parts = [
        _rule(users, "lake_users", "id", F.col("available_tokens") < 0, "negative_tokens"),
        _rule(too_many, "delivery_addresses", "user", F.lit(True), "too_many_addresses"),
        _rule(deliveries, "deliveries", "id", ~F.col("status").isin(*DELIVERY_STATUSES), "unknown_status"),
        _rule(categories, "lake_categories", "id",
              F.col("is_main_category") & F.col("parent_category").isNotNull(), "main_with_parent"),
        _rule(products, "lake_products", "id", F.col("price") < 1, "price_below_1"),
        _rule(products, "lake_products", "id", F.col("stock") < 1, "stock_below_1"),
        _rule(reviews, "lake_reviews", "id", (F.col("rating") < 0) | (F.col("rating") > 5), "rating_out_of_range"),
        _rule(reviews, "lake_reviews", "id", F.length("comment") > MAX_COMMENT_CHARS, "comment_too_long"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, child_table: str, fk: str, parent_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``child`` whose non-NULL ``fk`` matches no parent id.

    Ids compress so well that adaptive execution would put many millions of them into one task, which then has to sort them.
    Dealing both sides out by number keeps every task at its share of the rows.
    """
    tasks = int(child.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    c = child.where(F.col(fk).isNotNull()).select(
        F.col(id_col).cast("long").alias("_child_id"), F.col(fk).cast("long").alias("_key"))
    p = parent_ids.select(F.col("id").cast("long").alias("_key"))
    return c.repartition(tasks, "_key").join(p.repartition(tasks, "_key"), "_key", "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(fk).alias("child_column"),
        F.col("_child_id").cast("string").alias("child_id"), F.col("_key").cast("string").alias("missing_key"))


def orphan_references(children: dict[str, DataFrame], parents: dict[str, DataFrame],
                      links: list[tuple[str, str, str]]) -> DataFrame:
    """``orphans`` over (child table, column, parent table) links."""
    parts = [orphans(children[c], c, fk, parents[p]) for c, fk, p in links]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Foreign keys of the shop: (child table, column, parent table).
SHOP_LINKS = [
    ("lake_purchases", "user", "lake_users"),
    ("lake_reviews", "user", "lake_users"),
    ("delivery_addresses", "user", "lake_users"),
    ("deliveries", "user", "lake_users"),
    ("carts", "user_id", "lake_users"),
    ("lake_purchase_items", "purchase", "lake_purchases"),
    ("deliveries", "purchase", "lake_purchases"),
    ("lake_purchase_items", "product", "lake_products"),
    ("lake_reviews", "product", "lake_products"),
    ("cart_entries", "product", "lake_products"),
    ("lake_products", "category", "lake_categories"),
    ("lake_categories", "parent_category", "lake_categories"),
    ("lake_reviews", "purchase_item", "lake_purchase_items"),
    ("deliveries", "delivery_destination", "delivery_addresses"),
    ("cart_entries", "cart", "carts"),
]
