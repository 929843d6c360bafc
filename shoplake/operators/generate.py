"""Load-test table generation on Spark.

Every random draw is a hash of (seed, row id, field), so a row's values do
not depend on partitioning, task retries or row order. Seasonal business
times follow the shop's year, month and weekday weights; parents are handed
out to children in rotation by sorted position, which is computed without
a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import iso_utc_text
from shoplake.operators.conform import MEASURES
from shoplake.sources.tables import LAKE_SCHEMAS

# Relative weights of the synthetic business time.
YEAR_WEIGHTS = {2023: 0.5, 2024: 0.8, 2025: 1.1}
MONTH_WEIGHTS = [0.8, 0.7, 1.0, 1.2, 1.5, 1.8, 1.6, 1.2, 1.0, 1.3, 2.0, 2.5]  # January to December
WEEKDAY_WEIGHTS = [0.7, 0.7, 0.8, 0.9, 1.2, 1.2, 1.1]  # Monday to Sunday

_UNIT = float(2 ** 53)


def uniform(seed: int, key, field: str) -> Column:
    """A uniform draw in [0, 1) determined by seed, key and field only."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), k, F.lit(field))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / _UNIT


def weighted_choice(u: Column, values: list, weights: list[float]) -> Column:
    """The value whose cumulative-weight interval holds ``u``."""
    total = float(sum(weights))
    expr, acc = None, 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(v)) if expr is None else expr.when(u < acc, F.lit(v)))
    return expr.otherwise(F.lit(values[-1]))


def seasonal_time(seed: int, key) -> Column:
    """Seasonal business time: weighted year, month and ISO weekday, a uniform matching day and hour."""
    year = weighted_choice(uniform(seed, key, "year"), list(YEAR_WEIGHTS), list(YEAR_WEIGHTS.values()))
    month = weighted_choice(uniform(seed, key, "month"), list(range(1, 13)), MONTH_WEIGHTS)
    weekday = weighted_choice(uniform(seed, key, "weekday"), list(range(1, 8)), WEEKDAY_WEIGHTS)
    first = F.make_date(year, month, F.lit(1))
    first_wd = F.weekday(first) + 1
    d0 = F.lit(1) + F.pmod(weekday - first_wd, F.lit(7))
    count = F.floor((F.dayofmonth(F.last_day(first)) - d0) / 7) + 1
    k = F.floor(uniform(seed, key, "day") * count)
    day = d0 + k * 7
    hour = F.floor(uniform(seed, key, "hour") * 24).cast("int")
    return F.make_timestamp_ntz(year, month, day.cast("int"), hour, F.lit(0), F.lit(0))


def assign_seasonal_dates(df: DataFrame, id_col: str = "id", seed: int = 42) -> DataFrame:
    """One row per distinct id with its seasonal ``generated_date``."""
    return df.select(id_col).distinct().select(id_col, seasonal_time(seed, id_col).alias("generated_date"))


def sorted_positions(df: DataFrame, order_col: str, out: str = "position", partitions: int | None = None) -> DataFrame:
    """Each row's 0-based position in ascending ``order_col``, computed in parallel.

    Rows are range-partitioned and sorted; a row's position is its rank
    within its partition plus the row count of all earlier partitions. Only
    the per-partition counts (one row per partition) meet in one place.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid).withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).drop("_mid")
    # The ids must be the same for the counts and the join: pin them once.
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid").withColumn(
        out, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def assign_round_robin(children: DataFrame, parents: DataFrame, child_id: str = "id", parent_id: str = "id") -> DataFrame:
    """Child at sorted position i gets the parent at sorted position i mod n; empty without parents."""
    c = sorted_positions(children.select(F.col(child_id).alias("id")).distinct(), "id", "_i")
    p = sorted_positions(parents.select(F.col(parent_id).alias("parent_id")).distinct(), "parent_id", "_j")
    n = p.agg(F.count(F.lit(1))).scalar()
    return c.withColumn("_j", F.pmod(F.col("_i"), n)).join(p, "_j", "inner").select("id", "parent_id")


def whole_number(seed: int, key, field: str, low: int, high: int) -> Column:
    """A uniform whole number from ``low`` to ``high``, determined by seed, key and field only."""
    return (F.lit(low) + F.floor(uniform(seed, key, field) * (high - low + 1))).cast("int")


def generate_shop(spark: SparkSession, counts: dict[str, int], seed: int = 42, first: int = 1) -> dict[str, DataFrame]:
    """A complete made-up shop: brands, and the six landed entities with every column of their lake tables.

    ``counts`` names the number of users, brands, categories, products and reviews. Each review has an item, and each
    item a purchase, of its own. Ids of every table start at ``first``, and links hand out parents in rotation, so a row
    follows from its id and the seed alone: no table is joined or sorted, however large it is. A link to an empty table is
    NULL. An item's price is that of its quantity, and so is its purchase's total.
    """
    row = F.col("id")

    def rotating(parent: str, child=row) -> Column:
        n = counts.get(parent, 0)
        return (F.lit(first) + F.pmod(child - first, F.lit(n))).cast("long") if n else F.lit(None).cast("long")

    def text(start: str, key=row) -> Column:
        return F.concat(F.lit(start), key.cast("string"))

    def number(field: str, low: int, high: int, key=row) -> Column:
        return whole_number(seed, key, field, low, high)

    at = iso_utc_text(seasonal_time(seed, row))
    audit = {"created_date": at, "updated_date": at, "generated_date": at, "is_auto_generated": F.lit(True)}
    yes, no = F.lit(True), F.lit(False)
    product = rotating("products")
    total = number("quantity", 1, 5) * number("price", 250, 4500, product)
    measures = {m: number(m, 1, 60).cast("string") for m in MEASURES}
    values = {
        "users": {
            "username": text("user_"), "email": F.concat(text("user_"), F.lit("@example.com")), "first_name": text("First "), "last_name": text("Last "),
            "phone_number": F.concat(F.lit("555"), F.lpad(row.cast("string"), 9, "0")), "last_login": at, "date_joined": at, "is_superuser": no,
            "is_staff": no, "is_active": yes, "is_deleted": no, "is_api_user": no, "total_purchased_amount": F.lit(0), "available_tokens": number("tokens", 0, 20000)},
        "categories": {"title": text("Category "), "description": text("Made-up category "), "is_main_category": yes, "is_active": yes, "parent_category": F.lit(None)},
        "products": {
            "title": text("Product "), "description": text("Made-up product "), "price": number("price", 250, 4500), "rating": number("rating", 0, 500) / 100,
            "stock": number("stock", 0, 250), "rating_count": number("rating_count", 0, 900), "sales_count": number("sales_count", 0, 1000),
            "warranty": number("warranty", 0, 36), "brand": rotating("brands"), "category": rotating("categories"), "is_active": yes, **measures},
        "purchases": {"user": rotating("users"), "total_price": total, "is_invalid": no},
        "purchase_items": {"purchase": row, "product": product, "product_name": text("Product ", product), "price_at_purchase": total, "quantity": number("quantity", 1, 5)},
        "reviews": {"user": rotating("users"), "purchase_item": row, "product": product, "rating": number("stars", 1, 5), "comment": text("Made-up review ")},
    }
    sizes = counts | dict.fromkeys(("purchases", "purchase_items"), counts.get("reviews", 0))
    ids = {name: spark.range(first, first + sizes.get(name, 0)) for name in ("brands", *values)}
    shop = {"brands": ids["brands"].select("id", text("Brand ").alias("title"), text("Made-up brand ").alias("description"), *[c.alias(n) for n, c in audit.items()])}
    for entity, own in values.items():
        landed = [f for f in T.StructType.fromDDL(LAKE_SCHEMAS[entity]) if f.name != "source_file"]
        found = {"id": row} | own | audit
        shop[entity] = ids[entity].select(*[found[f.name].cast(f.dataType).alias(f.name) for f in landed])
    return shop
