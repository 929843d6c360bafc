"""The typed layer: landed row images cast to the warehouse's declared types.

Each conform function may ``keep`` raw columns alongside the typed ones, so
checks over both layers can share one pass.

Every typed table starts with the batch fields and ``id`` and ends with the
audit times. Ids become whole-number text, ISO text becomes UTC time, money
and measures become ``decimal(18,3)`` and purchase totals are rounded to whole
tokens (half to even) before anything sums them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import business_time, id_text, utc_time
from shoplake.sources.lake import read_lake_batches

DECIMAL = "decimal(18,3)"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
MEASURES = (
    "product_weight", "product_height", "product_width", "product_length",
    "package_weight", "package_height", "package_width", "package_length",
)


def _opt(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """A column that older batches may lack entirely: NULL when absent."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def measure(c: Column) -> Column:
    """Free-text measure to a decimal; units, decimal commas and blanks give NULL."""
    s = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast(DECIMAL))


def _head(raw: DataFrame) -> list[Column]:
    return [
        F.col("dwh_batch_datetime_str"),
        F.col("dwh_batch_datetime"),
        F.col("dwh_batch_date"),
        id_text("id").alias("id"),
    ]


def _tail(raw: DataFrame) -> list[Column]:
    gen_ts, gen_day = business_time(_opt(raw, "generated_date"))
    return [
        utc_time(_opt(raw, "created_date")).alias("created_date"),
        utc_time(_opt(raw, "updated_date")).alias("updated_date"),
        gen_ts.alias("generated_datetime"),
        gen_day.alias("generated_date"),
    ]


def conform_users(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed users: times, five flags, lifetime spend as a decimal.

    ``available_tokens`` and lineage columns are not carried.
    """
    body = [
        utc_time(_opt(raw, "last_login")).alias("last_login"),
        F.col("is_superuser").cast("boolean"),
        F.col("username").cast("string"),
        F.col("email").cast("string"),
        F.col("is_staff").cast("boolean"),
        F.col("is_active").cast("boolean"),
        utc_time(_opt(raw, "date_joined")).alias("date_joined"),
        F.col("first_name").cast("string"),
        F.col("last_name").cast("string"),
        F.col("phone_number").cast("string"),
        F.col("total_purchased_amount").cast(DECIMAL).alias("total_purchased_amount"),
        F.col("is_deleted").cast("boolean"),
        F.col("is_api_user").cast("boolean"),
    ]
    return raw.select(*_head(raw), *body, *_tail(raw), *keep)


def conform_categories(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed categories: text, two flags and the parent as id text."""
    body = [
        F.col("title").cast("string"),
        F.col("description").cast("string"),
        F.col("is_main_category").cast("boolean"),
        F.col("is_active").cast("boolean"),
        id_text(_opt(raw, "parent_category", "double")).alias("parent_category"),
    ]
    return raw.select(*_head(raw), *body, *_tail(raw), *keep)


def conform_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed products: decimal price, rating and measures, int counts, renamed keys."""
    body = [
        F.col("title").cast("string"),
        F.col("description").cast("string"),
        F.col("price").cast(DECIMAL).alias("price"),
        F.col("stock").cast("int"),
        F.col("rating").cast(DECIMAL).alias("rating"),
        F.col("rating_count").cast("int"),
        F.col("sales_count").cast("int"),
        *[measure(_opt(raw, m)).alias(m) for m in MEASURES],
        _opt(raw, "warranty", "int").cast("int").alias("warranty_months"),
        F.col("is_active").cast("boolean"),
        id_text("brand").alias("brand_id"),
        id_text(_opt(raw, "category", "double")).alias("category_id"),
    ]
    return raw.select(*_head(raw), *body, *_tail(raw), *keep)


def conform_purchases(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed purchases: each total rounded half to even to whole tokens."""
    body = [
        F.bround(F.col("total_price").cast("double"), 0).cast("long").alias("total_price"),
        F.col("is_invalid").cast("boolean"),
        id_text("user").alias("user"),
    ]
    return raw.select(*_head(raw), *body, *_tail(raw), *keep)


def conform_purchase_items(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed purchase items: decimal unit price, int quantity, renamed keys."""
    body = [
        F.col("product_name").cast("string"),
        F.col("price_at_purchase").cast(DECIMAL).alias("price_at_purchase"),
        F.col("quantity").cast("int"),
        id_text(_opt(raw, "product", "double")).alias("product_id"),
        id_text("purchase").alias("purchase_id"),
    ]
    return raw.select(*_head(raw), *body, *_tail(raw), *keep)


def conform_reviews(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed reviews: integer rating, comment, renamed keys."""
    body = [
        F.col("rating").cast("double").cast("int").alias("rating"),
        F.col("comment").cast("string"),
        id_text("user").alias("user_id"),
        id_text("purchase_item").alias("purchase_item_id"),
        id_text("product").alias("product_id"),
    ]
    return raw.select(*_head(raw), *body, *_tail(raw), *keep)


CONFORMERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "users": conform_users,
    "categories": conform_categories,
    "products": conform_products,
    "purchases": conform_purchases,
    "purchase_items": conform_purchase_items,
    "reviews": conform_reviews,
}


def typed(entity: str, lake: DataFrame) -> DataFrame:
    """Raw lake rows of ``entity`` through lineage and its conform step."""
    return CONFORMERS[entity](read_lake_batches(lake))
