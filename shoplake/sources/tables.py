"""Access to the shop's stored tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAKE_ENTITIES = ("users", "categories", "products", "purchases", "purchase_items", "reviews")

_AUDIT = "created_date string, updated_date string, is_auto_generated boolean, generated_date string, source_file string"
# Declared column types of the landed row images per entity (ids that may be NULL land as doubles).
LAKE_SCHEMAS = {
    "users": "id long, username string, email string, first_name string, last_name string, phone_number string, "
             "last_login string, date_joined string, is_superuser boolean, is_staff boolean, is_active boolean, "
             "is_deleted boolean, is_api_user boolean, total_purchased_amount double, available_tokens double, "
             + _AUDIT,
    "categories": "id long, title string, description string, is_main_category boolean, is_active boolean, "
                  "parent_category double, " + _AUDIT,
    "products": "id long, title string, description string, price double, rating double, stock int, "
                "rating_count int, sales_count int, warranty int, brand long, category double, "
                "product_weight string, product_height string, product_width string, product_length string, "
                "package_weight string, package_height string, package_width string, package_length string, "
                "is_active boolean, " + _AUDIT,
    "purchases": "id long, user long, total_price double, is_invalid boolean, " + _AUDIT,
    "purchase_items": "id long, purchase long, product double, product_name string, price_at_purchase double, "
                      "quantity int, " + _AUDIT,
    "reviews": "id long, user long, purchase_item long, product long, rating double, comment string, " + _AUDIT,
}


def table_path(root: str, name: str) -> str:
    """Path of a stored table ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored shop table (a Parquet file or folder) by name."""
    return spark.read.parquet(table_path(root, name))


def lake_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The landed batches of one warehouse entity, as stored under ``lake_<entity>``."""
    from shoplake.sources.lake import read_lake

    return read_lake(spark, table_path(root, f"lake_{entity}"), LAKE_SCHEMAS[entity])
