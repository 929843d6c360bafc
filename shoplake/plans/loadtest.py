"""Jobs that make a test shop as large as the current one, to try the warehouse under load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.generate import generate_shop
from shoplake.plans.build import build_warehouse
from shoplake.plans.warehouse import Warehouse
from shoplake.session import home_dir
from shoplake.sources.extract import land_batch
from shoplake.sources.lake import read_lake
from shoplake.sources.store import TableStore
from shoplake.sources.tables import LAKE_ENTITIES, LAKE_SCHEMAS


def shop_size(wh: Warehouse) -> dict[str, int]:
    """Numbers of different users, brands, categories, products and reviews in the lake."""
    keys = {"users": ("users", "id"), "brands": ("products", "brand"), "categories": ("categories", "id"), "products": ("products", "id"), "reviews": ("reviews", "id")}
    return {name: wh.lake(entity).agg(F.count_distinct(key)).first()[0] for name, (entity, key) in keys.items()}


def generated_shop_tables(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Store a made-up shop as large as the current one, brands included, and report the size of each table.

    Ids follow the largest one in use, so that the rows can be added to the current shop.
    """
    wh = Warehouse(spark, root)
    last = max(wh.lake(e).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for e in LAKE_ENTITIES)
    store, out = TableStore(spark, home_dir(spark, root, "generated")), None
    for name, rows in generate_shop(spark, shop_size(wh), seed, last + 1).items():
        size = store.write(name, rows).agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        size = size.select(F.lit(name).alias("table_name"), "rows", "min_id", "max_id")
        out = size if out is None else out.unionByName(size)
    return out


def load_test_warehouse(spark: SparkSession, root: str, seed: int = 42, run_start: dt.datetime = dt.datetime(2026, 1, 1, 6)) -> DataFrame:
    """Land a made-up shop as large as the current one as a lake of its own, build the warehouse from it, and show every item sold.

    The brands are stored beside the lake. All layers are built, checked and stored as for the real shop; items come from
    the point-in-time fact, with the brand of their product version and the rating of their current review. The same seed
    gives the same rows, and a repeated run replaces its own batches.
    """
    home, lakes = home_dir(spark, root, "load_test"), {}
    store, shop = TableStore(spark, f"{home}/tables"), generate_shop(spark, shop_size(Warehouse(spark, root)), seed)
    store.write("brands", shop.pop("brands"))
    for entity, rows in shop.items():
        landed = land_batch(rows, f"{home}/lake", entity, run_start)
        lakes[entity] = read_lake(spark, f"{home}/lake/{entity}", LAKE_SCHEMAS[entity]) if landed else spark.createDataFrame([], LAKE_SCHEMAS[entity])
    wh = Warehouse(spark, lakes=lakes)
    _, tables = build_warehouse(spark, wh, store, f"{home}/model", with_forecast=False)
    brands = tables["products"].select(F.col("dwh_sk").alias("product_sk"), "brand_id")
    ratings = tables["reviews"].select(F.col("purchase_item_id").alias("id"), F.col("rating").alias("review_rating"))
    return wh.purchase_data_latest.join(brands, "product_sk", "left").join(ratings, "id", "left").select(
        "id", "product_id", "brand_id", "category_id", "user", "quantity", "price_at_purchase", "total_price", "review_rating", "generated_date")
