"""A made-up shop is complete, linked in rotation and fit for the warehouse."""

from pyspark.sql import functions as F

from shoplake.operators.generate import generate_shop
from shoplake.plans.loadtest import load_test_warehouse, shop_size
from shoplake.plans.warehouse import Warehouse
from shoplake.session import home_dir
from shoplake.sources.store import TableStore
from shoplake.sources.tables import LAKE_SCHEMAS


def test_warehouse_of_a_made_up_shop(spark, sf0001, tmp_path):
    spark.conf.set("spark.shoplake.home", f"{tmp_path}/home")
    try:
        size = shop_size(Warehouse(spark, sf0001))
        found = load_test_warehouse(spark, sf0001).collect()
        store = TableStore(spark, home_dir(spark, sf0001, "load_test") + "/tables")
        brands = store.read("brands")
        prices = {r.id: r.price for r in store.read("scd2_products").collect()}
        assert sorted(found) == sorted(load_test_warehouse(spark, sf0001).collect())
    finally:
        spark.conf.unset("spark.shoplake.home")
    assert brands.where("title is not null and description is not null").count() == size["brands"]
    assert sorted(int(r.id) for r in found) == list(range(1, size["reviews"] + 1))
    for r in found:
        i = int(r.id) - 1
        product = i % size["products"]
        assert (r.product_id, r.user) == (str(product + 1), str(i % size["users"] + 1))
        assert (r.brand_id, r.category_id) == (str(product % size["brands"] + 1), str(product % size["categories"] + 1))
        assert r.price_at_purchase == r.total_price == r.quantity * prices[r.product_id] and 250 <= prices[r.product_id] <= 4500
        assert 1 <= r.quantity <= 5 and 1 <= r.review_rating <= 5 and 2023 <= r.generated_date.year <= 2025


def test_links_to_empty_tables_are_null(spark):
    shop = generate_shop(spark, {"products": 2, "reviews": 3}, first=10)
    assert [tuple(r) for r in shop["products"].select("id", "brand", "category").collect()] == [(10, None, None), (11, None, None)]
    assert [r.product for r in shop["reviews"].orderBy("id").collect()] == [10, 11, 10]
    assert shop["users"].isEmpty() and shop["purchases"].where(F.col("user").isNotNull()).isEmpty()
    assert all(shop[e].columns == [c.split()[0] for c in ddl.split(", ") if not c.startswith("source_file")] for e, ddl in LAKE_SCHEMAS.items())
