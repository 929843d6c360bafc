"""Closing a sale evening against a model that takes one request at a time."""

import os
from collections import defaultdict

import pandas as pd

from shoplake.plans.saleday import close_sale_day
from shoplake.session import home_dir
from shoplake.sources.lake import read_lake
from tests.shop_model import ShopModel, _latest


def test_products_after_the_evening(spark, sf0001, tmp_path):
    root = os.environ.get("SALE_DAY_TABLES", sf0001)
    spark.conf.set("spark.shoplake.home", str(tmp_path))
    try:
        model = ShopModel(root, "sale_requests")
        outcomes, _, used = model.settle()
        reviews = _latest(pd.read_parquet(os.path.join(root, "lake_reviews.parquet")))
        _, created, deleted = model.reviews(reviews["purchase_item"])
        change = defaultdict(int)
        for item, n in [*created.items(), *((i, -n) for i, n in deleted.items())]:
            change[model.item_product[item]] += n
        right = {str(p): (row.stock - used[p], row.sales_count + used[p], row.rating_count + change[p]) for p, row in model.products.iterrows()}
        assert sum(used.values()) and any(change.values())
        for _ in range(2):  # the second call finds the evening closed and leaves everything as it is
            found = {r.id: (r.available_stock, r.sales_count, r.rating_count) for r in close_sale_day(spark, root).collect()}
            assert found == right
        bought = read_lake(spark, home_dir(spark, root, "sale_day") + "/lake/purchases").collect()
        assert len({r.id for r in bought}) == len(bought) == sum(o[1] == "accepted" for o in outcomes.values())
        assert min(r.id for r in bought) > pd.read_parquet(os.path.join(root, "lake_purchases.parquet"))["id"].max()
    finally:
        spark.conf.unset("spark.shoplake.home")
