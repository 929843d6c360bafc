"""Bulk request replays equal a one-request-at-a-time model of the shop."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import jobs
from tests.shop_model import ShopModel


@pytest.fixture(scope="module")
def model(sf001):
    return ShopModel(sf001)


def test_settlement_matches_serial_model(spark, sf001, model):
    expected, _, _ = model.settle()
    got = {r.request_id: (r.user_id, r.outcome, r.cart_value, r.units)
           for r in jobs.request_checkout_settlement(spark, sf001).collect()}
    assert set(got) == set(expected)
    for rid, (u, outcome, value, units) in expected.items():
        g = got[rid]
        assert (g[0], g[1], g[3]) == (u, outcome, units), rid
        assert g[2] == pytest.approx(value, abs=1e-6)


def test_settlement_never_oversells(spark, sf001, model):
    # Stock only falls by accepted units, and never below zero (or below a stored negative value).
    for r in jobs.request_inventory_update(spark, sf001).collect():
        start = model.products.loc[r.product_id, "stock"]
        assert r.stock >= min(start, 0)
        assert r.stock <= start


def test_spend_matches_model(spark, sf001, model):
    _, spent, _ = model.settle()
    got = {r.user_id: r for r in jobs.request_spend_update(spark, sf001).collect()}
    for u, row in model.users.iterrows():
        assert got[u].available_tokens == pytest.approx(row["available_tokens"] - spent.get(u, 0.0), abs=1e-6)


def test_inventory_matches_model(spark, sf001, model):
    _, _, used = model.settle()
    got = {r.product_id: r for r in jobs.request_inventory_update(spark, sf001).collect()}
    for p, row in model.products.iterrows():
        assert got[p].stock == row["stock"] - used.get(p, 0)
        assert got[p].sales_count == row["sales_count"] + used.get(p, 0)


def test_reviews_match_model(spark, sf001, model):
    live, created, deleted = model.reviews()
    got = {r.purchase_item_id: r for r in jobs.request_review_replay(spark, sf001).collect()}
    assert set(got) == set(live)
    for item, rev in live.items():
        g = got[item]
        assert (g.user_id, g.rating, g.comment) == (rev["user_id"], rev["rating"], rev["comment"])
        assert (g.created_ts, g.updated_ts) == (rev["created_ts"].to_pydatetime(), rev["updated_ts"].to_pydatetime())


def test_rating_counts_match_model(spark, sf001, model):
    _, created, deleted = model.reviews()
    delta = {}
    for item in set(created) | set(deleted):
        p = model.item_product.get(item)
        if p is not None:
            delta[p] = delta.get(p, 0) + created.get(item, 0) - deleted.get(item, 0)
    got = {r.product_id: r.rating_count for r in jobs.request_rating_counts(spark, sf001).collect()}
    for p, row in model.products.iterrows():
        assert got[p] == row["rating_count"] + delta.get(p, 0)


def test_addresses_match_model(spark, sf001, model):
    got = {(r.address_id, r.user_id) for r in jobs.request_address_replay(spark, sf001).collect()}
    assert got == model.addresses_after()
    per_user = jobs.request_address_replay(spark, sf001).groupBy("user_id").count()
    started = spark.read.parquet(f"{sf001}/delivery_addresses.parquet").groupBy(F.col("user").alias("user_id")).count()
    # Only users who already held more than three stored addresses may exceed the cap.
    over = per_user.where("count > 3").join(started.where("count > 3"), "user_id", "left_anti")
    assert over.count() == 0
