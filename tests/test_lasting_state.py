"""What storing jobs keep from one run to the next. All rows added here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.requests import replay_addresses
from shoplake.plans import jobs
from shoplake.session import home_dir
from shoplake.sources.extract import read_watermark
from shoplake.sources.store import TableStore


@pytest.fixture
def home(spark, tmp_path):
    spark.conf.set("spark.shoplake.home", str(tmp_path))
    yield tmp_path
    spark.conf.unset("spark.shoplake.home")


def batches(spark, root, job, entity):
    from pathlib import Path

    return sorted(p.name for p in Path(home_dir(spark, root, job), "lake", entity).glob("batch=*"))


def test_extract_goes_on_from_the_stored_watermark(spark, sf0001, home):
    first, second = dt.datetime(2090, 1, 1), dt.datetime(2090, 1, 2)
    every = jobs.extract_changed_purchases(spark, sf0001, run_start=first).count()
    # A retry replaces its own batch and returns the same rows.
    assert jobs.extract_changed_purchases(spark, sf0001, run_start=first).count() == every > 0
    assert batches(spark, sf0001, "extract", "purchases") == ["batch=20900101000000"]
    assert jobs.extract_changed_purchases(spark, sf0001, run_start=second, resume=True).count() == 0
    assert batches(spark, sf0001, "extract", "purchases") == ["batch=20900101000000"]
    state = home_dir(spark, sf0001, "extract") + "/_watermarks"
    assert read_watermark(spark, state, "purchases") == "2090-01-02T00:00:00Z"


def test_refresh_lands_only_changes_and_replaces_tables(spark, sf0001, home):
    counts = [{r.table_name: r.row_count for r in jobs.refresh_daily(spark, sf0001, dt.datetime(2090, 1, 1)).collect()}]
    # The shop changes one product between the runs.
    shop = jobs.shop_stand_in(spark, sf0001, "products")
    changed = shop.orderBy("id").limit(1).withColumn("updated_date", F.lit("2090-01-01T12:00:00Z")).withColumn("stock", F.lit(7))
    TableStore(spark, home_dir(spark, sf0001, "shop")).write("products", changed)
    counts.append({r.table_name: r.row_count for r in jobs.refresh_daily(spark, sf0001, dt.datetime(2090, 1, 2)).collect()})
    assert batches(spark, sf0001, "refresh", "products") == ["batch=20900101000000", "batch=20900102000000"]
    assert batches(spark, sf0001, "refresh", "users") == ["batch=20900101000000"]
    assert counts[1]["product_history"] == counts[0]["product_history"] + 1
    assert counts[1]["purchase_history"] == counts[0]["purchase_history"]
    stored = TableStore(spark, home_dir(spark, sf0001, "refresh") + "/tables")
    assert stored.versions("product_history") == [1, 2]
    assert stored.read("product_history").count() == counts[1]["product_history"]


def test_address_ids_stay_exact(spark):
    big = 2**53 + 1
    requests = spark.createDataFrame(
        [(big + 2, 1, "address_add", dt.datetime(2024, 1, 1), None, "Graz", "Ring", 5, "1"),
         (big + 4, 1, "address_remove", dt.datetime(2024, 1, 2), big, None, None, None, None),
         (big + 6, 2, "address_add", dt.datetime(2024, 1, 2), None, "Linz", "", 5, "1")],
        "request_id long, user_id long, action string, ts timestamp_ntz, address_id long, city string, street string, "
        "street_number int, phone_number string")
    stored = spark.createDataFrame([(big, 1, "Wien", "Gasse", None, "2"), (big + 8, 3, "Bern", "Weg", None, "3")],
                                   "id long, user long, city string, street string, street_number int, phone_number string")
    got = {(r.address_id, r.user_id, r.street_number) for r in replay_addresses(requests, stored).collect()}
    assert got == {(big + 2, 1, 5), (big + 8, 3, None)}
