"""Catching up on extracts, erasing personal data and changed stock that reaches the warehouse. Added rows are made up for the tests."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.operators.tree import top_categories
from shoplake.plans import jobs, upkeep
from shoplake.session import home_dir
from shoplake.sources.backfill import land_missed_runs, placed_on_runs, run_log
from shoplake.sources.erase import erase_batches
from shoplake.sources.lake import read_lake
from shoplake.sources.store import TableStore

FIRST = dt.datetime(2024, 1, 1, 6)
DAY = dt.timedelta(days=1)


@pytest.fixture
def home(spark, tmp_path):
    spark.conf.set("spark.shoplake.home", str(tmp_path / "home of jobs"))
    yield tmp_path
    spark.conf.unset("spark.shoplake.home")


def played(images, runs):
    """(run, id, value) of every landing, one run after another."""
    out, watermark = set(), None
    for run in range(runs):
        start = FIRST + run * DAY
        seen = {}
        for i, at, value in sorted(images):
            if at <= start:
                seen[i] = (at, value)
        out |= {(run, i, value) for i, (at, value) in seen.items() if watermark is None or at >= watermark}
        watermark = start
    return out


def test_images_land_as_if_each_run_had_taken_place(spark, tmp_path):
    rng = random.Random(5)
    times = [FIRST + rng.randint(-4, 30) * DAY / 3 + rng.choice([0, 0, 1, -1]) * dt.timedelta(microseconds=1) for _ in range(120)]
    images = list({(i % 25, at): (i % 25, at, i) for i, at in enumerate(times)}.values())
    frame = spark.createDataFrame([(i, at.isoformat() + "Z", v, "x") for i, at, v in images], "id long, updated_date string, value long, source_file string")
    found = placed_on_runs(frame, FIRST, 9)
    assert {(r.run, r.id, r.value) for r in found.collect()} == played(images, 9)
    assert found.count() == len(played(images, 9))
    # Two calls land and log the same as one, and a further call adds nothing.
    store, lake = TableStore(spark, f"{tmp_path}/state"), f"{tmp_path}/lake"
    for last in (3, 8, 8):
        land_missed_runs(store, {"things": frame}, lake, FIRST, FIRST + last * DAY)
    landed = read_lake(spark, f"{lake}/things").withColumn("batch", F.regexp_extract("source_file", "batch=([0-9]+)", 1))
    stamps = {(FIRST + run * DAY).strftime("%Y%m%d%H%M%S"): run for run in range(9)}
    assert sorted((stamps[r.batch], r.id, r.value) for r in landed.collect()) == sorted(played(images, 9))
    log = run_log(store).orderBy("run_start").collect()
    assert [r.rows_landed for r in log] == [sum(run == n for run, *_ in played(images, 9)) for n in range(9)]
    assert [r.watermark for r in log] == [None, *(r.run_start for r in log[:-1])]


def test_erasing_batches_in_place_can_be_repeated(spark, tmp_path):
    lake, store = f"{tmp_path}/users", TableStore(spark, f"{tmp_path}/state")
    rows = [(1, "ann", 5, 1), (2, "bob", 6, 1), (1, "anna", 7, 2), (2, "bo", 8, 3)]
    spark.createDataFrame(rows, "id long, username string, spent int, batch long").write.partitionBy("batch").parquet(lake)
    untouched = next(Path(lake, "batch=3").glob("*.parquet"))
    deleted = spark.createDataFrame([(1,)], "erased_user long")
    right = {(1, None, 5, 1), (2, "bob", 6, 1), (1, None, 7, 2), (2, "bo", 8, 3)}
    for _ in range(2):
        erase_batches(store, lake, deleted, ("username", "email"))
        assert {tuple(r) for r in spark.read.parquet(lake).collect()} == right
    assert untouched.exists()
    # A run that ended while it replaced batches left their new rows in the store.
    pending = spark.createDataFrame([(4, None, 1, 4)], "id long, username string, spent int, batch long")
    store.write("pending", pending)
    erase_batches(store, lake, deleted, ("username",))
    assert {tuple(r) for r in spark.read.parquet(lake).collect()} == right | {(4, None, 1, 4)}


def test_no_personal_data_of_deleted_users_is_left(spark, sf0001, home):
    jobs.refresh_daily(spark, sf0001, dt.datetime(2090, 1, 1))
    before = spark.read.parquet(f"{sf0001}/lake_users.parquet")
    found = upkeep.erase_deleted_users(spark, sf0001)
    gone = {r.erased_user for r in TableStore(spark, home_dir(spark, sf0001, "erasure")).read("deleted_users").collect()}
    assert gone and found.columns == before.columns and found.count() == before.count()
    assert found.where(~F.col("id").isin(gone)).exceptAll(before).isEmpty()
    assert found.where(F.col("id").isin(gone) & F.coalesce("username", "email", "last_login").isNotNull()).isEmpty()
    landed = read_lake(spark, home_dir(spark, sf0001, "refresh") + "/lake/users")
    assert landed.where(F.col("id").isin(gone)).count() and landed.where(F.col("id").isin(gone) & F.col("email").isNotNull()).isEmpty()


def test_stock_sold_before_the_last_extract_still_reaches_the_warehouse(spark, sf0001, home, monkeypatch):
    jobs.refresh_daily(spark, sf0001, dt.datetime(2090, 1, 1))
    monkeypatch.setattr(jobs, "_requests", lambda spark, root: spark.read.parquet(f"{root}/sale_requests.parquet"))
    monkeypatch.setattr(jobs, "_now", lambda: dt.datetime(2090, 1, 1, 20))
    before = jobs.product_summary(spark, sf0001)
    stock = {str(r.product_id): r.stock for r in jobs.request_inventory_update(spark, sf0001).collect()}
    jobs.refresh_daily(spark, sf0001, dt.datetime(2090, 1, 2))
    summary = TableStore(spark, home_dir(spark, sf0001, "refresh") + "/tables").read("products_summary")
    assert {r.id: r.available_stock for r in summary.collect()} == stock != {r.id: r.available_stock for r in before.collect()}


def test_the_way_up_follows_each_time_and_may_be_a_circle(spark):
    t = [dt.datetime(2024, m, 1) for m in range(1, 6)]
    rows = [("a", True, "b", t[0], t[4]), ("b", False, "a", t[0], t[2]), ("b", False, "c", t[2], t[4]), ("c", False, "b", t[0], t[3]),
            ("c", False, None, t[3], t[4]), ("d", None, "gone", t[0], t[4]), ("e", False, "e", t[0], t[4])]
    versions = spark.createDataFrame(rows, "id string, is_main_category boolean, parent_category string, dwh_effective_from timestamp_ntz, dwh_effective_to timestamp_ntz")
    found = {(r.id, r.valid_from, r.valid_to): r.top_id for r in top_categories(versions).collect()}
    assert found == {("a", t[0], t[4]): "a", ("b", t[0], t[2]): "a", ("b", t[2], t[3]): None, ("b", t[3], t[4]): "c", ("c", t[0], t[2]): "a",
                     ("c", t[2], t[3]): None, ("c", t[3], t[4]): "c", ("d", t[0], t[4]): "d", ("e", t[0], t[4]): None}
