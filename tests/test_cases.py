"""Small hand-worked cases: boundaries, ties, NULLs, late batches and the shop rules.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.conform import conform_products, conform_purchases
from shoplake.operators.history import after_high_water, historize, scd2
from shoplake.operators.incremental import historize_incremental, scd2_incremental
from shoplake.operators.integrate import integrate_history
from shoplake.operators.joins import point_in_time_join
from shoplake.operators.sales import daily_sales, monthly_sales
from shoplake.sources.lake import read_lake_batches

T1, T2, T3, T4 = "20240101060000", "20240201060000", "20240301060000", "20240401060000"


def ts(stamp):
    return dt.datetime.strptime(stamp, "%Y%m%d%H%M%S")


def purchase_lake(spark, rows):
    schema = "id long, user long, total_price double, is_invalid boolean, created_date string, " \
             "updated_date string, is_auto_generated boolean, generated_date string, source_file string"
    return spark.createDataFrame(rows, schema)


def purchase(pid, stamp, total=10.0, gen="2024-01-01T10:00:00Z", upd=None, layout="old"):
    path = (f"lake/shop/PURCHASES/PURCHASES_{stamp}.parquet" if layout == "old"
            else f"lake/shop/purchases/batch={stamp}/part-00000.parquet")
    return (pid, 1, total, False, "2024-01-01T00:00:00Z", upd or f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T05:00:00Z",
            True, gen, path)


def typed_purchases(spark, rows):
    return conform_purchases(read_lake_batches(purchase_lake(spark, rows)))


def test_totals_round_half_to_even(spark):
    rows = [purchase(i, T1, t) for i, t in enumerate([2.5, 3.5, 2.7, -0.5])]
    got = {r.id: r.total_price for r in typed_purchases(spark, rows).collect()}
    assert got == {"0": 2, "1": 4, "2": 3, "3": 0}


def test_both_path_layouts_and_offsets(spark):
    rows = [purchase(1, T1, layout="new", gen="2024-05-05T12:00:00+02:00"), purchase(2, T2, gen=None)]
    got = {r.id: r for r in typed_purchases(spark, rows).collect()}
    assert got["1"].dwh_batch_datetime == ts(T1)
    assert got["1"].generated_datetime == dt.datetime(2024, 5, 5, 10, 0, 0)
    assert got["2"].generated_datetime == dt.datetime(2025, 1, 1, 10, 10, 10)
    assert got["2"].generated_date == dt.date(2025, 1, 1)


def test_path_without_stamp_fails(spark):
    bad = purchase_lake(spark, [(1, 1, 1.0, False, None, None, True, None, "lake/shop/purchases/x.parquet")])
    with pytest.raises(Exception):
        read_lake_batches(bad).collect()


def test_history_and_scd2_intervals(spark):
    h = historize(typed_purchases(spark, [purchase(1, T1), purchase(1, T3), purchase(1, T3)]))
    d = {r.dwh_delta_date: r for r in scd2(h).collect()}
    assert len(d) == 2
    first, last = d[ts(T1)], d[ts(T3)]
    assert (first.dwh_effective_from, first.dwh_effective_to, first.dwh_is_latest) == (dt.datetime(1, 1, 1), ts(T3), 0)
    assert (last.dwh_effective_from, last.dwh_effective_to, last.dwh_is_latest) == (ts(T3), dt.datetime(3000, 1, 1), 1)


def test_same_batch_keeps_newest_update(spark):
    rows = [purchase(1, T1, 10.0, upd="2024-01-01T01:00:00Z"), purchase(1, T1, 20.0, upd="2024-01-01T02:00:00Z")]
    (r,) = historize(typed_purchases(spark, rows)).collect()
    assert r.total_price == 20


def test_late_and_repeated_batches_equal_rebuild(spark):
    rows = {s: purchase(1, s, float(i)) for i, s in enumerate([T1, T2, T3])}
    rebuild = historize(typed_purchases(spark, list(rows.values())))
    h = None
    for s in [T1, T3, T2, T3]:
        h = historize_incremental(h, typed_purchases(spark, [rows[s]])).checkpoint()
    cols = sorted(rebuild.columns)
    assert sorted(h.select(cols).collect()) == sorted(rebuild.select(cols).collect())
    d = None
    for s in [T1, T3, T2, T3]:
        d = scd2_incremental(d, typed_purchases(spark, [rows[s]])).checkpoint()
    full = scd2(rebuild)
    cols = sorted(full.columns)
    assert sorted(d.select(cols).collect()) == sorted(full.select(cols).collect())


def test_high_water_is_strict(spark):
    typed = typed_purchases(spark, [purchase(1, T1), purchase(2, T2), purchase(3, T3)])
    target = historize(typed.where(F.col("dwh_batch_datetime") <= ts(T2)))
    assert {r.id for r in after_high_water(typed, target).collect()} == {"3"}
    empty = target.limit(0)
    assert after_high_water(typed, empty).count() == 3


def test_daily_row_frames_and_weekdays(spark):
    rows = [purchase(1, T1, 10.0, gen="2024-01-01T08:00:00Z"), purchase(2, T1, 20.0, gen="2024-01-02T08:00:00Z"),
            purchase(3, T1, 40.0, gen="2024-01-20T08:00:00Z")]
    got = daily_sales(historize(typed_purchases(spark, rows))).orderBy("generated_day").collect()
    assert [r.last_day_sales for r in got] == [None, 10, 20]
    assert [r.last_7_days_sales for r in got] == [None, 10, 30]
    assert [r.day_of_the_week for r in got] == [1, 2, 6]
    assert [r.is_weekend for r in got] == [0, 0, 1]


def test_monthly_percent_change(spark):
    months = ["2024-01-05", "2024-02-05", "2024-03-05", "2024-04-05"]
    totals = [100.0, 150.0, 0.0, 30.0]
    rows = [purchase(i, T1, t, gen=f"{m}T08:00:00Z") for i, (m, t) in enumerate(zip(months, totals))]
    got = monthly_sales(historize(typed_purchases(spark, rows))).orderBy("generated_month").collect()
    assert [r.tokens_spent_percentage_change for r in got] == [None, 50.0, -100.0, None]


def _dim(spark, rows):
    schema = "id string, dwh_sk string, dwh_delta_date timestamp_ntz, dwh_effective_from timestamp_ntz, " \
             "dwh_effective_to timestamp_ntz, title string"
    return spark.createDataFrame(rows, schema)


def test_point_in_time_boundaries(spark):
    start, end = dt.datetime(1, 1, 1), dt.datetime(3000, 1, 1)
    dim = _dim(spark, [("7", "a", ts(T1), start, ts(T3), "old"), ("7", "b", ts(T3), ts(T3), end, "new")])
    facts = spark.createDataFrame(
        [(1, "7", dt.datetime(2023, 6, 1)), (2, "7", ts(T3)), (3, None, ts(T3)), (4, "7", None)],
        "fid int, key string, at timestamp_ntz")
    got = {r.fid: r.title for r in point_in_time_join(facts, dim, "key", "at", {"title": "title"}).collect()}
    assert got == {1: "old", 2: "new", 3: None, 4: None}


def test_point_in_time_plan_has_no_nested_loop(spark):
    dim = _dim(spark, [("7", "a", ts(T1), dt.datetime(1, 1, 1), dt.datetime(3000, 1, 1), "x")])
    facts = spark.createDataFrame([(1, "7", ts(T2))], "fid int, key string, at timestamp_ntz")
    plan = point_in_time_join(facts, dim, "key", "at", {"title": "title"})._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def _product_hist(spark, rows):
    schema = "id string, category_id string, title string, dwh_sk string, dwh_delta_date timestamp_ntz, " \
             "dwh_batch_datetime timestamp_ntz, dwh_is_latest int"
    return spark.createDataFrame(rows, schema)


def test_category_changes_version_products(spark):
    products = _product_hist(spark, [("1", "9", "p", "p1", ts(T1), ts(T1), 0), ("1", "9", "p", "p3", ts(T3), ts(T3), 1)])
    cats = spark.createDataFrame([("9", f"c{i}", ts(s)) for i, s in enumerate([T1, T2, T3, T4])],
                                 "id string, dwh_sk string, dwh_delta_date timestamp_ntz")
    got = sorted((r.dwh_delta_date, r.change_source, r.dwh_is_latest, r.dwh_batch_datetime)
                 for r in integrate_history(products, cats).collect())
    assert got == [(ts(T1), "product", 0, ts(T1)), (ts(T2), "category", 0, ts(T1)),
                   (ts(T3), "product", 0, ts(T3)), (ts(T4), "category", 1, ts(T3))]


def test_measures_and_float_ids(spark):
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("id", T.LongType()), ("title", T.StringType()), ("description", T.StringType()), ("price", T.DoubleType()),
        ("rating", T.DoubleType()), ("stock", T.IntegerType()), ("rating_count", T.IntegerType()),
        ("sales_count", T.IntegerType()), ("warranty", T.IntegerType()), ("brand", T.LongType()),
        ("category", T.DoubleType()), ("product_weight", T.StringType()), ("is_active", T.BooleanType()),
        ("created_date", T.StringType()), ("updated_date", T.StringType()), ("is_auto_generated", T.BooleanType()),
        ("source_file", T.StringType())]])
    raw = spark.createDataFrame([
        (1, "a", "d", 9.99, 4.5, 1, 0, 0, None, 3, 12.0, "\t31.5 \n", True, None, "2024-01-01T00:00:00Z", True,
         f"lake/shop/PRODUCTS/PRODUCTS_{T1}.parquet"),
        (2, "b", "d", 1.0, 4.5, 1, 0, 0, None, 3, None, "3 kg", True, None, "2024-01-01T00:00:00Z", True,
         f"lake/shop/PRODUCTS/PRODUCTS_{T1}.parquet"),
        (3, "c", "d", 1.0, 4.5, 1, 0, 0, None, 3, None, "1,5", True, None, "2024-01-01T00:00:00Z", True,
         f"lake/shop/PRODUCTS/PRODUCTS_{T1}.parquet")], schema)
    got = {r.id: r for r in conform_products(read_lake_batches(raw)).collect()}
    assert got["1"].category_id == "12" and float(got["1"].product_weight) == 31.5
    assert got["2"].product_weight is None and got["3"].product_weight is None
    assert got["1"].generated_datetime == dt.datetime(2025, 1, 1, 10, 10, 10)
    assert got["1"].package_length is None


REQ = ("request_id long, ts timestamp_ntz, user_id long, action string, product_id long, quantity int, "
       "purchase_item_id long, rating int, comment string, address_id long, city string, street string, "
       "street_number int, phone_number string")


def req(spark, rows):
    full = [(i, dt.datetime(2024, 1, 1, 0, 0, i), *r) for i, r in enumerate(rows, start=1)]
    return spark.createDataFrame(
        [r[:4] + tuple(r[4:]) + (None,) * (14 - len(r)) for r in full], REQ)


def test_cart_replay(spark):
    from shoplake.operators.requests import replay_carts

    r = req(spark, [(5, "cart_add", 7, 2), (5, "cart_add", 7, 3), (5, "cart_remove", 7), (5, "cart_add", 7, 1)])
    assert [(x.product_id, x.quantity) for x in replay_carts(r).collect()] == [(7, 1)]


def test_settlement_is_serial(spark):
    from shoplake.operators.checkout import settle_checkouts

    r = req(spark, [(1, "cart_add", 7, 3), (2, "cart_add", 7, 3), (3, "cart_add", 7, 2),
                    (1, "checkout", None, None, None, None, None, 101), (2, "checkout", None, None, None, None, None, 102),
                    (3, "checkout", None, None, None, None, None, 103)])
    users = spark.createDataFrame([(u, 1000.0) for u in (1, 2, 3)], "id long, available_tokens double")
    products = spark.createDataFrame([(7, "gift card", 10.0, 5)], "id long, title string, price double, stock int")
    addresses = spark.createDataFrame([(100 + u, u, "c", "s", 1, "p") for u in (1, 2, 3)],
                                      "id long, user long, city string, street string, street_number int, "
                                      "phone_number string")
    s = settle_checkouts(r, users, products, addresses)
    got = {x.user_id: x.outcome for x in s.outcomes.collect()}
    assert got == {1: "accepted", 2: "no_stock", 3: "accepted"}
    assert s.items.agg(F.sum("quantity")).first()[0] == 5


def test_review_replay_keeps_comment(spark):
    from shoplake.operators.requests import replay_reviews

    owners = spark.createDataFrame([(50, 5)], "item_id long, owner long")
    r = req(spark, [(5, "review_put", None, None, 50, 4, "ok"), (5, "review_put", None, None, 50, 2, None),
                    (5, "review_put", None, None, 50, 9, "bad")])
    (got,) = replay_reviews(r, owners).collect()
    assert (got.rating, got.comment) == (2, "ok")


def test_address_cap(spark):
    from shoplake.operators.requests import replay_addresses

    addresses = spark.createDataFrame([], "id long, user long, city string, street string, street_number int, "
                                          "phone_number string")
    add = lambda c: (5, "address_add", None, None, None, None, None, None, c, "s", 1, "p")
    r = req(spark, [add("a"), add("b"), add("c"), add("d"), (5, "address_remove", None, None, None, None, None, 2),
                    add("e")])
    assert sorted(x.city for x in replay_addresses(r, addresses).collect()) == ["a", "c", "e"]


def test_seasonal_shares(spark):
    from shoplake.operators.generate import MONTH_WEIGHTS, WEEKDAY_WEIGHTS, YEAR_WEIGHTS, assign_seasonal_dates

    d = assign_seasonal_dates(spark.range(100_000), "id", 7).cache()
    n = 100_000
    for part, weights in ((F.year, list(YEAR_WEIGHTS.values())), (F.month, MONTH_WEIGHTS)):
        shares = {r[0]: r[1] / n for r in d.groupBy(part("generated_date")).count().collect()}
        for i, w in enumerate(weights):
            key = list(YEAR_WEIGHTS)[i] if part is F.year else i + 1
            assert abs(shares[key] - w / sum(weights)) < 0.01
    wd = {r[0]: r[1] / n for r in d.groupBy(F.weekday("generated_date")).count().collect()}
    for i, w in enumerate(WEEKDAY_WEIGHTS):
        assert abs(wd[i] - w / sum(WEEKDAY_WEIGHTS)) < 0.01
    again = assign_seasonal_dates(spark.range(100_000).repartition(13), "id", 7)
    assert d.exceptAll(again).count() == 0


def test_round_robin(spark):
    from shoplake.operators.generate import assign_round_robin

    kids = spark.range(10, 17)
    parents = spark.createDataFrame([(3,), (1,), (2,)], "id long")
    got = sorted((r.id, r.parent_id) for r in assign_round_robin(kids, parents).collect())
    assert got == [(10, 1), (11, 2), (12, 3), (13, 1), (14, 2), (15, 3), (16, 1)]
    assert assign_round_robin(kids, parents.limit(0)).count() == 0


def test_category_tree_cycle(spark):
    from shoplake.operators.tree import descendants

    edges = spark.createDataFrame([("1", "2"), ("2", "3"), ("3", "1"), ("1", "4")], "parent string, child string")
    got = {(r.category_id, r.descendant_id): r.depth for r in descendants(edges).collect()}
    assert got[("1", "3")] == 2 and got[("1", "4")] == 1 and got[("2", "4")] == 3
    assert all(a != b for a, b in got)


def test_no_python_udf_in_warehouse_plans(spark, sf001):
    from shoplake.plans.warehouse import Warehouse

    wh = Warehouse(spark, sf001)
    for df in (wh.purchase_data, wh.daily_sales, wh.scd2_products):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quality_verdict(spark):
    from shoplake.operators.quality import load_may_continue

    ok = spark.createDataFrame([("t", "c", "not_null", "warn", 3), ("t", "id", "not_null", "error", 0)],
                               "table_name string, column_name string, check string, severity string, failures long")
    bad = ok.unionByName(spark.createDataFrame([("h", "dwh_sk", "unique", "error", 1)], ok.schema))
    assert load_may_continue(ok) and not load_may_continue(bad)


def test_times_do_not_depend_on_the_session_zone(spark):
    from shoplake.functions.columns import iso_utc_text, stamp_text, utc_time

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09T02:00:00Z",), ("2025-03-09T04:30:00.25+02:00",)], "s string")
        got = df.select(iso_utc_text(utc_time("s")).alias("t"), stamp_text(utc_time("s")).alias("k")).collect()
        assert [(r.t, r.k) for r in got] == [("2025-03-09T02:00:00Z", "20250309020000"),
                                             ("2025-03-09T02:30:00.250000Z", "20250309023000")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_outlying_times_add_no_months_between(spark):
    """Made-up facts in years 1 and 2999 find their versions without copies into the months between."""
    dim = spark.range(1000).selectExpr(
        "id", "concat('t', id) as title", "timestamp_ntz'0001-01-01 00:00:00' as dwh_effective_from",
        "timestamp_ntz'3000-01-01 00:00:00' as dwh_effective_to")
    facts = spark.sql("select * from values (1L, timestamp_ntz'0001-01-01 00:00:00'), (2L, timestamp_ntz'2999-12-31 23:59:59'),"
                      " (3L, timestamp_ntz'3000-01-01 00:00:00'), (4L, null) as t(key, at)")
    got = {r.key: r.title for r in point_in_time_join(facts, dim, "key", "at", {"title": "title"}).collect()}
    assert got == {1: "t1", 2: "t2", 3: None, 4: None}
