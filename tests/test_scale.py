"""Steps that keep each task's share of the work bounded as tables grow."""

from pyspark.sql import functions as F

from shoplake.functions.columns import utc_time
from shoplake.operators.quality import orphans
from shoplake.sources.store import TableStore
from shoplake.streaming.cart_stream import ADD, CHECKOUT, REMOVE, live_events


def test_links_are_checked_in_all_tasks_however_small_the_ids(spark):
    children = spark.createDataFrame([(i, i % 50) for i in range(200)] + [(900, None), (901, 77)], "id long, user long")
    parents = spark.createDataFrame([(i % 50,) for i in range(100)], "id long")
    found = orphans(children, "carts", "user", parents)
    assert [tuple(r) for r in found.collect()] == [("carts", "user", "901", "77")]
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_cart_keeps_only_requests_that_still_count(spark):
    events = spark.createDataFrame(
        [(1, 1, 10, ADD, 7, 2), (1, 2, 20, CHECKOUT, 0, 0), (1, 3, 30, ADD, 7, 1), (1, 3, 30, ADD, 7, 1), (1, 4, 40, REMOVE, 7, 0),
         (1, 5, 50, ADD, 7, 4), (1, 6, 15, REMOVE, 8, 0), (1, 7, 25, ADD, 8, 1), (1, 8, 5, CHECKOUT, 0, 0), (2, 9, 20, ADD, 7, 3)],
        "user_id long, request_id long, at long, kind int, product_id long, quantity long")
    assert sorted(r.request_id for r in live_events(events).collect()) == [2, 4, 5, 7, 9]


def test_hashed_keys_take_half_their_length_on_disk(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("keys", spark.range(50_000).selectExpr("md5(cast(id as string)) as dwh_sk").coalesce(1))
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 50_000 * 24


def test_times_are_read_alike_with_and_without_a_zone(spark):
    texts = ["2024-03-01T10:00:00.5Z", "2024-03-01 10:00:00.5", "2024-03-01T12:00:00.5+02:00", "2024-02-30T10:00:00Z", "soon"]
    times = spark.createDataFrame([(t,) for t in texts], "text string").select(utc_time("text").cast("string"))
    assert [r[0] for r in times.collect()] == ["2024-03-01 10:00:00.5"] * 3 + [None] * 2


def test_histories_are_stored_without_sorting_them_again(spark):
    from shoplake.operators.history import historize
    from shoplake.plans.build import SORT_KEYS

    typed = spark.sql("select '1' as id, timestamp_ntz'2024-01-01 06:00:00' as dwh_batch_datetime, '20240101060000' as dwh_batch_datetime_str, "
                      "timestamp_ntz'2024-01-01 05:00:00' as updated_date, rand() as price")
    plan = historize(typed).sortWithinPartitions(SORT_KEYS["user_history"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_times_are_written_without_parsing_them_again(spark):
    from shoplake.functions.columns import iso_utc_text

    texts = ["2024-03-01T10:00:00.5Z", "2024-03-01 10:00:00", "2024-03-01T12:00:00.123456+02:00", "2024-03-01T10:00:00.000100Z", "soon", None]
    written = spark.createDataFrame([(t,) for t in texts], "text string").select(iso_utc_text(utc_time("text")))
    assert [r[0] for r in written.collect()] == [
        "2024-03-01T10:00:00.500000Z", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00.123456Z", "2024-03-01T10:00:00.000100Z", None, None]
    parsed = spark.createDataFrame([("",)], "text string").select(utc_time("text"))
    plans = [df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") for df in (written, parsed)]
    assert plans[0] == plans[1] > 0


def test_images_are_placed_on_runs_in_one_shuffle(spark):
    import datetime as dt

    from shoplake.sources.backfill import placed_on_runs

    images = spark.createDataFrame([(1, "2023-01-01T05:00:00Z", "a"), (1, "2023-01-02T07:00:00Z", "b")], "id long, updated_date string, title string")
    placed = placed_on_runs(images, dt.datetime(2023, 1, 1, 6), 5)
    assert sorted((r.title, r.run) for r in placed.collect()) == [("a", 0), ("b", 2)]
    plan = placed_on_runs(images, dt.datetime(2023, 1, 1, 6), 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_settled_carts_are_not_looked_up_in_the_log_again(spark):
    from shoplake.operators.checkout import sale_demand, settle_checkouts

    log = spark.createDataFrame(
        [(1, 1, "cart_add", "2024-01-01 10:00:00", 7, 2, None), (1, 1, "cart_add", "2024-01-01 10:00:00", 7, 2, None),
         (2, 1, "checkout", "2024-01-01 11:00:00", None, None, 5), (3, 1, "cart_add", "2024-01-01 12:00:00", 7, 1, None)],
        "request_id long, user_id long, action string, ts string, product_id long, quantity int, address_id long").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    users, products = spark.sql("select 1L as id, 100D as available_tokens"), spark.sql("select 7L as id, 'Mug' as title, 5D as price, 9 as stock")
    addresses = spark.sql("select 5L as id, 1L as user, 'Graz' as city, 'Ring' as street, 1 as street_number, '1' as phone_number")
    settled = settle_checkouts(log, users, products, addresses)
    demand = sale_demand(log, products, settled.outcomes, settled.adds)
    assert [tuple(r) for r in demand.collect()] == [(7, 3, 0, 2, 0, 0, 1)]
    for df in (settled.lines, settled.items, demand):
        assert "LogicalRDD" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_dimensions_and_their_histories_are_stored_as_their_queries_give_them(spark, sf0001, tmp_path):
    from shoplake.plans.build import build_warehouse
    from shoplake.plans.warehouse import Warehouse

    store, wh = TableStore(spark, str(tmp_path)), Warehouse(spark, sf0001)
    right = {"user_history": wh.history("users"), "scd2_users": wh.scd2_users, "category_history": wh.history("categories"),
             "integrated_products": wh.integrated_products, "scd2_products": wh.scd2_products, "purchase_data": wh.purchase_data}
    build_warehouse(spark, Warehouse(spark, sf0001), store, str(tmp_path / "model"), with_forecast=False)
    for name, df in right.items():
        found = store.read(name)
        assert found.dtypes == df.dtypes
        assert found.exceptAll(df).isEmpty() and df.exceptAll(found).isEmpty(), name
    plan = Warehouse(spark, sf0001).purchase_data._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("md5") < plan.index("Join ")  # keys are made after the rows have moved


def test_columns_that_follow_from_others_are_worked_out_alike(spark):
    from shoplake.operators.conform import typed
    from shoplake.operators.history import followed_columns, historize

    lake = spark.sql("select 7L as id, 3L as purchase, 2D as product, 'Mug' as product_name, 5D as price_at_purchase, 1 as quantity, '2024-01-01T05:00:00Z' as created_date, "
                     "'2024-01-01T05:00:00Z' as updated_date, generated_date, 'ITEMS/ITEMS_20240102060001.parquet' as source_file from values (null), ('2023-05-06T07:08:09Z') as t(generated_date)")
    history = historize(typed("purchase_items", lake.withColumn("id", F.monotonically_increasing_id())))
    assert history.count() == 2
    assert history.select(*[F.col(c).eqNullSafe(value).alias(c) for c, value in followed_columns().items()]).distinct().collect() == [(True,) * 4]


def test_short_keys_are_as_different_as_the_texts(spark):
    from shoplake.functions.columns import key_bytes

    md5 = "0123456789abcdef" * 2
    texts = [md5, md5.upper(), md5[:-1], md5 + "\n", " " * 17, "", "abcdefghijklmnop"]
    keys = [bytes(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "text string").select(key_bytes("text")).collect()]
    assert len(set(keys)) == len(texts) and len(keys[0]) == 16
    assert spark.sql("select cast(null as string) as text").select(key_bytes("text")).first()[0] is None
