"""Bulk delete propagation on small made-up shop tables."""

from shoplake.operators.deletes import apply_deletes


def tables(spark):
    return {
        "purchases": spark.createDataFrame([(1, 10)], "id long, user long"),
        "deliveries": spark.createDataFrame([(1, 10, 1, 500)], "id long, user long, purchase long, "
                                                               "delivery_destination long"),
        "delivery_addresses": spark.createDataFrame([(500, 11), (501, 11)], "id long, user long"),
        "carts": spark.createDataFrame([(70, 11), (71, 10)], "id long, user_id long"),
        "cart_entries": spark.createDataFrame([(1, 70, 7), (2, 71, 8)], "id long, cart long, product long"),
        "reviews": spark.createDataFrame([(90, 11, 7, 300), (91, 10, 8, 301)],
                                         "id long, user long, product long, purchase_item long"),
        "purchase_items": spark.createDataFrame([(300, 7.0), (301, 8.0)], "id long, product double"),
        "products": spark.createDataFrame([(7, 1, 2.0), (8, 2, None)], "id long, brand long, category double"),
        "categories": spark.createDataFrame([(1, None), (2, 1.0), (3, 2.0)], "id long, parent_category double"),
    }


def actions(df):
    return sorted((r.table_name, r.row_id, r.action) for r in df.collect())


def test_user_with_purchases_is_blocked_and_others_cascade(spark):
    t = tables(spark)
    got = actions(apply_deletes(t, "users", spark.createDataFrame([(10,), (11,)], "id long")))
    assert ("users", 10, "blocked") in got
    assert ("users", 11, "delete") in got
    assert {("delivery_addresses", 500, "delete"), ("delivery_addresses", 501, "delete"), ("carts", 70, "delete"),
            ("cart_entries", 1, "delete"), ("reviews", 90, "delete"), ("deliveries", 1, "set_null")} <= set(got)
    assert not any(row == 71 and table == "carts" for table, row, _ in got)


def test_category_cascades_down_the_tree(spark):
    got = actions(apply_deletes(tables(spark), "categories", spark.createDataFrame([(1,)], "id long")))
    assert got == [("categories", 1, "delete"), ("categories", 2, "delete"), ("categories", 3, "delete"),
                   ("products", 7, "set_null")]


def test_brand_and_product_paths(spark):
    got = actions(apply_deletes(tables(spark), "brands", spark.createDataFrame([(1,)], "id long")))
    assert got == [("brands", 1, "delete"), ("cart_entries", 1, "delete"), ("products", 7, "delete"),
                   ("purchase_items", 300, "set_null"), ("reviews", 90, "delete")]
    got = actions(apply_deletes(tables(spark), "purchase_items", spark.createDataFrame([(301,)], "id long")))
    assert got == [("purchase_items", 301, "delete"), ("reviews", 91, "delete")]


def test_orders_and_rows_that_nothing_depends_on(spark):
    t = tables(spark) | {"purchase_items": spark.createDataFrame([(300, 7.0, 2)], "id long, product double, purchase long")}
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    assert actions(apply_deletes(t, "purchases", ids)) == [("purchases", 1, "blocked"), ("purchases", 2, "blocked"), ("purchases", 3, "delete")]
    got = actions(apply_deletes(t, "delivery_addresses", spark.createDataFrame([(500,)], "id long")))
    assert got == [("deliveries", 1, "set_null"), ("delivery_addresses", 500, "delete")]
    for table in ("reviews", "deliveries", "cart_entries"):
        assert actions(apply_deletes(t, table, ids)) == [(table, i, "delete") for i in (1, 2, 3)]
