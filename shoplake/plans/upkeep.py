"""Jobs that keep the shop and its lake in order: purging test rows and cancelled orders, catching up on missed extracts, erasing personal data.

Like all jobs, each takes a session and the folder of stored tables, and keeps what it writes in that folder's home.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.jobs import LINK_COLUMNS
from shoplake.plans.warehouse import HISTORY_TABLES, Warehouse
from shoplake.session import home_dir
from shoplake.sources.backfill import land_missed_runs, run_log
from shoplake.sources.erase import PERSONAL_COLUMNS, blank, erase_batches
from shoplake.sources.lake import latest_images
from shoplake.sources.store import TableStore, stored
from shoplake.sources.tables import LAKE_ENTITIES, read_table

SHOP_TABLES = ("delivery_addresses", "deliveries", "carts", "cart_entries")


def purge_generated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delete all auto-generated rows that no real row still needs, with what depends on them; list the affected rows.

    The rows that remain in each affected table are stored as the shop would have them afterwards.
    """
    from shoplake.operators.purge import largest_deletion, remaining

    wh = Warehouse(spark, root)
    shop = {t: read_table(spark, root, t) for t in SHOP_TABLES}
    # Read both for the links and for the wanted rows, so they are looked up in the lake once.
    links = shop | {f"lake_{e}": stored(latest_images(wh.lake(e), columns=[*LINK_COLUMNS[e], "is_auto_generated"])) for e in LAKE_ENTITIES}
    wanted = reduce(DataFrame.unionByName, [links[f"lake_{e}"].where("is_auto_generated").select(F.lit(f"lake_{e}").alias("table_name"), "id")
                                            for e in LAKE_ENTITIES])
    store = TableStore(spark, home_dir(spark, root, "purge"))
    affected = store.write("affected_rows", largest_deletion(links, wanted))
    changed = {r["table_name"] for r in affected.where("action <> 'blocked'").select("table_name").distinct().collect()}
    left = remaining(shop | {f"lake_{e}": latest_images(wh.lake(e)) for e in LAKE_ENTITIES}, affected)
    for name in sorted(changed):
        store.write(name, left[name], sort_key="id")
    return affected.select("table_name", F.col("id").cast("string").alias("row_id"), "action")


def backfill_extract_runs(spark: SparkSession, root: str, first: dt.datetime = dt.datetime(2023, 1, 1, 6),
                          last: dt.datetime = dt.datetime(2025, 12, 31, 6)) -> DataFrame:
    """Make up for all daily runs from ``first`` to ``last`` that did not take place; list every run with its watermark.

    The lake's row images serve as the shop's log of changes. A later call goes on after the last run that is listed.
    """
    wh, home = Warehouse(spark, root), home_dir(spark, root, "backfill")
    store = TableStore(spark, home)
    land_missed_runs(store, {e: wh.lake(e) for e in LAKE_ENTITIES}, f"{home}/lake", first, last)
    return run_log(store)


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Remove personal data of deleted users from every landed batch of users; return all user rows as they are then.

    Addresses of deleted users go, and their deliveries and reviews lose what names or quotes them; these tables are
    stored beside the batches. Users count as deleted by their latest image. Batches that other jobs landed for this shop
    are erased in place, too.
    """
    users = read_table(spark, root, "lake_users")
    deleted = latest_images(users, columns=["is_deleted"]).where("is_deleted").select(F.col("id").alias("erased_user"))
    store = TableStore(spark, home_dir(spark, root, "erasure"))
    deleted = store.write("deleted_users", deleted, sort_key="erased_user")
    addresses, deliveries, reviews = (read_table(spark, root, t) for t in ("delivery_addresses", "deliveries", "lake_reviews"))
    store.write("delivery_addresses", addresses.join(deleted, F.col("user") == F.col("erased_user"), "left_anti"))
    store.write("deliveries", blank(deliveries, deleted, "user", ("city", "street", "street_number", "phone_number", "delivery_destination")))
    store.write("lake_reviews", blank(reviews, deleted, "user", ("comment",)))
    for job in ("refresh", "extract", "backfill", "sale_day"):
        home = home_dir(spark, root, job)
        erase_batches(TableStore(spark, f"{home}/erasure"), f"{home}/lake/users", deleted, PERSONAL_COLUMNS)
    return store.write("lake_users", blank(users, deleted, "id", PERSONAL_COLUMNS))


def remove_cancelled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delete cancelled orders with their deliveries, items and reviews; list every deleted row with its order.

    The remaining rows of all four tables are stored. In the stored histories deleted rows keep their versions, but none is
    current, and the daily and monthly sales stored beside them leave deleted purchases out.
    """
    from shoplake.operators.orders import cancelled_orders, without_current

    wh, deliveries = Warehouse(spark, root), read_table(spark, root, "deliveries")
    store = TableStore(spark, home_dir(spark, root, "cancelled_orders"))
    links = {"purchases": [], "purchase_items": ["purchase"], "reviews": ["purchase_item"]}
    deleted = store.write("deleted_rows", cancelled_orders(deliveries, *(latest_images(wh.lake(e), columns=c) for e, c in links.items())))
    for name, rows in {"deliveries": deliveries, **{f"lake_{e}": wh.lake(e) for e in links}}.items():
        store.write(name, rows.join(deleted.where(F.col("table_name") == name).select("id"), "id", "left_anti"))
    for entity in links:
        history = without_current(wh.history(entity), deleted.where(F.col("table_name") == f"lake_{entity}"))
        wh.use("history", store.write(HISTORY_TABLES[entity], history, sort_key="id"), entity)
    store.write("daily_sales", wh.daily_sales, sort_key="generated_day")
    store.write("monthly_sales", wh.monthly_sales, sort_key="generated_month")
    return deleted.select("table_name", F.col("id").cast("string").alias("row_id"), F.col("purchase").cast("string").alias("purchase_id"))
