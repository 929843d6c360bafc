"""Runnable warehouse jobs: each takes a session and the folder of stored tables.

Every job reads the shop's stored tables (``<root>/<table>.parquet``) and
returns a DataFrame. Jobs that store tables keep them in the home folder of
that root (see ``session.home_dir``), so the next run finds and replaces them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import ntz_literal, utc_time
from shoplake.operators.history import after_high_water, newest_image
from shoplake.plans.warehouse import HISTORY_TABLES, Warehouse
from shoplake.session import home_dir, run_dir
from shoplake.sources.store import TableStore

# Default cut between the initially loaded batches and the later ones.
DEFAULT_CUT = dt.datetime(2025, 1, 1)


# Raw and typed layers -------------------------------------------------------

def raw_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every landed purchase row with lineage and batch time."""
    return Warehouse(spark, root).raw("purchases")


def typed_users(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).typed("users")


def typed_categories(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).typed("categories")


def typed_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).typed("products")


def typed_purchases(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).typed("purchases")


def typed_purchase_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).typed("purchase_items")


def typed_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).typed("reviews")


def newest_user_images(spark: SparkSession, root: str) -> DataFrame:
    """One typed image per user id: the newest batch, then the newest update."""
    return newest_image(Warehouse(spark, root).typed("users"))


# History, stored in order of id --------------------------------------------------

def _stored_history(spark: SparkSession, root: str, entity: str) -> DataFrame:
    store = TableStore(spark, home_dir(spark, root, "history"))
    return store.write(HISTORY_TABLES[entity], Warehouse(spark, root).history(entity), sort_key="id")


def user_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored_history(spark, root, "users")


def category_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored_history(spark, root, "categories")


def product_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored_history(spark, root, "products")


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored_history(spark, root, "purchases")


def purchase_item_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored_history(spark, root, "purchase_items")


def review_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored_history(spark, root, "reviews")


# Dimensions and marts -----------------------------------------------------------

def current_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).scd1_reviews


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).scd2_users


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).scd2_categories


def product_versions_with_categories(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).integrated_products


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).scd2_products


def purchase_fact(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).purchase_data


def latest_purchase_fact(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).purchase_data_latest


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).products_summary


def daily_sales_series(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).daily_sales


def monthly_sales_series(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).monthly_sales


def category_sales_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per point-in-time category with trailing sums per category."""
    return Warehouse(spark, root).category_daily_sales


def category_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly tokens per top-level category, with every item in the category its product had when it was bought."""
    from shoplake.operators.sales import category_sales
    from shoplake.operators.tree import top_categories

    wh = Warehouse(spark, root)
    tops = TableStore(spark, home_dir(spark, root, "categories")).write("top_categories", top_categories(wh.scd2_categories), "id")
    return category_sales(wh.purchase_data_latest, tops, wh.scd2_categories)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the five products most often bought in the same purchase."""
    from shoplake.operators.reports import bought_together

    wh, latest, _ = _shop(spark, root)
    return bought_together(latest(wh.lake("purchase_items"), columns=["purchase", "product"]))


def restated_sales(spark: SparkSession, root: str) -> DataFrame:
    """How each month's reported sales changed afterwards, through late purchases and through corrections."""
    from shoplake.operators.reports import sales_restatements

    return sales_restatements(Warehouse(spark, root).history("purchases"))


def cohort_report(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each starting month buy again in later months, and what they spend."""
    from shoplake.operators.customers import customer_cohorts

    return customer_cohorts(Warehouse(spark, root).history("purchases"))


def review_report(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and unusual comments of every product; the reviews with such comments are stored for reading."""
    from shoplake.operators.reviews import comment_outliers, review_quality

    reviews = Warehouse(spark, root).scd1_reviews
    outliers = TableStore(spark, home_dir(spark, root, "reviews")).write("comment_outliers", comment_outliers(reviews), "product_id")
    return review_quality(reviews, outliers)


def spend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored lifetime spend of every user against the user's checkouts and their items."""
    from shoplake.operators.customers import reconcile_spend

    wh, latest, _ = _shop(spark, root)
    return reconcile_spend(latest(wh.lake("users"), columns=["total_purchased_amount"]),
                           latest(wh.lake("purchases"), columns=["user", "total_price", "is_auto_generated"]),
                           latest(wh.lake("purchase_items"), columns=["purchase", "price_at_purchase", "quantity"]))


def purchases_after_high_water(spark: SparkSession, root: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Typed purchases newer than a history built from batches before ``cut``."""
    wh = Warehouse(spark, root)
    typed = wh.typed("purchases")
    target_wh = Warehouse(spark, lakes={"purchases": wh.lake("purchases")})
    target = target_wh.history("purchases").where(F.col("dwh_delta_date") < ntz_literal(cut))
    return after_high_water(typed, target)


# Shop pages over current images --------------------------------------------------

# Columns of current images that the page and rule jobs read.
ITEM_COLUMNS = ["purchase", "product", "product_name", "price_at_purchase", "quantity"]
REVIEW_COLUMNS = ["user", "purchase_item", "product", "rating", "comment", "created_date"]
LINK_COLUMNS = {
    "users": [], "categories": ["parent_category"], "products": ["category"], "purchases": ["user"],
    "purchase_items": ["purchase", "product"], "reviews": ["user", "product", "purchase_item"],
}

def _shop(spark: SparkSession, root: str):
    from shoplake.sources.lake import latest_images
    from shoplake.sources.tables import read_table

    wh = Warehouse(spark, root)
    return wh, latest_images, lambda name: read_table(spark, root, name)


def shop_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import cart_lines

    wh, latest, table = _shop(spark, root)
    return cart_lines(table("carts"), table("cart_entries"), latest(wh.lake("products"), columns=["title", "price"]))


def shop_cart_totals(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import cart_totals

    return cart_totals(_shop(spark, root)[2]("carts"), shop_cart_lines(spark, root))


def shop_checkout_preview(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import checkout_preview

    wh, latest, _ = _shop(spark, root)
    return checkout_preview(latest(wh.lake("users"), columns=["available_tokens"]), shop_cart_totals(spark, root))


def shop_delivery_details(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import delivery_details

    wh, latest, table = _shop(spark, root)
    return delivery_details(table("deliveries"), wh.lake("purchases").select("id"),
                            latest(wh.lake("purchase_items"), columns=ITEM_COLUMNS),
                            latest(wh.lake("reviews"), columns=REVIEW_COLUMNS))


def shop_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import product_ratings

    wh, latest, _ = _shop(spark, root)
    return product_ratings(wh.lake("products").select("id"), latest(wh.lake("purchase_items"), columns=["product"]),
                           latest(wh.lake("reviews"), columns=["purchase_item", "rating"]))


def shop_star_breakdown(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import star_breakdown

    return star_breakdown(shop_product_ratings(spark, root))


def shop_category_bestsellers(spark: SparkSession, root: str, page=None) -> DataFrame:
    from shoplake.operators.shop import category_bestsellers

    wh, latest, _ = _shop(spark, root)
    return category_bestsellers(latest(wh.lake("products"), columns=["is_active", "category", "sales_count"]),
                                wh.lake("categories").select("id"), page)


def shop_latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import latest_reviews

    wh, latest, _ = _shop(spark, root)
    return latest_reviews(latest(wh.lake("reviews"), columns=REVIEW_COLUMNS))


def shop_review_pages(spark: SparkSession, root: str, page=None) -> DataFrame:
    from shoplake.operators.shop import review_pages

    wh, latest, _ = _shop(spark, root)
    return review_pages(latest(wh.lake("reviews"), columns=REVIEW_COLUMNS), latest(wh.lake("users"), columns=["username"]),
                        page)


def shop_order_history(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import order_history

    wh, latest, table = _shop(spark, root)
    return order_history(table("deliveries"), latest(wh.lake("purchases"), columns=["total_price"]))


def shop_active_categories(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.shop import active_categories

    wh, latest, _ = _shop(spark, root)
    return active_categories(latest(wh.lake("categories"), columns=[
        "title", "description", "is_main_category", "is_active", "parent_category"]))


def shop_category_descendants(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.tree import category_edges, descendants

    wh, latest, _ = _shop(spark, root)
    return descendants(category_edges(latest(wh.lake("categories"), columns=["parent_category"])))


# Data quality ---------------------------------------------------------------------

def checked_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Every table the declared checks cover, by report name."""
    from shoplake.operators.quality import HISTORY_NAMES
    from shoplake.sources.tables import LAKE_ENTITIES

    from shoplake.operators.conform import CONFORMERS

    t: dict[str, DataFrame] = {}
    for e in LAKE_ENTITIES:
        # Raw and typed rows are the same rows: one frame carrying the raw
        # lineage column next to the typed ones serves both layers' checks.
        both = CONFORMERS[e](wh.raw(e), keep=("dwh_file_path",))
        t[f"raw_{e}"] = both
        t[f"conform_{e}"] = both
        t[HISTORY_NAMES[e]] = wh.history(e)
    t.update({"scd2_users": wh.scd2_users, "scd2_categories": wh.scd2_categories,
              "scd2_products": wh.scd2_products, "scd1_reviews": wh.scd1_reviews})
    return t


def warehouse_null_checks(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.quality import null_checks

    return null_checks(checked_tables(Warehouse(spark, root)))


def warehouse_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.quality import HISTORY_NAMES, duplicate_key_checks
    from shoplake.sources.tables import LAKE_ENTITIES, read_table

    wh = Warehouse(spark, root)
    t = checked_tables(wh)
    keys = [(HISTORY_NAMES[e], t[HISTORY_NAMES[e]], "dwh_sk") for e in LAKE_ENTITIES]
    keys += [("scd1_reviews", t["scd1_reviews"], "purchase_item_id"),
             ("carts", read_table(spark, root, "carts"), "user_id"),
             ("deliveries", read_table(spark, root, "deliveries"), "purchase")]
    return duplicate_key_checks(keys)


def warehouse_quality_report(spark: SparkSession, root: str, raise_on_error: bool = True) -> DataFrame:
    """Evaluate all checks, store the report, and return it.

    When an error-severity check fails the report is still stored, and the
    caller is told by ``QualityError`` (unless ``raise_on_error`` is off, in
    which case ``quality.load_may_continue(report)`` gives the verdict).
    """
    from shoplake.operators.quality import QualityError, load_may_continue, quality_report

    store = TableStore(spark, home_dir(spark, root, "quality_report"))
    report = store.write("quality_report", quality_report(checked_tables(Warehouse(spark, root))))
    if raise_on_error and not load_may_continue(report):
        raise QualityError("an error-severity quality check failed; see the stored report")
    return report


def shop_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.quality import domain_rule_violations

    wh, latest, table = _shop(spark, root)
    return domain_rule_violations(latest(wh.lake("users"), columns=["available_tokens"]),
                                  latest(wh.lake("categories"), columns=["is_main_category", "parent_category"]),
                                  latest(wh.lake("products"), columns=["price", "stock"]),
                                  latest(wh.lake("reviews"), columns=["rating", "comment"]),
                                  table("delivery_addresses"), table("deliveries"))


def shop_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.quality import SHOP_LINKS, orphan_references

    wh, latest, table = _shop(spark, root)
    children, parents = {}, {}
    for e in ("users", "categories", "products", "purchases", "purchase_items", "reviews"):
        children[f"lake_{e}"] = latest(wh.lake(e), columns=LINK_COLUMNS[e])
        parents[f"lake_{e}"] = wh.lake(e).select("id")
    for t in ("delivery_addresses", "deliveries", "carts", "cart_entries"):
        children[t] = table(t)
        parents[t] = table(t).select("id")
    return orphan_references(children, parents, SHOP_LINKS)


# Shop rules over the request log ---------------------------------------------------

def _requests(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.sources.tables import read_table

    return read_table(spark, root, "shop_requests")


def _owners(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.requests import item_owners

    wh, latest, _ = _shop(spark, root)
    return item_owners(latest(wh.lake("purchase_items"), columns=["purchase"]),
                       latest(wh.lake("purchases"), columns=["user"]))


def request_cart_replay(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.requests import replay_carts

    return replay_carts(_requests(spark, root))


def request_stock_check(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.requests import check_stock

    wh, latest, _ = _shop(spark, root)
    return check_stock(_requests(spark, root), wh.lake("products").select("id"),
                       latest(wh.lake("products"), columns=["stock"]))


def request_ownership(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.requests import owned_requests

    return owned_requests(_requests(spark, root), _owners(spark, root), _shop(spark, root)[2]("delivery_addresses"))


def request_review_replay(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.requests import replay_reviews

    return replay_reviews(_requests(spark, root), _owners(spark, root))


def request_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.requests import apply_rating_counts, rating_count_changes

    wh, latest, _ = _shop(spark, root)
    changes = rating_count_changes(_requests(spark, root), _owners(spark, root))
    return apply_rating_counts(latest(wh.lake("products"), columns=["rating_count"]),
                               latest(wh.lake("purchase_items"), columns=["product"]), changes)


def request_address_replay(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.requests import replay_addresses

    return replay_addresses(_requests(spark, root), _shop(spark, root)[2]("delivery_addresses"))


def _settlement(spark: SparkSession, root: str):
    from shoplake.operators.checkout import settle_checkouts

    wh, latest, table = _shop(spark, root)
    return settle_checkouts(_requests(spark, root), latest(wh.lake("users"), columns=["available_tokens"]),
                            latest(wh.lake("products"), columns=["title", "price", "stock"]),
                            table("delivery_addresses"))


def request_checkout_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Settle checkouts and store the purchases, items and deliveries they create."""
    s = _settlement(spark, root)
    store = TableStore(spark, home_dir(spark, root, "settle_checkouts"))
    store.write("purchases", s.purchases, sort_key="id")
    store.write("purchase_items", s.items, sort_key="purchase")
    store.write("deliveries", s.deliveries, sort_key="id")
    return store.write("checkout_outcomes", s.outcomes, sort_key="request_id")


def request_inventory_update(spark: SparkSession, root: str) -> DataFrame:
    """Products after accepted checkouts; the changed rows are stored in the shop so the next extract sees them."""
    from shoplake.functions.columns import iso_utc_text
    from shoplake.operators.checkout import apply_inventory

    wh, latest, _ = _shop(spark, root)
    s = _settlement(spark, root)
    before = latest(wh.lake("products"))
    updated = apply_inventory(before, s.lines).checkpoint()
    # Only products that sold change; they are written as whole rows, as the shop has them.
    sold = s.lines.select("product_id").distinct()
    new = updated.join(sold, "product_id", "left_semi").select(
        F.col("product_id").alias("id"), "stock", "sales_count", iso_utc_text(F.col("updated_date")).alias("updated_date"))
    rows = before.drop("stock", "sales_count", "updated_date").join(new, "id").select(before.columns)
    keep_changed_rows(spark, root, "products", rows)
    return updated


def request_spend_update(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.checkout import apply_spend

    wh, latest, _ = _shop(spark, root)
    return apply_spend(latest(wh.lake("users"), columns=["total_purchased_amount", "available_tokens"]),
                       _settlement(spark, root).outcomes)


# Forecast ----------------------------------------------------------------------------

def _forecast_rows(spark: SparkSession, root: str):
    from shoplake.operators.forecast import scaling_stats, training_rows

    raw = training_rows(Warehouse(spark, root).daily_sales).checkpoint()
    return raw, scaling_stats(raw).checkpoint()


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.forecast import standard_scale

    raw, stats = _forecast_rows(spark, root)
    return standard_scale(raw, stats)


def forecast_sequences(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.forecast import sequence_input, sequence_windows

    raw, stats = _forecast_rows(spark, root)
    return sequence_windows(sequence_input(raw, stats))


def forecast_naive_metrics(spark: SparkSession, root: str) -> DataFrame:
    from shoplake.operators.forecast import naive_metrics

    raw, _ = _forecast_rows(spark, root)
    return naive_metrics(raw)


def train_tabular_forecast(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit the tabular regressor, save it with its scaling statistics, report test error."""
    from shoplake.operators.forecast import fit_tabular, save_model, standard_scale

    raw, stats = _forecast_rows(spark, root)
    model, metrics = fit_tabular(standard_scale(raw, stats))
    save_model(model, stats, model_dir or run_dir(spark, "tabular_model"))
    return metrics


def train_sequence_forecast(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    from shoplake.operators.forecast import fit_sequence, save_model, sequence_input, sequence_windows

    raw, stats = _forecast_rows(spark, root)
    samples = sequence_windows(sequence_input(raw, stats)).checkpoint()
    model, metrics = fit_sequence(samples)
    save_model(model, stats, model_dir or run_dir(spark, "sequence_model"))
    return metrics


def next_week_forecast(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the tabular model, reload it, forecast seven days, store and publish them."""
    from shoplake.operators.forecast import forecast_next_week, load_model

    path = model_dir or run_dir(spark, "tabular_model")
    train_tabular_forecast(spark, root, path)
    model, stats = load_model(spark, path)
    raw, _ = _forecast_rows(spark, root)
    out = TableStore(spark, home_dir(spark, root, "forecast")).write(
        "next_week_sales", forecast_next_week(raw, model, stats), sort_key="generated_day")
    out.createOrReplaceTempView("next_week_sales")
    return out


def score_with_saved_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Reload the saved tabular model with its statistics and score every feature day."""
    from shoplake.operators.forecast import load_model, score

    path = model_dir or run_dir(spark, "tabular_model")
    train_tabular_forecast(spark, root, path)
    model, stats = load_model(spark, path)
    raw, _ = _forecast_rows(spark, root)
    return score(model, stats, raw)


# Lake extract and API pages --------------------------------------------------------



def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _changed_rows(spark: SparkSession, root: str) -> TableStore:
    """Shop rows that jobs changed since the last batch of the given tables."""
    return TableStore(spark, home_dir(spark, root, "shop"))


def keep_changed_rows(spark: SparkSession, root: str, entity: str, rows: DataFrame) -> None:
    """Store whole rows that a job changed in the shop, with the time of writing, so that the next extract takes them.

    Rows that earlier jobs changed stay, unless they are changed again. A row stored before with the same values keeps its
    time, so a job that is repeated changes nothing.
    """
    from shoplake.sources.extract import WRITTEN

    store, new = _changed_rows(spark, root), rows.drop("source_file").withColumn(WRITTEN, ntz_literal(_now()))
    old = store.read(entity)
    if old is not None:
        same = old.join(new, [old[c].eqNullSafe(new[c]) for c in new.columns if c != WRITTEN], "left_semi")
        new = new.join(same.select("id"), "id", "left_anti")
        new = new.unionByName(old.join(new.select("id"), "id", "left_anti"), allowMissingColumns=True)
    store.write(entity, new, sort_key="id")


def shop_stand_in(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The shop's current rows of an entity: the newest image of each id in the lake, or the row a job changed since."""
    from shoplake.sources.lake import latest_images

    current = latest_images(Warehouse(spark, root).lake(entity))
    changed = _changed_rows(spark, root).read(entity)
    if changed is None:
        return current
    both = current.unionByName(changed, allowMissingColumns=True)
    newest = F.max_by(F.struct(*both.columns), utc_time("updated_date")).alias("row")
    return both.groupBy("id").agg(newest).select("row.*")


def extract_changed_purchases(spark: SparkSession, root: str, watermark: str | None = None,
                              run_start: dt.datetime | None = None, resume: bool = False) -> DataFrame:
    """Land purchases changed since ``watermark`` as a new batch and set the stored watermark to the run's start.

    Without a watermark every shop row is extracted. With ``resume`` the run goes on from the watermark that the last
    one stored. Runs with the same ``run_start`` replace each other's batch.
    """
    from shoplake.sources.extract import ingest_incremental, read_watermark

    base = home_dir(spark, root, "extract")
    state = f"{base}/_watermarks"
    mark = read_watermark(spark, state, "purchases") if resume else watermark
    return ingest_incremental(spark, shop_stand_in(spark, root, "purchases"), f"{base}/lake", state, "purchases",
                              run_start or _now(), mark)


def extract_created_rows(spark: SparkSession, root: str, created_after: str | None = "2025-10-01",
                         updated_after: str | None = None) -> DataFrame:
    """Store the rows of all six entities created since a time, in full, and list them in order.

    For consumers that start without history; rows are as the lake last had them. With ``updated_after`` instead, changed rows are taken.
    """
    from shoplake.sources.extract import extract_created
    from shoplake.sources.tables import LAKE_ENTITIES

    wh, latest, _ = _shop(spark, root)
    store, out = TableStore(spark, home_dir(spark, root, "created_rows")), None
    for e in LAKE_ENTITIES:
        rows = store.write(e, extract_created(latest(wh.lake(e)), e, created_after, updated_after))
        listed = rows.select(F.lit(e).alias("entity"), "id", "position", "created_date", "updated_date")
        out = listed if out is None else out.unionByName(listed)
    return out


def extract_purchase_page(spark: SparkSession, root: str, watermark: str | None = None,
                          page=1, size=50) -> DataFrame:
    """One page of the purchases changed since the watermark, as the extract API serves it."""
    from shoplake.sources.extract import extract_changed, extract_page

    return extract_page(extract_changed(shop_stand_in(spark, root, "purchases"), "purchases", watermark), page, size)


def flatten_purchase_pages(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows of every extract run whose pages all succeeded."""
    from shoplake.sources.api import flatten_pages
    from shoplake.sources.tables import read_table, table_path

    lake = spark.read.parquet(table_path(root, "lake_purchases"))
    row_schema = lake.drop("source_file").schema
    return flatten_pages(read_table(spark, root, "api_responses"), "purchases", row_schema)


# Full build, views, export, refresh ----------------------------------------------------

def build_all(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse from the lake, store every table, check quality, publish views."""
    from shoplake.plans.build import warehouse_build

    return warehouse_build(spark, Warehouse(spark, root), home_dir(spark, root, "warehouse"))


def published_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the eleven published views over a fresh build and report their row counts."""
    from shoplake.plans.build import build_warehouse
    from shoplake.sources.export import publish_views

    out = home_dir(spark, root, "warehouse")
    _, views = build_warehouse(spark, Warehouse(spark, root), TableStore(spark, f"{out}/tables"), f"{out}/model")
    return publish_views(spark, views)


def exported_views(spark: SparkSession, root: str) -> DataFrame:
    """Build, publish and export every view as CSV; report rows written per view."""
    from shoplake.plans.build import build_warehouse
    from shoplake.sources.export import export_csv, publish_views

    out = home_dir(spark, root, "warehouse")
    _, views = build_warehouse(spark, Warehouse(spark, root), TableStore(spark, f"{out}/tables"), f"{out}/model")
    publish_views(spark, views)
    return export_csv(views, f"{out}/export")


def refresh_daily(spark: SparkSession, root: str, run_start: dt.datetime | None = None) -> DataFrame:
    """Extract all six entities from the shop's current rows, then rebuild and publish."""
    from shoplake.plans.build import daily_refresh
    from shoplake.sources.tables import LAKE_ENTITIES

    wh = Warehouse(spark, root)
    shops = {e: shop_stand_in(spark, root, e) for e in LAKE_ENTITIES}
    lakes = {e: wh.lake(e) for e in LAKE_ENTITIES}
    return daily_refresh(spark, shops, lakes, home_dir(spark, root, "refresh"), run_start)


# Generation and deletes ----------------------------------------------------------------

def seasonal_purchase_dates(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A seasonal synthetic business time for every purchase id in the lake."""
    from shoplake.operators.generate import assign_seasonal_dates

    return assign_seasonal_dates(Warehouse(spark, root).lake("purchases"), "id", seed)


def items_to_products_round_robin(spark: SparkSession, root: str) -> DataFrame:
    """Purchase item ids handed the product ids in rotation, both in ascending order."""
    from shoplake.operators.generate import assign_round_robin

    wh = Warehouse(spark, root)
    return assign_round_robin(wh.lake("purchase_items"), wh.lake("products"))


def delete_flagged_users(spark: SparkSession, root: str) -> DataFrame:
    """Propagate deleting every user whose current image is flagged deleted."""
    from shoplake.operators.deletes import apply_deletes

    wh, latest, table = _shop(spark, root)
    tables = {"purchases": latest(wh.lake("purchases"), columns=["user"]), "deliveries": table("deliveries"),
              "delivery_addresses": table("delivery_addresses"), "carts": table("carts"),
              "cart_entries": table("cart_entries"),
              "reviews": latest(wh.lake("reviews"), columns=["user", "product", "purchase_item"])}
    users = latest(wh.lake("users"), columns=["is_deleted"]).where(F.col("is_deleted")).select("id")
    return apply_deletes(tables, "users", users)
