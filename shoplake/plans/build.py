"""Full warehouse build and the scheduled daily refresh.

The build stores each layer and reads it back before the next layer uses
it, so every stage starts from a written table rather than a long lineage,
and a lost executor only recomputes the current stage. Quality checks run
after the history and dimension layers; an error failure stops the build
before any mart is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.conform import CONFORMERS
from shoplake.operators.history import VALIDITY_FIELDS
from shoplake.operators.quality import QualityError, load_may_continue, quality_report
from shoplake.plans.warehouse import HISTORY_TABLES, Warehouse
from shoplake.sources.export import publish_views
from shoplake.sources.store import TableStore
from shoplake.sources.tables import LAKE_ENTITIES, LAKE_SCHEMAS

VIEW_SOURCES = {
    "categories": "scd2_categories",
    "products": "scd2_products",
    "users": "scd2_users",
    "reviews": "scd1_reviews",
    "purchases": "purchase_history",
    "purchase_items": "purchase_item_history",
    "purchase_data": "purchase_data",
    "products_summary": "products_summary",
    "purchase_summary_daily": "daily_sales",
    "purchase_summary_monthly": "monthly_sales",
    "next_week_sales": "next_week_sales",
}
# Entities whose dimension has exactly the rows of their history.
DIMENSIONS = {"users": "scd2_users", "categories": "scd2_categories"}
# Histories are built in order of id, so keeping that order costs no sort, and versions of a row compress well side by side.
SORT_KEYS = {name: "id" for name in HISTORY_TABLES.values()}


def _count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def build_warehouse(spark: SparkSession, wh: Warehouse, store: TableStore, model_dir: str,
                    with_forecast: bool = True) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rebuild and store every warehouse table; return their row counts and the published views.

    Raises ``QualityError`` (after storing the report) when an error check fails.
    """
    stored: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame, sort_key: str | None = None) -> DataFrame:
        stored[name] = store.write(name, df, sort_key=sort_key or SORT_KEYS.get(name))
        return stored[name]

    def keep_dimension(dimension: str, contained: str) -> DataFrame:
        """Store a dimension and the table that it adds validity to: the same rows, so they are shuffled once for both."""
        wh.use(dimension, keep(dimension, getattr(wh, dimension), "id"))
        return keep(contained, stored[dimension].drop(*VALIDITY_FIELDS), "id")

    for e in LAKE_ENTITIES:
        if e in DIMENSIONS:
            wh.use("history", keep_dimension(DIMENSIONS[e], HISTORY_TABLES[e]), e)
        else:
            wh.use("history", keep(HISTORY_TABLES[e], wh.history(e)), e)
    wh.use("scd1_reviews", keep("scd1_reviews", wh.scd1_reviews, "id"))
    wh.use("integrated_products", keep_dimension("scd2_products", "integrated_products"))

    checked: dict[str, DataFrame] = {}
    for e in LAKE_ENTITIES:
        both = CONFORMERS[e](wh.raw(e), keep=("dwh_file_path",))
        checked[f"raw_{e}"] = both
        checked[f"conform_{e}"] = both
        checked[HISTORY_TABLES[e]] = stored[HISTORY_TABLES[e]]
    for t in ("scd2_users", "scd2_categories", "scd2_products", "scd1_reviews"):
        checked[t] = stored[t]
    report = store.write("quality_report", quality_report(checked))
    if not load_may_continue(report):
        raise QualityError("an error-severity quality check failed; marts were not written")

    keep("purchase_data", wh.purchase_data, "purchase_id")
    keep("products_summary", wh.products_summary, "id")
    wh.use("daily_sales", keep("daily_sales", wh.daily_sales, "generated_day"))
    keep("monthly_sales", wh.monthly_sales, "generated_month")

    tables = dict(stored)
    if with_forecast:
        tables["next_week_sales"] = forecast_table(spark, stored["daily_sales"], store, model_dir)
    views = {v: tables[src] for v, src in VIEW_SOURCES.items() if src in tables}
    counts = _count_rows({k: v for k, v in stored.items()})
    return counts, views


def forecast_table(spark: SparkSession, daily: DataFrame, store: TableStore, model_dir: str) -> DataFrame:
    """Train and save the tabular model on the stored daily series, then store next week's forecast."""
    from shoplake.operators.forecast import (
        fit_tabular, forecast_next_week, load_model, save_model, scaling_stats, standard_scale, training_rows)

    raw = training_rows(daily).checkpoint()
    stats = scaling_stats(raw).checkpoint()
    model, _ = fit_tabular(standard_scale(raw, stats))
    save_model(model, stats, model_dir)
    model, stats = load_model(spark, model_dir)
    return store.write("next_week_sales", forecast_next_week(raw, model, stats), sort_key="generated_day")


def warehouse_build(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Full rebuild into ``out_dir``, views published; returns (table_name, row_count)."""
    store = TableStore(spark, f"{out_dir}/tables")
    counts, views = build_warehouse(spark, wh, store, f"{out_dir}/model")
    publish_views(spark, views)
    return counts


def daily_refresh(spark: SparkSession, shops: dict[str, DataFrame], lakes: dict[str, DataFrame], out_dir: str,
                  run_start: dt.datetime | None = None) -> DataFrame:
    """The 06:00 UTC run: extract all six entities, rebuild the warehouse, publish.

    ``shops`` are the shop's current tables per entity and ``lakes`` the
    batches landed outside this job. New batches land under ``out_dir/lake``;
    the rebuild reads them together with those of earlier runs and ``lakes``.
    With the same ``out_dir`` each run extracts only what changed since the last.
    """
    from shoplake.sources.extract import ingest_incremental
    from shoplake.sources.lake import read_lake

    start = run_start or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    lake_root, state = f"{out_dir}/lake", f"{out_dir}/_watermarks"
    merged = {}
    for e in LAKE_ENTITIES:
        ingest_incremental(spark, shops[e], lake_root, state, e, start)
        merged[e] = lakes[e]
        try:
            landed = read_lake(spark, f"{lake_root}/{e}", LAKE_SCHEMAS[e])
        except AnalysisException as error:  # no run has landed a batch yet
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            merged[e] = lakes[e].unionByName(landed, allowMissingColumns=True)
    wh = Warehouse(spark, lakes=merged)
    return warehouse_build(spark, wh, out_dir)
