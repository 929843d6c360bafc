"""Incremental loads that always equal a full rebuild.

A load may bring new batches, batches older than ones already loaded, or a
batch seen before. For every id the load touches, all its stored versions
are re-ranked together with the new rows, so flags, intervals and
parent-driven copies come out exactly as a rebuild would make them; ids the
load does not touch are left as they are. Each result is a complete table,
written as a new version by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import stamp_text
from shoplake.operators.history import historize, scd2
from shoplake.operators.integrate import integrate_history

DERIVED = ("dwh_sk", "dwh_delta_date", "dwh_is_latest", "dwh_effective_from", "dwh_effective_to", "change_source")


def as_typed(stored: DataFrame) -> DataFrame:
    """Stored history or dimension rows back in typed form (batch stamp text restored)."""
    base = stored.drop(*[c for c in DERIVED if c in stored.columns])
    return base.withColumn("dwh_batch_datetime_str", stamp_text("dwh_batch_datetime"))


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str = "dwh_sk") -> DataFrame:
    """Replace target rows whose key is in the delta and insert the rest."""
    return target.join(delta.select(key), key, "left_anti").unionByName(delta)


def replace_ids(target: DataFrame, delta: DataFrame, touched: DataFrame, id_col: str = "id") -> DataFrame:
    """Replace every row of the touched ids by the delta (stale keys of those ids are dropped)."""
    return target.join(touched, id_col, "left_anti").unionByName(delta)


def _touched_versions(stored: DataFrame | None, batch: DataFrame, id_col: str = "id"):
    touched = batch.select(id_col).distinct()
    if stored is None:
        return touched, batch
    old = as_typed(stored.join(touched, id_col, "left_semi")).select(*batch.columns)
    return touched, old.unionByName(batch)


def historize_incremental(history: DataFrame | None, batch: DataFrame, id_col: str = "id") -> DataFrame:
    """History after loading typed ``batch`` rows: touched ids re-ranked, the rest unchanged."""
    _, rows = _touched_versions(history, batch, id_col)
    delta = historize(rows, id_col)
    if history is None:
        return delta
    return upsert_by_key(history, delta.select(*history.columns))


def scd2_incremental(dim: DataFrame | None, batch: DataFrame, id_col: str = "id") -> DataFrame:
    """SCD2 after loading typed ``batch`` rows: intervals of touched ids closed, opened or split."""
    _, rows = _touched_versions(dim, batch, id_col)
    delta = scd2(historize(rows, id_col), id_col)
    if dim is None:
        return delta
    return upsert_by_key(dim, delta.select(*dim.columns))


def integrate_incremental(dim: DataFrame | None, products: DataFrame, categories: DataFrame,
                          changed_products: DataFrame, changed_categories: DataFrame,
                          fk: str = "category_id") -> DataFrame:
    """Product SCD2 refreshed for products that changed or whose category changed.

    ``products`` and ``categories`` are the (already updated) histories. A
    product is touched when it has a new version or any of its versions
    points to a category with a new version; its rows are rebuilt from its
    full history, so late versions re-split neighbours and late category
    versions add their copies.
    """
    via_category = products.join(changed_categories.select(F.col("id").alias(fk)).distinct(), fk, "left_semi") \
                           .select("id")
    touched = changed_products.select("id").unionByName(via_category).distinct()
    delta = scd2(integrate_history(products.join(touched, "id", "left_semi"), categories, fk=fk))
    if dim is None:
        return delta
    return replace_ids(dim, delta.select(*dim.columns), touched)
