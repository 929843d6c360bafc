"""Incremental extract from the shop into the lake.

A run keeps the shop rows changed at or after the entity's watermark, lands
them as one Parquet batch stamped with the run's start time, and then moves
the watermark to that start time - even when nothing changed, and never when
the run failed. Watermarks live in a small append-only table read with
``max_by``, so concurrent entities never rewrite each other's state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import iso_utc_text, utc_time
from shoplake.operators.generate import sorted_positions
from shoplake.sources.store import TableStore

# Columns the extract never writes, per entity.
PRIVATE_COLUMNS = {
    "users": ("password", "groups", "user_permissions", "delivery_details_provided_count"),
    "categories": ("slug",),
}
TIME_COLUMNS = ("created_date", "updated_date", "generated_date", "last_login", "date_joined")
# When a job wrote a shop row, where that is known.
WRITTEN = "written_at"
MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 50
WATERMARK_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()), T.StructField("watermark", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])


def stamp(ts: dt.datetime) -> str:
    """Batch stamp ``yyyyMMddHHmmss`` of a UTC time, to the second."""
    return ts.strftime("%Y%m%d%H%M%S")


def parse_watermark(text: str | None) -> dt.datetime | None:
    """An ISO 8601 watermark as naive UTC; no zone means UTC, unparsable means none."""
    if text is None:
        return None
    try:
        ts = dt.datetime.fromisoformat(str(text).strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def drop_private_columns(df: DataFrame, entity: str) -> DataFrame:
    """Remove the columns an extract must never write."""
    return df.drop(*[c for c in PRIVATE_COLUMNS.get(entity, ()) if c in df.columns])


def as_extracted(rows: DataFrame, entity: str) -> DataFrame:
    """``rows`` as an extract writes them: without private columns, times as UTC ISO text."""
    df = drop_private_columns(rows, entity)
    return df.select(*[iso_utc_text(utc_time(c)).alias(c) if c in TIME_COLUMNS else F.col(c) for c in df.columns])


def changed_rows(shop: DataFrame, entity: str, watermark: str | None = None) -> DataFrame:
    """Shop rows with ``updated_date`` at or after the watermark, as extract rows in no order.

    Times are written back as UTC ISO text. The filter is on a column of the
    shop table, so it reaches the scan as a pushed predicate where the store
    supports it. A row that was written later than it says, as when an evening's
    sales are settled the day after, counts from when it was written.
    """
    bound = parse_watermark(watermark)
    df = shop.drop("source_file")
    if bound is not None:
        changed = utc_time("updated_date")
        if WRITTEN in df.columns:
            changed = F.greatest(changed, F.col(WRITTEN))
        df = df.where(changed >= F.lit(bound.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    return as_extracted(df.drop(WRITTEN), entity)


def extract_changed(shop: DataFrame, entity: str, watermark: str | None = None) -> DataFrame:
    """``changed_rows`` in the order that readers get them: by ``updated_date``, then id."""
    rows = changed_rows(shop, entity, watermark)
    return rows.withColumn("_order", utc_time("updated_date")).orderBy("_order", "id").drop("_order")


def extract_created(shop: DataFrame, entity: str, created_after: str | None = None,
                    updated_after: str | None = None) -> DataFrame:
    """Shop rows created, or changed, at or after a time, numbered by that time and id, for readers without history.

    Exactly one bound must be given and readable as a time. Rows whose time is NULL never qualify.
    """
    bounds = {"created_date": parse_watermark(created_after), "updated_date": parse_watermark(updated_after)}
    given = [(column, bound) for column, bound in bounds.items() if bound is not None]
    if len(given) != 1:
        raise ValueError("give exactly one valid time: created_after or updated_after")
    column, bound = given[0]
    rows = drop_private_columns(shop, entity).drop("source_file")
    at = utc_time(column)
    rows = rows.where(at >= F.lit(bound.isoformat(sep=" ")).cast("timestamp_ntz")).withColumn("_order", F.struct(at, "id"))
    texts = {c: iso_utc_text(utc_time(c)) for c in TIME_COLUMNS if c in rows.columns}
    placed = sorted_positions(rows.withColumns(texts), "_order", "position")
    return placed.withColumn("position", F.col("position") + 1).drop("_order")


def batch_path(lake_root: str, entity: str, run_start: dt.datetime) -> str:
    """Folder of one landed batch: ``<lake>/<entity>/batch=<stamp>``."""
    return f"{lake_root.rstrip('/')}/{entity}/batch={stamp(run_start)}"


def land_batch(rows: DataFrame, lake_root: str, entity: str, run_start: dt.datetime) -> bool:
    """Write the batch under its stamped folder; there is no folder when it is empty.

    The folder is written as a partition, which only rows create, so that they
    need not be computed once more to see whether there are any. A retry of the
    same run overwrites only its own folder. Returns whether there is a batch.
    """
    batch = rows.withColumn("batch", F.lit(stamp(run_start)))
    batch.write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{lake_root.rstrip('/')}/{entity}")
    fs, folder = TableStore(rows.sparkSession, lake_root)._fs(batch_path(lake_root, entity, run_start))
    return fs.exists(folder)


def current_watermarks(spark: SparkSession, state_path: str) -> DataFrame:
    """Latest watermark per entity from the append-only state table."""
    try:
        state = spark.read.schema(WATERMARK_SCHEMA).parquet(state_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        state = spark.createDataFrame([], WATERMARK_SCHEMA)
    return state.groupBy("entity").agg(F.max_by("watermark", "recorded_at").alias("watermark"))


def read_watermark(spark: SparkSession, state_path: str, entity: str) -> str | None:
    row = current_watermarks(spark, state_path).where(F.col("entity") == entity).first()
    return row["watermark"] if row else None


STORED = object()


def ingest_incremental(spark: SparkSession, shop: DataFrame, lake_root: str, state_path: str, entity: str,
                       run_start: dt.datetime, watermark: str | None | object = STORED) -> DataFrame:
    """One extract run: land the rows changed since the watermark, then advance it.

    The watermark is the stored one unless another is given. It moves to the
    run's start time only after the batch is written; an exception leaves it
    where it was.
    """
    mark = read_watermark(spark, state_path, entity) if watermark is STORED else watermark
    land_batch(changed_rows(shop, entity, mark), lake_root, entity, run_start)
    record = spark.createDataFrame(
        [(entity, run_start.strftime("%Y-%m-%dT%H:%M:%SZ"), run_start)], WATERMARK_SCHEMA)
    record.write.mode("append").parquet(state_path)
    return extract_changed(shop, entity, mark)


def page_size(size) -> int:
    """Requested page size: above 100 counts as 100, below 1 (or invalid) as 50."""
    try:
        n = int(size)
    except (TypeError, ValueError):
        return DEFAULT_PAGE_SIZE
    if n < 1:
        return DEFAULT_PAGE_SIZE
    return min(n, MAX_PAGE_SIZE)


def extract_page(rows: DataFrame, page=1, size=DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of extract rows, ordered by ``updated_date`` then id, with position and total.

    A non-numeric page means 1 and a page past the end means the last. Only
    the total is brought to the driver; the page itself is a sorted
    offset/limit, so no partition ever holds more than the rows up to it.
    """
    n = page_size(size)
    try:
        p = max(int(str(page).strip()), 1)
    except ValueError:
        p = 1
    total = rows.count()
    if total == 0:
        return rows.limit(0).withColumn("position", F.lit(0)).withColumn("total_count", F.lit(0).cast("long"))
    last = (total + n - 1) // n
    p = min(p, last)
    order = utc_time("updated_date")
    ordered = rows.withColumn("_o", order).orderBy("_o", "id").offset((p - 1) * n).limit(n)
    return ordered.withColumn("position", F.row_number().over(Window.orderBy("_o", "id")).cast("int")) \
                  .withColumn("total_count", F.lit(total).cast("long")).drop("_o")
