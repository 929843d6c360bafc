"""Catch up on many missed extract runs at once.

A daily run lands the rows that changed since the run before. Played one after
another, three missed years are thousands of small jobs. But which run lands a row
image follows from two times alone: when the image began, and when the next image
of the row replaced it. So every image is placed on the grid of runs by arithmetic,
and all batches of an entity are written at once, each in its own folder.

The log of runs is also their memory: the last start that it lists for an entity is
the entity's watermark. It is written after the batches, so that an interrupted call
is repeated in full, and a batch written again replaces itself.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import ntz_literal, stamp_text, utc_time
from shoplake.sources.extract import as_extracted
from shoplake.sources.store import TableStore

DAY = 86_400_000_000  # microseconds
LOG = "runs"


def placed_on_runs(images: DataFrame, first: dt.datetime, runs: int, start: int = 0) -> DataFrame:
    """``images`` (id, updated_date, and more) once per run that lands them, with ``run``, its number from ``start`` to ``runs`` - 1.

    Runs are a day apart, from ``first`` on. An image lands in the first run at or after its time, unless a newer one has
    replaced it by then. One that began exactly at a run's start is also at the next run's watermark, and lands there
    again if it is still current. Of images of a row with the same time one counts. Images without a time never land.
    All images of a row are brought together once, for both the choice among equal times and the look at the next one.
    """
    others = [c for c in images.columns if c != "id"]
    timed = images.withColumn("_at", utc_time("updated_date")).where(F.col("_at").isNotNull()).repartition("id")
    single = timed.groupBy("id", "_at").agg(F.max(F.struct(*others)).alias("_row"))
    single = single.withColumn("_next", F.lead("_at").over(Window.partitionBy("id").orderBy("_at")))
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(first), F.col("_at"))
    run = F.greatest(F.ceil(micros / F.lit(DAY).cast("decimal(20,0)")), F.lit(0)).cast("int")
    again = F.when(micros == run.cast("long") * DAY, F.array(run, run + 1)).otherwise(F.array(run))
    landed = single.withColumn("run", F.explode(again))
    current = F.col("_next").isNull() | (F.col("_next") > F.timestamp_add("DAY", "run", ntz_literal(first)))
    return landed.where(current & F.col("run").between(start, runs - 1)).select("id", "_row.*", "run").select(*images.columns, "run")


def run_log(store: TableStore) -> DataFrame | None:
    """(entity, run_start, watermark, rows_landed) of every run so far; none before the first call."""
    return store.read(LOG)


def land_missed_runs(store: TableStore, images: dict[str, DataFrame], lake_root: str, first: dt.datetime, last: dt.datetime) -> None:
    """Land a batch of each entity in ``images`` for every daily run from ``first`` to ``last`` that the log lacks, and log them all.

    A run without changes is logged but writes no batch. Entities land side by side, as most of the time goes into
    putting many small folders in place.
    """
    log, runs = run_log(store), (last - first).days + 1
    done = {r["entity"]: r["last"] for r in log.groupBy("entity").agg(F.max("run_start").alias("last")).collect()} if log is not None else {}
    starts = {e: (done[e] - first).days + 1 if e in done else 0 for e in images}
    missed = [e for e in images if starts[e] < runs]
    if not missed:
        return
    begins = lambda run: F.timestamp_add("DAY", run, ntz_literal(first))
    # Each batch is one file; a fixed number of tasks, as Spark would have one task write them all while they are small.
    tasks = int(store.spark.conf.get("spark.sql.shuffle.partitions"))

    def land(entity: str) -> None:
        rows = placed_on_runs(images[entity].drop("source_file"), first, runs, starts[entity])
        batches = as_extracted(rows, entity).withColumn("batch", stamp_text(begins(F.col("run")))).drop("run")
        batches.repartition(tasks, "batch").write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{lake_root}/{entity}")

    with ThreadPoolExecutor(len(missed)) as pool:
        list(pool.map(land, missed))
    for entity in missed:
        start = starts[entity]
        landed = placed_on_runs(images[entity].select("id", "updated_date"), first, runs, start).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
        grid = store.spark.range(start, runs).select(F.col("id").cast("int").alias("run")).join(landed, "run", "left")
        new = grid.select(F.lit(entity).alias("entity"), begins(F.col("run")).alias("run_start"),
                          F.when(F.col("run") > 0, begins(F.col("run") - 1)).alias("watermark"), F.coalesce("n", F.lit(0)).alias("rows_landed"))
        log = new if log is None else log.unionByName(new)
    store.write(LOG, log.coalesce(1))
