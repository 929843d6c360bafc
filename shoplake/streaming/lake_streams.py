"""Streams over landed lake batch files.

Each micro-batch is persisted while its foreachBatch function runs, because
the function reads it more than once.

Files are read with a declared schema (never inferred per file), progress
is checkpointed, and every micro-batch writes new versions, numbered by its
batch id, of the parts of a table that it touches. A micro-batch that is retried after a failure
reads the version before its own and overwrites its own, so replays neither
lose nor double a version, and a restart from the checkpoint resumes with
the files not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.conform import CONFORMERS
from shoplake.operators.history import historize
from shoplake.operators.incremental import as_typed
from shoplake.operators.sales import daily_series, period_totals
from shoplake.sources.lake import read_lake_batches
from shoplake.sources.store import BucketedTable, TableStore


def lake_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream of landed batches under ``landing`` with a declared schema.

    Rows landed without a stored ``source_file`` take the path of their file.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    rows = reader.parquet(landing)
    stored = F.col("source_file") if "source_file" in rows.columns else F.lit(None).cast("string")
    return rows.withColumn("source_file", F.coalesce(stored, F.col("_metadata.file_path")))


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _history_step(table: BucketedTable, entity: str, batch: DataFrame, version: int) -> tuple[DataFrame | None, DataFrame]:
    """Load one micro-batch; returns the touched buckets before and after it.

    These buckets are written anew in any case, so all of their rows are ranked together with the new ones in one pass.
    """
    typed = CONFORMERS[entity](read_lake_batches(batch))
    touched = table.touched(typed)
    before = table.read(version, touched)
    rows = typed if before is None else as_typed(before).select(typed.columns).unionByName(typed)
    table.write(historize(rows), touched, version)
    return before, table.read(version + 1, touched)


def stream_history(spark: SparkSession, landing: str, schema: T.StructType, store_root: str, checkpoint: str,
                   entity: str = "purchases", name: str = "purchase_history", max_files: int | None = None, buckets: int = 64) -> DataFrame:
    """Keep ``name`` equal to the history of every landed file; returns the stored table.

    The table is cut into ``buckets`` by id, and a micro-batch reads and writes only those that its ids fall in.
    """
    table = BucketedTable(TableStore(spark, store_root), name, "id", buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            _history_step(table, entity, batch, batch_id + 1)
        batch.unpersist()

    _run(lake_stream(spark, landing, schema, max_files), apply, checkpoint)
    return table.read()


def stream_daily_sales(spark: SparkSession, landing: str, schema: T.StructType, store_root: str, checkpoint: str,
                       max_files: int | None = None, buckets: int = 64) -> DataFrame:
    """Keep the daily sales series current as purchase batches land; returns the stored series.

    Each micro-batch updates the purchase history, takes what the touched buckets counted before from the totals of
    their days and adds what they count now. The series' windows are derived anew from the totals, one row per day.
    """
    store = TableStore(spark, store_root)
    table = BucketedTable(store, "purchase_history", "id", buckets)
    totals = ("total_tokens_spent", "total_transactions_count")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        before, after = _history_step(table, "purchases", batch, batch_id + 1)
        days = period_totals(after, "day")
        if before is not None:
            old = period_totals(before, "day")
            days = days.unionByName(old.select("generated_day", *((-F.col(c)).alias(c) for c in totals)))
        known = store.read("daily_totals", before=batch_id + 1)
        days = days if known is None else known.unionByName(days)
        # A day whose last purchase moved to another day is gone.
        days = days.groupBy("generated_day").agg(*(F.sum(c).alias(c) for c in totals)).where("total_transactions_count > 0")
        days = store.write("daily_totals", days, sort_key="generated_day", version=batch_id + 1)
        store.write("daily_sales", daily_series(days), sort_key="generated_day", version=batch_id + 1)
        batch.unpersist()

    _run(lake_stream(spark, landing, schema, max_files), apply, checkpoint)
    return store.read("daily_sales")
