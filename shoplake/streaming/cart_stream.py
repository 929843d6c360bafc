"""Cart contents kept current from a stream of shop requests, late ones included.

The state is a table of the requests that still count: each user's last checkout,
the last removal of each product since, and the adds that are still after both.
Resets only move forward, so an add that falls behind one is dead for good, and a
late reset behind the current one changes nothing. A request that comes again
counts once. State and cart lines are cut into buckets by user, and a micro-batch
reads and writes only the buckets of the users whose requests it brings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import ntz_literal
from shoplake.sources.store import BucketedTable, TableStore

ADD, REMOVE, CHECKOUT = 0, 1, 2


def cart_events(requests: DataFrame) -> DataFrame:
    """Requests that change a cart, with their time in microseconds; no column is ever NULL."""
    at = F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), F.col("ts").cast("timestamp_ntz"))
    kind = F.when(F.col("action") == "cart_add", ADD).when(F.col("action") == "cart_remove", REMOVE).otherwise(CHECKOUT)
    changes = (F.col("action") == "checkout") | (F.col("action") == "cart_remove") & F.col("product_id").isNotNull() | (
        (F.col("action") == "cart_add") & F.col("product_id").isNotNull() & (F.coalesce("quantity", F.lit(0)) >= 1))
    return requests.where(changes).select("user_id", "request_id", at.alias("at"), kind.alias("kind"),
                                          F.coalesce("product_id", F.lit(0)).alias("product_id"), F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"))


def live_events(events: DataFrame) -> DataFrame:
    """The events that can still change a cart: each user's last checkout, the last removal of each product since, and the adds after both."""
    at = F.struct("at", "request_id")
    kind, checkout, removed = F.col("kind"), F.col("_checkout"), F.col("_removed")
    placed = events.repartition("user_id").dropDuplicates(["user_id", "request_id"]).withColumns({
        "_removed": F.max(F.when(kind == REMOVE, at)).over(Window.partitionBy("user_id", "product_id")),
        "_checkout": F.max(F.when(kind == CHECKOUT, at)).over(Window.partitionBy("user_id"))})
    open_since = checkout.isNull() | (at > checkout)
    live = (F.when(kind == CHECKOUT, at == checkout).when(kind == REMOVE, open_since & (at == removed))
            .otherwise(open_since & (removed.isNull() | (at > removed))))
    return placed.where(live).select(events.columns)


def stream_cart_state(spark: SparkSession, source: str, schema: T.StructType, store_root: str, checkpoint: str,
                      max_files: int | None = None, buckets: int = 64) -> DataFrame:
    """Replay a stream of request files into stored cart lines; returns the final state."""
    store = TableStore(spark, store_root)
    events, carts = (BucketedTable(store, name, "user_id", buckets) for name in ("cart_events", "cart_state"))

    def apply(requests: DataFrame, batch_id: int) -> None:
        version, new = batch_id + 1, cart_events(requests).persist()
        if touched := events.touched(new):
            old = events.read(version, touched)
            events.write(live_events(new if old is None else old.select(new.columns).unionByName(new)), touched, version)
            # Users may be left without any line, but never without an event.
            adds = events.read(version + 1, touched).where(F.col("kind") == ADD)
            carts.write(adds.groupBy("user_id", "product_id").agg(F.sum("quantity").alias("quantity")), touched, version)
        new.unpersist()

    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    q = (reader.parquet(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    found = carts.read()
    return spark.createDataFrame([], "user_id long, product_id long, quantity long") if found is None else found
