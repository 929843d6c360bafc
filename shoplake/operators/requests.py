"""Shop rules applied in bulk to a log of requests.

The shop applies each request as it arrives. Here the whole log is replayed
at once: requests are de-duplicated by ``request_id`` and ordered by
``(ts, request_id)``, whatever order rows arrive in. Most rules reduce to
"what happened after the last reset", which grouped aggregates answer with
map-side combining. Checkout settlement, where accepting one cart changes the
stock and funds seen by later ones, runs as a few bounded rounds that each
settle every checkout whose outcome no longer depends on undecided ones.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_LIVE_ADDRESSES = 3


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` with its position ``pos = (ts, request_id)``."""
    return requests.dropDuplicates(["request_id"]).withColumn("pos", F.struct("ts", "request_id"))


def _valid_adds(r: DataFrame) -> DataFrame:
    return r.where((F.col("action") == "cart_add") & F.col("product_id").isNotNull()
                   & F.col("quantity").isNotNull() & (F.col("quantity") >= 1))


def replay_carts(requests: DataFrame) -> DataFrame:
    """Cart contents after the whole log: adds after the line's last removal and the user's last checkout."""
    r = unique_requests(requests)
    last_checkout = r.where(F.col("action") == "checkout").groupBy("user_id").agg(F.max("pos").alias("_co"))
    last_remove = (r.where((F.col("action") == "cart_remove") & F.col("product_id").isNotNull())
                   .groupBy("user_id", "product_id").agg(F.max("pos").alias("_rm")))
    adds = _valid_adds(r).join(last_checkout, "user_id", "left").join(last_remove, ["user_id", "product_id"], "left")
    live = adds.where((F.col("_co").isNull() | (F.col("pos") > F.col("_co")))
                      & (F.col("_rm").isNull() | (F.col("pos") > F.col("_rm"))))
    return (live.groupBy("user_id", "product_id").agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))
            .where(F.col("quantity") >= 1))


def check_stock(requests: DataFrame, product_ids: DataFrame, products: DataFrame) -> DataFrame:
    """Label each add-to-cart request; the first failing rule wins."""
    r = unique_requests(requests).where(F.col("action") == "cart_add")
    known = product_ids.select(F.col("id").alias("product_id")).distinct().withColumn("_known", F.lit(True))
    stock = products.select(F.col("id").alias("product_id"), F.col("stock").alias("_stock"))
    j = r.join(known, "product_id", "left").join(stock, "product_id", "left")
    status = (F.when(F.col("product_id").isNull() | F.col("quantity").isNull(), "missing_field")
              .when(F.col("quantity") < 1, "not_positive")
              .when(F.col("_known").isNull(), "unknown_product")
              .when(F.col("quantity") > F.col("_stock"), "over_stock")
              .otherwise("accepted"))
    return j.select("request_id", "user_id", "product_id", F.col("quantity").cast("int"), status.alias("status"))


def item_owners(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """(item_id, owner) from current item and purchase images."""
    i = items.select(F.col("id").alias("item_id"), F.col("purchase").alias("_purchase"))
    p = purchases.select(F.col("id").alias("_purchase"), F.col("user").alias("owner"))
    return i.join(p, "_purchase", "inner").select("item_id", "owner")


def owned_requests(requests: DataFrame, owners: DataFrame, addresses: DataFrame) -> DataFrame:
    """Whether each review, address-removal or checkout request targets the requester's own object."""
    r = unique_requests(requests)
    review = r.where(F.col("action").isin("review_put", "review_delete")).select(
        "request_id", "action", "user_id", F.col("purchase_item_id").alias("object_id"))
    addr = r.where(F.col("action").isin("address_remove", "checkout")).select(
        "request_id", "action", "user_id", F.col("address_id").alias("object_id"))
    o_items = owners.select(F.col("item_id").alias("object_id"), "owner")
    o_addr = addresses.select(F.col("id").alias("object_id"), F.col("user").alias("owner"))
    both = review.join(o_items, "object_id", "left").unionByName(addr.join(o_addr, "object_id", "left"))
    return both.select("request_id", "action", "user_id",
                       F.coalesce(F.col("owner") == F.col("user_id"), F.lit(False)).alias("owned"))


# Reviews -----------------------------------------------------------------------------

def _review_events(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Owned review requests that change state: valid puts and deletes, with their segment.

    The segment of an event is the number of deletes of the item before it;
    puts in the same segment act on one review.
    """
    r = unique_requests(requests).where(F.col("action").isin("review_put", "review_delete"))
    r = r.join(owners.select(F.col("item_id").alias("purchase_item_id"), F.col("owner").alias("user_id")),
               ["purchase_item_id", "user_id"], "left_semi")
    valid_put = (F.col("action") == "review_put") & F.col("rating").between(0, 5)
    ev = r.where(valid_put | (F.col("action") == "review_delete"))
    w = Window.partitionBy("purchase_item_id").orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    is_delete = F.when(F.col("action") == "review_delete", 1).otherwise(0)
    return ev.withColumn("segment", F.coalesce(F.sum(is_delete).over(w), F.lit(0)))


def replay_reviews(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Live reviews after the log: the puts after each item's last delete make its review."""
    ev = _review_events(requests, owners)
    deletes = ev.where(F.col("action") == "review_delete").groupBy("purchase_item_id").agg(
        F.count(F.lit(1)).alias("_n_del"))
    puts = ev.where(F.col("action") == "review_put").join(deletes, "purchase_item_id", "left").where(
        F.col("segment") == F.coalesce("_n_del", F.lit(0)))
    nonempty = F.when(F.col("comment").isNotNull() & (F.col("comment") != ""), F.col("comment"))
    agg = puts.groupBy("purchase_item_id").agg(
        F.first("user_id").alias("user_id"),
        F.max_by("rating", "pos").alias("rating"),
        F.max_by(nonempty, F.when(nonempty.isNotNull(), F.col("pos"))).alias("_last_comment"),
        F.min_by("comment", "pos").alias("_first_comment"),
        F.min("ts").alias("created_ts"),
        F.max("ts").alias("updated_ts"),
    )
    return agg.select("purchase_item_id", "user_id", F.col("rating").cast("int"),
                      F.coalesce("_last_comment", "_first_comment").alias("comment"), "created_ts", "updated_ts")


def rating_count_changes(requests: DataFrame, owners: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """Per item, reviews created and deleted by the log, and the time of its last request; edits count neither.

    Items in ``reviewed`` (purchase_item_id) have a review before the log begins: what is put before the first delete
    edits it, and that delete removes it.
    """
    ev = _review_events(requests, owners)
    items = ev.groupBy("purchase_item_id").agg(
        F.count(F.when(F.col("action") == "review_delete", 1)).alias("_n_del"), F.max("ts").alias("last_ts"))
    segments = ev.where(F.col("action") == "review_put").select("purchase_item_id", "segment", F.lit(1).alias("_new"))
    if reviewed is not None:
        segments = segments.unionByName(reviewed.select("purchase_item_id", F.lit(0).cast("long").alias("segment"), F.lit(0).alias("_new")))
    reviews = segments.groupBy("purchase_item_id", "segment").agg(F.min("_new").alias("_new"))
    return reviews.join(items, "purchase_item_id").groupBy("purchase_item_id").agg(
        F.sum("_new").alias("created"),
        F.count(F.when(F.col("segment") < F.col("_n_del"), 1)).alias("deleted"),
        F.max("last_ts").alias("last_ts"),
    )


def apply_rating_counts(products: DataFrame, items: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored rating count of each product's current image plus created minus deleted reviews."""
    i = items.select(F.col("id").alias("purchase_item_id"), F.col("product").cast("long").alias("product_id"))
    per_product = changes.join(i, "purchase_item_id", "inner").groupBy("product_id").agg(
        (F.sum("created") - F.sum("deleted")).alias("_delta"))
    p = products.select(F.col("id").alias("product_id"), F.col("rating_count"))
    return p.join(per_product, "product_id", "left").select(
        "product_id", (F.col("rating_count") + F.coalesce("_delta", F.lit(0))).cast("int").alias("rating_count"))


# Addresses -----------------------------------------------------------------------------

_ADDRESS_SCHEMA = T.StructType([
    T.StructField("address_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("city", T.StringType()), T.StructField("street", T.StringType()),
    T.StructField("street_number", T.IntegerType()), T.StructField("phone_number", T.StringType()),
])


def _text_given(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def replay_addresses(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """Live addresses after the log, at most three per user.

    Whether an add fits under the cap depends on every earlier accepted add
    and removal of that user, a fold with no closed form, so each user's
    address events (stored rows first, then requests in order) are replayed
    one after another. Only address events are shuffled, and a user's stay
    together in one task, which holds no more than that user's live addresses.
    """
    r = unique_requests(requests)
    adds = r.where((F.col("action") == "address_add") & _text_given("city") & _text_given("street")
                   & F.col("street_number").isNotNull() & _text_given("phone_number"))
    removes = r.where(F.col("action") == "address_remove")
    cols = ["user_id", "kind", "ts", "request_id", "address_id", "city", "street", "street_number", "phone_number"]
    cap = MAX_LIVE_ADDRESSES
    schema = pa.schema([("address_id", pa.int64()), ("user_id", pa.int64()), ("city", pa.string()), ("street", pa.string()),
                        ("street_number", pa.int32()), ("phone_number", pa.string())])

    def events(df: DataFrame, kind: int) -> DataFrame:
        return df.select(*[F.lit(kind).alias(c) if c == "kind" else F.col(c) for c in cols])

    start = addresses.select(F.col("user").alias("user_id"), F.lit(0).alias("kind"),
                             F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("long").alias("request_id"),
                             F.col("id").alias("address_id"), "city", "street",
                             F.col("street_number").cast("int"), "phone_number")
    ev = start.unionByName(events(adds, 1).withColumn("ts", F.col("ts").cast("timestamp_ntz"))) \
              .unionByName(events(removes, 2).withColumn("ts", F.col("ts").cast("timestamp_ntz")))

    def replay_partition(batches):
        """Fold each user's events in order; events arrive sorted by user, then stage and time."""
        user, live = None, {}
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["user_id"] != user:
                    done += live.values()
                    user, live = row["user_id"], {}
                if row["kind"] == 0 or row["kind"] == 1 and len(live) < cap:
                    key = row["address_id"] if row["kind"] == 0 else row["request_id"]
                    live[key] = {c: row[c] for c in schema.names} | {"address_id": key}
                elif row["kind"] == 2:
                    live.pop(row["address_id"], None)
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(list(live.values()), schema)

    # Users without address requests keep their stored rows; only the others
    # are replayed, each user's events contiguous and ordered within one
    # partition. A closure, so the function travels to workers by value.
    active = adds.select("user_id").unionByName(removes.select("user_id")).distinct()
    untouched = start.join(active, "user_id", "left_anti").select(
        "address_id", "user_id", "city", "street", "street_number", "phone_number")
    ordered = (ev.join(active, "user_id", "left_semi")
               .withColumn("_stage", F.when(F.col("kind") == 0, 0).otherwise(1))
               .repartition("user_id").sortWithinPartitions("user_id", "_stage", "ts", "request_id"))
    replayed = ordered.mapInArrow(replay_partition, _ADDRESS_SCHEMA)
    return untouched.unionByName(replayed)
