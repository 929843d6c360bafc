"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash. A source's share of the mix is the documents
below a hash threshold, so a larger budget only ever adds documents to a
smaller one. The threshold comes from a histogram: words summed by source and
hash bucket, running totals over the buckets, and then the same again inside
the one bucket where the budget ends. One more document fills what is left. Nothing is sorted and no source is
gathered in one place, however large it is. A source whose target exceeds its
size is taken whole as often as it fits, and its threshold sets the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.common import named, stored, table

#: Bits of the hash that each histogram resolves, and how many histograms follow one another.
BITS, LEVELS = 11, 4


def words(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, cycle: int = 3, most: float = 3.0, budget: Column | None = None) -> DataFrame:
    """``sizes`` (source, source_size; a row per source) with ``target``, the words that each source shall give.

    Sources in code-point order, null last, weigh 1 to ``cycle``, repeating, and share the words of all sources. None
    gives more than ``most`` times what it has; what it can't give goes to the others by weight. So one level, in words per
    weight, holds for all sources but those that end below it. With sources ordered by where they end, each row's level
    is what the rest would share if all before it ended; the highest that its own row can reach is the one that holds.
    """
    one = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("weight", (F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1) % cycle + 1)
    ranked = ranked.withColumns({"limit": most * F.col("source_size"), "ends": most * F.col("source_size") / F.col("weight")})
    order = one.orderBy("ends", F.col("source").asc_nulls_last())
    left = (F.sum("source_size").over(one) - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", F.when(level <= F.col("ends"), level))
    reached = F.coalesce(F.max("level").over(one), F.max("ends").over(one))
    return ranked.withColumn("reached", reached).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.col("reached")).alias("target"))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def place(text: str, key: str) -> Column:
    """The document's hash: of its key, or of its text if it has no key."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.when(F.col(key).isNull(), F.col(text))), 64 - BITS * LEVELS)


def thresholds(rows: DataFrame) -> DataFrame:
    """A row per source of ``rows`` (source, size, hash): source_size, target, and what decides the copies of a document."""
    plan = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    plan = plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = stored(plan.withColumns({"rest": F.col("target") - F.col("whole") * F.col("source_size"), "bound": F.lit(0).cast("long")}))
    for level in range(1, LEVELS + 1):
        width = BITS * (LEVELS - level)
        inside = F.shiftright("r.hash", width + BITS) == F.shiftright("p.bound", width + BITS)
        sums = (rows.alias("r").join(plan.alias("p"), _same("r", "p") & inside)
                .groupBy("r.source", F.shiftright("r.hash", width).alias("bucket")).agg(F.sum("size").alias("words")))
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("before", F.sum("words").over(upto) - F.col("words"))
        # The bucket in which the budget ends: all before it are taken.
        found = sums.groupBy("source").agg(F.collect_list(F.struct("bucket", "before", "words")).alias("buckets"))
        plan = plan.alias("p").join(found.alias("s"), _same("p", "s"), "left").select("p.*", "s.buckets")
        ends = F.expr("element_at(filter(buckets, b -> b.before <= rest), -1)")
        plan = plan.withColumn("end", ends)
        bound = F.coalesce(F.shiftleft(F.col("end.bucket"), width), F.col("bound"))
        plan = stored(plan.withColumns({"bound": bound, "rest": F.col("rest") - F.coalesce("end.before", F.lit(0))}).drop("buckets", "end"))
    taken = rows.alias("r").join(plan.alias("p"), _same("r", "p")).select("r.*", "p.rest", _below().alias("copies"))
    # What is left of a budget goes to the one document that comes nearest to it.
    off = F.abs(F.col("size") - F.col("rest"))
    last = taken.where((F.col("copies") < 3) & (off < F.col("rest"))).groupBy("source").agg(F.min_by("hash", F.struct(off, "hash")).alias("last"))
    return stored(plan.alias("p").join(last.alias("l"), _same("p", "l"), "left").select("p.*", "l.last"))


def _below() -> Column:
    return F.col("whole") + (F.col("hash") < F.col("bound")).cast("int")


def _copies() -> Column:
    extra = F.coalesce((F.col("hash") == F.col("last")) & (_below() < 3), F.lit(False)).cast("int")
    return (_below() + extra).cast("int")


def _sized(docs: DataFrame, text: str, source: str, key: str) -> DataFrame:
    return stored(docs.select(F.col(key), F.col(source).alias("source"), words(F.col(text)).alias("size"), place(text, key).alias("hash")))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` (``key`` and ``source``) with size, source_size, target and copies.

    ``copies`` is how often the mix takes the document, 0 to 3. The choice depends on the keys alone, or on the text of
    rows without one, so reruns agree; rows with equal keys are taken or left together. A null text has size 0. An empty
    table gives an empty one.
    """
    rows = _sized(docs, text, source, key)
    return rows.alias("r").join(thresholds(rows).alias("p"), _same("r", "p")).select(
        f"r.{key}", "r.source", "size", "source_size", "target", _copies().alias("copies"))


def mixed(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` themselves, each as often as ``mix`` takes it.

    Every row meets only the few numbers of its source, so repeated and missing keys make no difference.
    """
    plan = thresholds(_sized(docs, text, source, key))
    rows = docs.select(F.struct(*named(*docs.columns)).alias("doc"), F.col(source).alias("source"), place(text, key).alias("hash"))
    taken = rows.alias("r").join(plan.alias("p"), _same("r", "p")).select("doc", _copies().alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document, in words, with all sources weighed 1, 2, 3, repeating."""
    return mix(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
