"""Transitive closure of the category tree, breadth first.

Each round joins the newest frontier of (ancestor, descendant) pairs to the
child edges and keeps pairs not seen before, so the first round that reaches
a pair gives its fewest-edges depth and a cycle ends the walk. Rounds are
bounded by the tree's depth; each frontier is checkpointed to the shared
folder so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_edges(categories: DataFrame) -> DataFrame:
    """Parent-to-child edges of current category images, ids as whole-number text."""
    return categories.where(F.col("parent_category").isNotNull()).select(
        F.col("parent_category").cast("long").cast("string").alias("parent"),
        F.col("id").cast("long").cast("string").alias("child"),
    ).distinct()


def descendants(edges: DataFrame) -> DataFrame:
    """Every (category_id, descendant_id, depth) reachable by child edges, self excluded."""
    e = edges.select("parent", "child")
    found = e.where(F.col("parent") != F.col("child")).select(
        F.col("parent").alias("category_id"), F.col("child").alias("descendant_id"), F.lit(1).alias("depth"))
    found = found.checkpoint()
    frontier = found
    for depth in count(2):
        step = (frontier.join(e, frontier["descendant_id"] == e["parent"], "inner")
                .select("category_id", F.col("child").alias("descendant_id"))
                .where(F.col("category_id") != F.col("descendant_id"))
                .distinct()
                .join(found, ["category_id", "descendant_id"], "left_anti")
                .withColumn("depth", F.lit(depth)))
        step = step.checkpoint()
        if step.isEmpty():
            break
        found = found.unionByName(step).checkpoint()
        frontier = step
    return found


def top_categories(versions: DataFrame) -> DataFrame:
    """The top of every category's branch over time: (id, top_id, valid_from, valid_to).

    ``versions`` is the category dimension with validity intervals. The way up is followed for whole intervals at once: each
    round cuts them where the parent has another version and goes one level up. It ends at a main category, at one without
    a parent, or where the parent is unknown. A way that comes back to a category already passed has no top.
    """
    v = versions.select("id", F.when(~F.coalesce("is_main_category", F.lit(False)), F.col("parent_category")).alias("parent"),
                        F.col("dwh_effective_from").alias("valid_from"), F.col("dwh_effective_to").alias("valid_to")).checkpoint()
    above = v.select(F.col("id").alias("parent"), F.col("parent").alias("next"), F.col("valid_from").alias("above_from"),
                     F.col("valid_to").alias("above_to"))
    open_ = v.withColumn("path", F.array("id"))
    done = None
    while True:
        step = open_.join(above, (open_["parent"] == above["parent"]) & (above["above_from"] < open_["valid_to"])
                          & (open_["valid_from"] < above["above_to"]), "left").drop(above["parent"])
        known = F.col("above_from").isNotNull()
        circle = known & F.array_contains("path", F.col("parent"))
        step = step.select(
            "id", F.when(known, F.col("next")).alias("next"), F.when(known, F.greatest("valid_from", "above_from")).otherwise(F.col("valid_from")).alias("valid_from"),
            F.when(known, F.least("valid_to", "above_to")).otherwise(F.col("valid_to")).alias("valid_to"), (known & ~circle).alias("goes_on"),
            F.when(~circle, F.element_at("path", -1)).alias("top_id"), F.when(known, F.array_append("path", F.col("parent"))).alias("path")).checkpoint()
        ended = step.where(~F.col("goes_on")).select("id", "top_id", "valid_from", "valid_to")
        done = ended if done is None else done.unionByName(ended)
        open_ = step.where("goes_on").select("id", F.col("next").alias("parent"), "valid_from", "valid_to", "path")
        if open_.isEmpty():
            return done
