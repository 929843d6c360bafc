"""Parent-change integration: version a child whenever its parent changes.

A product's history alone misses category changes. For each product version
``v`` and each version ``c`` of its category landing strictly between ``v``
and the product's next version, a copy of ``v`` is dated at ``c``. Facts
joined at a point in time then see the category as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import END_OF_TIME, ntz_literal, surrogate_key


def parent_change_versions(child: DataFrame, parent: DataFrame, fk: str,
                           id_col: str = "id", delta_col: str = "dwh_delta_date") -> DataFrame:
    """Copies of child versions dated at each later parent version before the next child version.

    An equi-join on the parent key with two inequalities, so Spark plans a
    hash or sort-merge join with a residual filter, never a nested loop.
    Spark broadcasts the parent side only when its measured size is under
    the broadcast threshold; beyond it the join shuffles on the parent key and
    adaptive execution splits skewed keys.
    """
    w = Window.partitionBy(id_col).orderBy(delta_col)
    c = child.withColumn("_next_delta", F.coalesce(F.lead(delta_col).over(w), ntz_literal(END_OF_TIME))).alias("c")
    p = parent.select(
        F.col(id_col).alias("_p_id"), F.col(delta_col).alias("_p_delta"), F.col("dwh_sk").alias("_p_sk")).alias("p")
    joined = c.join(
        p,
        (F.col(f"c.{fk}") == F.col("p._p_id"))
        & (F.col("p._p_delta") > F.col(f"c.{delta_col}"))
        & (F.col("p._p_delta") < F.col("c._next_delta")),
        "inner",
    )
    out_cols = []
    for name in child.columns:
        if name == delta_col:
            out_cols.append(F.col("p._p_delta").alias(delta_col))
        elif name == "dwh_sk":
            out_cols.append(surrogate_key(F.col("c.dwh_sk"), F.col("p._p_sk")).alias("dwh_sk"))
        else:
            out_cols.append(F.col(f"c.{name}").alias(name))
    return joined.select(*out_cols)


def union_tagged(frames: dict[str, DataFrame], exclude: tuple[str, ...] = ("dwh_is_latest",)) -> DataFrame:
    """UNION ALL of frames with the same named columns, tagged by ``change_source``."""
    out = None
    for tag, df in frames.items():
        part = df.drop(*exclude).withColumn("change_source", F.lit(tag))
        out = part if out is None else out.unionByName(part)
    return out


def integrate_history(child: DataFrame, parent: DataFrame, fk: str = "category_id",
                      child_tag: str = "product", parent_tag: str = "category",
                      id_col: str = "id", delta_col: str = "dwh_delta_date") -> DataFrame:
    """Child history plus parent-driven copies, with ``dwh_is_latest`` recomputed."""
    extra = parent_change_versions(child, parent, fk, id_col, delta_col)
    both = union_tagged({child_tag: child, parent_tag: extra})
    w = Window.partitionBy(id_col).orderBy(F.desc(delta_col))
    flagged = both.withColumn("dwh_is_latest", F.when(F.row_number().over(w) == 1, 1).otherwise(0))
    cols = [c for c in child.columns] + ["change_source"]
    return flagged.select(*cols)
