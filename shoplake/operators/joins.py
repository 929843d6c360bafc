"""Point-in-time (as-of interval) join of facts to a versioned dimension.

A fact at time ``t`` takes the dimension version with ``from <= t < to``, so a
time exactly on a boundary takes the newer version. Joining on the key alone
pairs every fact of a key with every version of it, which explodes for a hot
key with many versions. Instead each version is copied into those calendar
quarters of its interval in which facts occur, and facts join on ``(key, quarter)``
with the interval as a residual filter. A hot key then spreads over as many
join keys as it has quarters, each fact meets only the versions of its quarter, and
a fact dated centuries away adds one quarter, not all those between. Shorter spans
would copy versions that hold for years too often. A dimension
that Spark expects to be small needs none of this: it is sent to all tasks as it
is, and the facts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quarter_number(at) -> Column:
    """Quarters since year 0, a whole number that does not depend on the session time zone."""
    return F.year(at) * 4 + F.quarter(at)


def occurring_quarters(df: DataFrame, at: str) -> Column:
    """The distinct quarters of ``df[at]`` as one scalar subquery, reusable by several joins.

    The set is small whatever the data: the calendar of years 1 to 9999 has about 40,000 quarters.
    """
    return df.agg(F.collect_set(quarter_number(at))).scalar()


def is_small(df: DataFrame) -> bool:
    """Whether Spark's own estimate of ``df`` is within the session's limit for broadcasts."""
    spark = df.sparkSession
    limit = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit


def point_in_time_join(facts: DataFrame, dim: DataFrame, fact_key: str, at: str,
                       dim_cols: dict[str, str], dim_key: str = "id",
                       valid_from: str = "dwh_effective_from", valid_to: str = "dwh_effective_to",
                       quarters: Column | None = None) -> DataFrame:
    """Left join each fact to the version valid at ``facts[at]``.

    ``dim_cols`` maps dimension columns to output names. Facts with a NULL
    key or time, or with no valid version, keep NULLs in those columns.
    ``quarters`` holds the quarters of the facts (more do no harm); by default
    they are read from ``facts``.
    """
    d = dim.select(
        F.col(dim_key).alias("_d_key"),
        F.col(valid_from).alias("_d_from"),
        F.col(valid_to).alias("_d_to"),
        *[F.col(src).alias(f"_d_{dst}") for src, dst in dim_cols.items()],
    )
    valid = (F.col(fact_key) == F.col("_d_key")) & (F.col("_d_from") <= F.col(at)) & (F.col(at) < F.col("_d_to"))
    found = [F.col(f"_d_{dst}").alias(dst) for dst in dim_cols.values()]
    if is_small(d):
        return facts.join(F.broadcast(d), valid, "left").select(*facts.columns, *found)
    present = quarters if quarters is not None else occurring_quarters(facts, at)
    d = d.select("*", F.explode(present).alias("_d_quarter")).where(
        F.col("_d_quarter").between(quarter_number("_d_from"), quarter_number("_d_to")))
    # Spark sizes a broadcast from before the copies into quarters, so this side is always shuffled.
    joined = facts.withColumn("_f_quarter", quarter_number(at)).join(
        d.hint("merge"),
        valid & (F.col("_f_quarter") == F.col("_d_quarter")),
        "left",
    )
    return joined.select(*facts.columns, *found)
