"""Stored API responses of the shop's extract endpoint, flattened into rows.

A page is a JSON envelope ``{success, error, data: {count, next, previous,
results: [row, ...]}}``. A run is every page of one (entity, run_stamp); one
failed page - bad JSON, ``success`` not true, or a status outside 2xx - voids
the whole run, so a partial extract never reaches the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def page_schema(row_schema: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("data", T.StructType([
            T.StructField("count", T.LongType()),
            T.StructField("next", T.StringType()),
            T.StructField("previous", T.StringType()),
            T.StructField("results", T.ArrayType(row_schema)),
        ])),
    ])


def flatten_pages(responses: DataFrame, entity: str, row_schema: T.StructType) -> DataFrame:
    """Rows of every page of every fully successful run of ``entity``."""
    r = responses.where(F.col("entity") == entity).dropDuplicates(["response_id"])
    # Read as the only element of an array, a body with anything after its object is not valid.
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(page_schema(row_schema)), {"mode": "PERMISSIVE"})
    parsed = r.withColumn("_p", F.when(F.size(whole) == 1, whole[0]))
    ok = (F.coalesce(F.col("_p.success"), F.lit(False))
          & F.col("status_code").between(200, 299)
          & F.col("_p").isNotNull())
    parsed = parsed.withColumn("_ok", ok)
    good_runs = parsed.groupBy("run_stamp").agg(F.bool_and("_ok").alias("_run_ok")).where("_run_ok")
    kept = parsed.join(good_runs, "run_stamp", "left_semi")
    rows = kept.select("run_stamp", "page", F.explode_outer("_p.data.results").alias("_row")).where(
        F.col("_row").isNotNull())
    return rows.select("run_stamp", F.col("page").cast("int"), "_row.*")
