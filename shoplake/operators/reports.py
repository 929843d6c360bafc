"""Reports over purchases: what is bought together, and how reported sales change afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bought_together(items: DataFrame, most: int = 5) -> DataFrame:
    """For every product the ``most`` products that most purchases name beside it, ties by smaller id.

    ``items`` (purchase, product) holds current purchase items; those without a product don't count, and repeated ones
    count once. Each pair is made and counted in one direction only and turned round afterwards, when it is one row.
    """
    named = items.where("product is not null").select("purchase", F.col("product").cast("long").alias("product")).distinct()
    other = named.select("purchase", F.col("product").alias("other"))
    pairs = named.join(other, "purchase").where("product < other").groupBy("product", "other").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.union(pairs.select("other", "product", "n"))
    rank = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("n"), "other"))
    return both.withColumn("rank", rank).where(F.col("rank") <= most).select(
        F.col("product").alias("product_id"), F.col("other").alias("other_id"), "rank", F.col("n").alias("purchases_together"))


def sales_restatements(history: DataFrame) -> DataFrame:
    """Sales of every month as reported at the end of each later or earlier month, and what changed since the report before.

    A report knows each purchase by its newest version so far. Between two reports only purchases with a version in that
    month change, so each month adds what they count now and takes off what they counted before; running sums over the
    months are the reports. The history is thus read once, not once per report.
    """
    month = lambda c: F.to_date(F.trunc(c, "month"))
    versions = history.select("id", month("dwh_delta_date").alias("report_month"), "dwh_delta_date", month("generated_datetime").alias("generated_month"),
                              F.col("total_price").alias("tokens"))
    known = versions.groupBy("id", "report_month").agg(F.max_by(F.struct("generated_month", "tokens"), "dwh_delta_date").alias("now"))
    known = known.withColumn("before", F.lag("now").over(Window.partitionBy("id").orderBy("report_month")))
    first = F.col("before").isNull()
    came = F.struct(F.col("now.generated_month"), F.col("now.tokens"), F.lit(1).alias("count"), F.when(first, F.col("now.tokens")).otherwise(0).alias("new"))
    went = F.struct(F.col("before.generated_month"), (-F.col("before.tokens")).alias("tokens"), F.lit(-1).alias("count"), F.lit(0).cast("long").alias("new"))
    moves = known.select("report_month", F.explode(F.when(first, F.array(came)).otherwise(F.array(came, went))).alias("m")).groupBy(
        "report_month", "m.generated_month").agg(*(F.sum(f"m.{c}").alias(c) for c in ("tokens", "count", "new")))
    # From here on there is a row per pair of months.
    last = versions.agg(F.max("report_month")).scalar()
    grid = moves.groupBy("generated_month").agg(F.min("report_month").alias("since")).select(
        "generated_month", F.explode(F.sequence("since", last, F.expr("interval 1 month"))).alias("report_month"))
    upto = Window.partitionBy("generated_month").orderBy("report_month")
    none = F.lit(0).cast("long")
    rows = grid.join(moves, ["generated_month", "report_month"], "left").select(
        "report_month", "generated_month", F.sum(F.coalesce("tokens", none)).over(upto).alias("total_tokens_spent"),
        F.sum(F.coalesce("count", none)).over(upto).alias("total_transactions_count"), F.coalesce("new", none).alias("new_tokens"),
        F.coalesce("tokens", none).alias("change"))
    return rows.where("total_transactions_count > 0").select(
        "report_month", "generated_month", "total_tokens_spent", "total_transactions_count", "new_tokens", (F.col("change") - F.col("new_tokens")).alias("corrected_tokens"))
