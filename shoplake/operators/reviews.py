"""Reviews per product: how ratings spread, and which comments are unusually short or long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comment_outliers(reviews: DataFrame) -> DataFrame:
    """Reviews whose comment length lies over 1.5 quartile distances outside the quartiles of their product.

    NULL and empty comments do not count. The quartiles come from a grouped
    aggregate that counts equal lengths, so a much-reviewed product is combined
    before the shuffle. Adds ``comment_length`` and ``outlier``, short or long.
    """
    given = reviews.where(F.length("comment") > 0).withColumn("comment_length", F.length("comment"))
    quartiles = given.groupBy("product_id").agg(F.percentile("comment_length", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    outlier = (F.when(F.col("comment_length") < low - 1.5 * (high - low), "short")
               .when(F.col("comment_length") > high + 1.5 * (high - low), "long"))
    return given.join(quartiles, "product_id").withColumn("outlier", outlier).where("outlier is not null").select(
        "id", "product_id", "rating", "comment", "comment_length", "outlier")


def review_quality(reviews: DataFrame, outliers: DataFrame) -> DataFrame:
    """One row per reviewed product: reviews by rating, unrated ones, and its short and long ``outliers``."""
    stars = [F.count_if(F.col("rating") == n).alias(f"stars_{n}") for n in range(6)]
    ratings = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), *stars, F.count_if(F.col("rating").isNull()).alias("unrated"))
    kinds = ("short", "long")
    unusual = outliers.groupBy("product_id").agg(*[F.count_if(F.col("outlier") == k).alias(f"{k}_outliers") for k in kinds])
    return ratings.join(unusual, "product_id", "left").fillna(0, [f"{k}_outliers" for k in kinds])
