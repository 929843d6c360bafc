"""Daily and monthly sales series over the latest purchase versions.

The series aggregate first (partial aggregation map-side, one shuffle by
period) and only then run their ordered windows, over one row per period.
With ``keys`` the windows are partitioned by series; without, the single
series is small enough for one task because it has one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import calendar_features, percent_change
from shoplake.operators.joins import point_in_time_join


def period_totals(history: DataFrame, grain: str = "day", keys: Sequence[str] = ()) -> DataFrame:
    """Tokens spent and purchase count per day or month of business time.

    Uses the latest version of each purchase; invalid purchases count.
    """
    latest = history.where(F.col("dwh_is_latest") == 1)
    if grain == "day":
        period = F.col("generated_date").alias("generated_day")
    elif grain == "month":
        period = F.trunc(F.col("generated_datetime"), "month").alias("generated_month")
    else:
        raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
    return latest.groupBy(*keys, period).agg(
        F.sum(F.col("total_price").cast("long")).alias("total_tokens_spent"),
        F.count(F.lit(1)).alias("total_transactions_count"),
    )


def previous_period(order: str, value: str, keys: Sequence[str] = ()):
    """Value of the previous existing row; NULL on the first."""
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(order))


def trailing_sums(order: str, value: str, sizes: Sequence[int] = (7, 14, 30), keys: Sequence[str] = ()):
    """Sums of the previous N rows, excluding the current one; NULL on the first row."""
    base = Window.partitionBy(*keys).orderBy(order)
    return [F.sum(value).over(base.rowsBetween(-n, -1)).alias(f"last_{n}_days_sales") for n in sizes]


def daily_sales(history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Daily series with calendar fields, the previous day's and trailing row sums."""
    return daily_series(period_totals(history, "day", keys), keys)


def daily_series(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The daily series from per-day totals (``generated_day``, tokens, count)."""
    return totals.select(
        *keys,
        "generated_day",
        *calendar_features("generated_day"),
        "total_tokens_spent",
        previous_period("generated_day", "total_tokens_spent", keys).alias("last_day_sales"),
        *trailing_sums("generated_day", "total_tokens_spent", keys=keys),
        "total_transactions_count",
    )


def monthly_sales(history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Monthly series with the previous month's total and the percent change."""
    totals = period_totals(history, "month", keys)
    prev = previous_period("generated_month", "total_tokens_spent", keys)
    return totals.select(
        *keys,
        "generated_month",
        "total_tokens_spent",
        prev.alias("previous_month_tokens_spent"),
        percent_change(F.col("total_tokens_spent"), prev).alias("tokens_spent_percentage_change"),
        "total_transactions_count",
    )


def latest_periods(daily: DataFrame, n: int = 30, keys: Sequence[str] = (), order: str = "generated_day") -> DataFrame:
    """The ``n`` newest rows of each series (a window group limit, so only n rows per series move)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order))
    return daily.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def category_daily_sales(fact: DataFrame, purchases: DataFrame) -> DataFrame:
    """Daily item sales per category, with each item counted in the category its product had at purchase time.

    ``fact`` is the point-in-time purchase fact over latest versions and
    ``purchases`` the purchase history; the business day is the purchase's.
    Tokens are line totals (unit price x quantity); transactions are
    distinct purchases. Trailing sums run per category over its existing days.
    """
    days = purchases.where(F.col("dwh_is_latest") == 1).select(
        F.col("id").alias("purchase_id"), F.col("generated_date").alias("generated_day"))
    lines = fact.join(days, "purchase_id", "inner")
    totals = lines.groupBy("category_id", "generated_day").agg(
        F.sum(F.col("price_at_purchase") * F.col("quantity")).alias("total_tokens_spent"),
        F.countDistinct("purchase_id").alias("total_transactions_count"),
    )
    return daily_series(totals, ["category_id"])


def category_sales(fact: DataFrame, tops: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly tokens and items per top-level category, each item in the branch its product was in when it was bought.

    ``fact`` is the point-in-time purchase fact over latest versions, ``tops`` the top of each category over time and
    ``categories`` the category dimension, whose latest titles are shown. Items without a category, or whose category has
    no top, form a row of their own, so a month's rows add up to all its items.
    """
    placed = point_in_time_join(fact, tops, "category_id", "created_date", {"top_id": "top"}, valid_from="valid_from", valid_to="valid_to")
    totals = placed.groupBy(F.to_date(F.trunc("generated_datetime", "month")).alias("generated_month"), F.col("top").alias("category_id")).agg(
        F.sum(F.col("price_at_purchase") * F.col("quantity")).cast("decimal(18,3)").alias("tokens_spent"), F.count(F.lit(1)).alias("items_count"))
    titles = categories.where("dwh_is_latest = 1").select(F.col("id").alias("category_id"), F.col("title").alias("category_title"))
    return totals.join(titles, "category_id", "left").select("generated_month", "category_id", "category_title", "tokens_spent", "items_count")
