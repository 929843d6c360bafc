"""What customers spend: cohorts by first purchase, and stored lifetime spend against the purchases behind it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def customer_cohorts(history: DataFrame) -> DataFrame:
    """Buyers and tokens of each cohort by months since its users' first purchase.

    Uses the latest version of each purchase; invalid purchases count. A user
    belongs to the month of the earliest purchase. Purchases are summed per
    user and month first, so later steps handle one row for each of those.
    """
    month = F.trunc(F.col("generated_datetime"), "month").alias("month")
    spent = history.where(F.col("dwh_is_latest") == 1).groupBy(F.col("user").alias("user_id"), month).agg(
        F.sum(F.col("total_price").cast("long")).alias("tokens"))
    first = spent.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cohorts = spent.join(first, "user_id").groupBy("cohort_month", since).agg(
        F.count("user_id").alias("buyers"), F.sum("tokens").alias("tokens_spent"))
    sizes = first.groupBy("cohort_month").agg(F.count("user_id").alias("cohort_size"))
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers", "tokens_spent")


def _amount(c: str) -> Column:
    """A stored amount with three decimal places, halves away from zero."""
    return F.col(c).cast("decimal(18,3)")


def _total(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,3)")


def reconcile_spend(users: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Each user's stored lifetime spend next to the sums of the user's checkouts and of the items in them.

    Takes current images. Generated purchases never raised a user's spend and
    are left out; invalid checkouts count. Users without a stored row appear
    when they have a checkout. Items are summed per checkout before the join,
    so a checkout counts once however many items it has.
    """
    checkouts = purchases.where(~F.col("is_auto_generated")).select(
        F.col("id").alias("purchase"), F.col("user").alias("user_id"), _amount("total_price").alias("price"))
    lines = items.groupBy("purchase").agg(F.sum(_amount("price_at_purchase") * F.col("quantity")).alias("lines"))
    spent = checkouts.join(lines, "purchase", "left").groupBy("user_id").agg(
        _total("price").alias("checkout_spend"), _total("lines").alias("items_spend"))
    stored = users.select(F.col("id").alias("user_id"), _amount("total_purchased_amount").alias("stored_spend"))
    zero = F.lit(0).cast("decimal(18,3)")
    out = stored.join(spent, "user_id", "full").select(
        "user_id", "stored_spend", F.coalesce("checkout_spend", zero).alias("checkout_spend"),
        F.coalesce("items_spend", zero).alias("items_spend"))
    return out.withColumn("spend_matches", F.coalesce(F.col("stored_spend") == F.col("checkout_spend"), F.lit(False))) \
              .withColumn("items_match", F.col("checkout_spend") == F.col("items_spend"))
