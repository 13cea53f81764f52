"""What users do over time: who comes back, where buyers are lost, and what they left in the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import utc_date
from eventide.plans.common import behaviors


def user_retention(rows: DataFrame) -> DataFrame:
    """For users first active on the same UTC day, how many were active again on each later day.

    Any behaviour makes a user active. One row per cohort and distance with at least one
    user: ``cohort_day, days_after, users``; distance 0 holds the whole cohort. A user's rows
    shrink to their distinct days before the shuffle, so a very busy user costs no more.
    """
    days = rows.groupBy("user_id").agg(F.collect_set(utc_date(F.col("ts"))).alias("days"))
    return (days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
            .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
            .agg(F.count(F.lit(1)).alias("users")))


def item_purchase_funnel(rows: DataFrame) -> DataFrame:
    """Per item, the users who viewed it, then put it in the cart, then bought it.

    Each step counts from the time of the step before it on, however much later. One row per
    viewed item: ``item_id, viewers, carted, bought``.

    Of views and purchases only the first and the last time per user and item matter. The first cart
    after the first view needs all cart times, so these are joined; both sides are
    partitioned by user and item already, and hot ones are split by the adaptive skew join.
    """
    def time_of(behavior: str):
        return F.when(F.col("behavior") == behavior, F.col("ts"))

    pair = ["item_id", "user_id"]
    users = (rows.where(F.col("behavior").isin("pv", "buy")).groupBy(*pair)
             .agg(F.min(time_of("pv")).alias("viewed"), F.max(time_of("buy")).alias("last_buy"))
             .where(F.col("viewed").isNotNull()))
    carts = rows.where(F.col("behavior") == "cart").select(*pair, F.col("ts").alias("cart")).distinct()
    steps = (users.join(carts, pair, "left").groupBy(*pair)
             .agg(F.min(F.when(F.col("cart") >= F.col("viewed"), F.col("cart"))).alias("carted"),
                  F.max("last_buy").alias("last_buy")))
    return steps.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carted"),
                                        F.count_if(F.col("last_buy") >= F.col("carted")).alias("bought"))


def abandoned_carts(rows: DataFrame) -> DataFrame:
    """What users put in the cart and have not bought since: ``user_id, item_id, carted_at``.

    ``carted_at`` is the latest time that the user put the item in the cart; a purchase at that time or later
    takes it off the list. Only two times per user and item go through the shuffle.
    """
    def latest(behavior: str):
        return F.max(F.when(F.col("behavior") == behavior, F.col("ts")))

    return (rows.where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id")
            .agg(latest("cart").alias("carted_at"), latest("buy").alias("bought_at"))
            .where("carted_at IS NOT NULL AND (bought_at IS NULL OR bought_at < carted_at)").drop("bought_at"))


def run_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention(behaviors(spark, tables_dir))


def run_item_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_purchase_funnel(behaviors(spark, tables_dir))


def run_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abandoned_carts(behaviors(spark, tables_dir))
