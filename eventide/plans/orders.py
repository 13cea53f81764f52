"""Order jobs: was each order creation paid within the bound, or did it time out?

A create is a row whose ``event_type`` is exactly ``create``, a pay exactly ``pay``; other
values (``modify``, ``cancel``, ``PAY``, null) are skipped. Times are epoch seconds and
``seq`` breaks ties. Each create's *first pay* is the first pay of the same order after
it; the create succeeds if that pay comes strictly less than the bound after it. One pay
completes every earlier open create of its order; a pay with no create before it is
ignored by the outcome job and reported by :func:`unmatched_pays`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timefmt import duration_us
from eventide.operators.patterns import nearest_target
from eventide.session import work_dir
from eventide.sources.tables import read_table

CREATE = "create"
PAY = "pay"
OUTCOME_COLUMNS = ["order_id", "status", "create_time", "deadline", "seq"]
OUTCOME_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("create_time", T.LongType()),
                               T.StructField("deadline", T.LongType()), T.StructField("seq", T.LongType()),
                               T.StructField("status", T.StringType())])
HOUR_S = 3600


def _bound_s(bound: str) -> int:
    us = duration_us(bound)
    if us % 1_000_000:
        raise ValueError("the bound must be a whole number of seconds")
    return us // 1_000_000


def creates_with_first_pay(events: DataFrame) -> DataFrame:
    """Every create row with its first later pay: ``order_id, create_time, seq, pay_time``."""
    rows = events.select("order_id", "event_type", "event_time", "seq")
    found = nearest_target(rows, "order_id", F.col("event_type") == CREATE, F.col("event_type") == PAY,
                           "after", bucket=HOUR_S)
    return found.select("order_id", F.col("event_time").alias("create_time"), "seq",
                        F.col("target_time").alias("pay_time"))


def outcomes_with_moment(events: DataFrame, bound: str = "15 minutes") -> DataFrame:
    """Order outcomes plus ``known_at``: the pay's time for a success, else the deadline."""
    b = _bound_s(bound)
    paired = creates_with_first_pay(events)
    deadline = F.col("create_time") + b
    in_time = F.col("pay_time").isNotNull() & (F.col("pay_time") - F.col("create_time") < b)
    return paired.select("order_id", F.when(in_time, "success").otherwise("timeout").alias("status"), "create_time",
                         deadline.alias("deadline"), "seq", F.when(in_time, F.col("pay_time")).otherwise(deadline).alias("known_at"))


def order_outcomes(events: DataFrame, bound: str = "15 minutes") -> DataFrame:
    """One row per create: ``order_id, status, create_time, deadline, seq``."""
    return outcomes_with_moment(events, bound).select(*OUTCOME_COLUMNS)


def order_timeouts(events: DataFrame, bound: str = "15 minutes") -> DataFrame:
    """Only the creations not paid within the bound (the side output)."""
    return (order_outcomes(events, bound).where(F.col("status") == "timeout")
            .select("order_id", "create_time", "deadline", "seq"))


def write_outcomes(outcomes: DataFrame, folder: str) -> tuple[str, str]:
    """Write successes and timeouts to two separate outputs in one pass over the input.

    The outputs are ``folder/status=success`` and ``folder/status=timeout``. Both are replaced
    whole, also when one of them gets no row, so an order paid late leaves the timeouts.
    """
    outcomes.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status").parquet(folder)
    return os.path.join(folder, "status=success"), os.path.join(folder, "status=timeout")


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(folder).select(*OUTCOME_COLUMNS)


def order_pay_latency(events: DataFrame, bound: str = "15 minutes") -> DataFrame:
    """For every create paid within the bound, how long the payment took."""
    b = _bound_s(bound)
    paired = creates_with_first_pay(events)
    latency = F.col("pay_time") - F.col("create_time")
    return (paired.where(F.col("pay_time").isNotNull() & (latency < b))
            .select("order_id", "seq", "create_time", "pay_time", latency.alias("latency_s")))


def late_paid_orders(events: DataFrame, bound: str = "15 minutes") -> DataFrame:
    """Creations that timed out under the bound but were paid later, with the delay."""
    b = _bound_s(bound)
    paired = creates_with_first_pay(events)
    delay = F.col("pay_time") - F.col("create_time")
    return (paired.where(F.col("pay_time").isNotNull() & (delay >= b))
            .select("order_id", "seq", "create_time", "pay_time", delay.alias("delay_s")))


def order_timeout_rate(events: DataFrame, bound: str = "15 minutes") -> DataFrame:
    """Per UTC hour of creation: creates, timeouts and the timeout share."""
    out = order_outcomes(events, bound)
    hour = F.timestamp_seconds(F.col("create_time") - F.pmod("create_time", F.lit(HOUR_S)))
    return (out.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("creates"),
                 F.count(F.when(F.col("status") == "timeout", 1)).alias("timeouts"))
            .select("hour_start", "creates", "timeouts",
                    (F.col("timeouts") / F.col("creates")).alias("timeout_share")))


def pay_latency_quantiles(events: DataFrame, bound: str = "15 minutes", accuracy: int = 10000) -> DataFrame:
    """Per UTC hour of creation: how many creates were paid in time, and the median,
    90th and 99th percentile of their payment latency in seconds.

    Percentiles come from mergeable quantile summaries built with partial aggregation;
    their rank error is at most ``1 / accuracy``.
    """
    paid = order_pay_latency(events, bound)
    hour = F.timestamp_seconds(F.col("create_time") - F.pmod("create_time", F.lit(HOUR_S)))
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    return (paid.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("paid"), q.alias("q"))
            .select("hour_start", "paid", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                    F.col("q")[2].alias("p99_s")))


def unmatched_pays(events: DataFrame) -> DataFrame:
    """Pays with no create of the same order before them."""
    rows = events.select("order_id", "event_type", "event_time", "seq")
    found = nearest_target(rows, "order_id", F.col("event_type") == PAY, F.col("event_type") == CREATE,
                           "before", bucket=HOUR_S)
    return found.where(F.col("target_time").isNull()).select("order_id", "event_time", "seq")


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def run_order_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes written to a success output and a timeout output, read back together."""
    folder = os.path.join(work_dir(spark, "order-outcomes"), "outcomes")
    write_outcomes(order_outcomes(orders(spark, tables_dir)), folder)
    return read_outcomes(spark, folder)


def run_order_outcomes_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_outcomes(orders(spark, tables_dir), bound="24 hours")


def run_order_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeout output, written apart from the successes."""
    folder = os.path.join(work_dir(spark, "order-outcomes"), "outcomes")
    write_outcomes(order_outcomes(orders(spark, tables_dir)), folder)
    return read_outcomes(spark, folder).where(F.col("status") == "timeout").select(
        "order_id", "create_time", "deadline", "seq")


def run_order_pay_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_pay_latency(orders(spark, tables_dir))


def run_late_paid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_paid_orders(orders(spark, tables_dir))


def run_order_timeout_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_timeout_rate(orders(spark, tables_dir))


def run_pay_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay_latency_quantiles(orders(spark, tables_dir))


def run_unmatched_pays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_pays(orders(spark, tables_dir))
