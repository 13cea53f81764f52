"""Payments that the shop must give back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import duration_us, floor_to
from eventide.plans.orders import CREATE, PAY, orders

CANCEL = "cancel"
DAY_S = 86_400


def refunds_due(events: DataFrame, bound: str = "15 minutes") -> DataFrame:
    """One row per payment to give back: ``order_id, seq, pay_time, reason``.

    Only creates, pays and cancels count; an event recorded twice (equal rows) is one. A pay is kept if
    the order's event before it is a create less than ``bound`` earlier, unless the next event after
    it that is no pay is a cancel. The event before any other pay gives the reason: ``unknown`` (there is
    none), ``repeated`` (a pay), ``late`` (a create too long ago) or ``cancelled``.

    An order's events are looked at day by day, and what lies beyond a day comes from one
    summary row per order and day, so that an order with very many events is spread over tasks.
    """
    group = ["order_id", "day"]
    kind, time = F.col("event_type"), F.col("event_time")
    rows = (events.where(kind.isin(CREATE, PAY, CANCEL))
            .select("order_id", floor_to(time, DAY_S).alias("day"), "event_time", "seq", "event_type")
            .repartition(*group).distinct())
    event, no_pay = F.struct("event_type", "event_time"), F.when(kind != PAY, kind)
    # What follows an event is read backwards, as a frame that only grows takes linear time.
    later = Window.partitionBy(*group).orderBy(time.desc(), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    near = (rows.withColumn("before", F.lag(event).over(Window.partitionBy(*group).orderBy("event_time", "seq")))
            .withColumn("after", F.last(no_pay, ignorenulls=True).over(later)))

    place = F.struct("event_time", "seq")
    later_days = Window.partitionBy("order_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(*group).agg(F.max_by(event, place).alias("final"),
                                     F.min_by(kind, F.when(kind != PAY, place)).alias("opening"))
            .select(*group, F.lag("final").over(Window.partitionBy("order_id").orderBy("day")).alias("day_before"),
                    F.last("opening", ignorenulls=True).over(later_days).alias("day_after"))
            .where("day_before IS NOT NULL OR day_after IS NOT NULL"))

    pays = (near.where(kind == PAY).join(days, group, "left")
            .withColumn("before", F.coalesce("before", "day_before")).withColumn("after", F.coalesce("after", "day_after")))
    previous = F.col("before.event_type")
    late = time - F.col("before.event_time") >= duration_us(bound) // 1_000_000
    reason = (F.when(previous.isNull(), "unknown").when(previous == PAY, "repeated").when(previous == CANCEL, "cancelled")
              .when(late, "late").when(F.col("after") == CANCEL, "cancelled"))
    return pays.select("order_id", "seq", time.alias("pay_time"), reason.alias("reason")).where("reason IS NOT NULL")


def run_refunds_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds_due(orders(spark, tables_dir))
