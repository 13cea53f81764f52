"""The status history of orders: a table of periods that each run of new events is merged into.

An order's events, by ``(event_time, seq)``, cut its life into periods: an event starts one if
its status differs from that of the event before it. Every event stays in the table, also one
that starts no period, because a later run may bring an event that belongs before it and make it
start one. So the table depends on the events alone, not on how they came.

A run looks at the orders that it has events of, computes their periods anew, and rewrites only the
days that hold a row which changed. A run that was cut off is repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.landing import merge_by_key, read_merged, table_exists
from eventide.session import checkpoint_root

DAY_S = 86_400
EVENT = ["order_id", "seq", "status", "valid_from"]
STATE = [*EVENT, "starts", "valid_to"]
PERIODS = "order_id long, seq long, status string, valid_from long, starts boolean, valid_to long"


def status_periods(events: DataFrame) -> DataFrame:
    """``order_id, seq, status, valid_from`` of every event, with ``starts`` and ``valid_to``.

    ``starts`` tells whether the event starts a period, ``valid_to`` is the start of the order's next one,
    null for the last. An order's events are partitioned by day, and what lies beyond a day comes
    from one summary row per order and day, so an order with very many events is spread over tasks.
    """
    day = F.floor(F.col("valid_from") / DAY_S)
    own = Window.partitionBy("order_id", "day").orderBy("valid_from", "seq")
    rows = events.select(*EVENT, day.alias("day")).withColumn("before", F.lag("status").over(own))
    days = Window.partitionBy("order_id").orderBy("day")

    last = (rows.groupBy("order_id", "day").agg(F.max_by("status", F.struct("valid_from", "seq")).alias("last"))
            .select("order_id", "day", F.lag("last").over(days).alias("day_before")))
    rows = rows.join(last, ["order_id", "day"]).withColumn("starts", ~F.coalesce("before", "day_before").eqNullSafe(F.col("status")))

    start = F.when(F.col("starts"), F.col("valid_from"))
    # What comes later is read backwards, as a frame that only grows takes linear time.
    back = Window.partitionBy("order_id", "day").orderBy(F.desc("valid_from"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next", F.last(start, ignorenulls=True).over(back))
    later = Window.partitionBy("order_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("order_id", "day").agg(F.min(start).alias("first"))
             .select("order_id", "day", F.last("first", ignorenulls=True).over(later).alias("day_after")))
    return rows.join(first, ["order_id", "day"]).select(*EVENT, "starts", F.coalesce("next", "day_after").alias("valid_to"))


def merge_status_history(events: DataFrame, table_path: str) -> None:
    """Merge order events into the table of periods at ``table_path``, which the first run makes.

    Events with equal ``seq`` are one event, in one run or in several. Events without a type are skipped.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    fresh = (events.where(F.col("event_type").isNotNull())
             .select("order_id", "seq", F.col("event_type").alias("status"), F.col("event_time").alias("valid_from"))
             .dropDuplicates(["seq"]))
    if table_exists(spark, table_path):
        stored = read_merged(spark, table_path).select(*STATE)
        known = stored.join(fresh.select("order_id").distinct(), "order_id", "left_semi")
        new = fresh.join(known.select("seq"), "seq", "left_anti").select(*EVENT)
        periods = status_periods(known.select(*EVENT).unionByName(new))
        was = known.select(F.col("seq").alias("known_seq"), F.struct("starts", "valid_to").alias("was"))
        same = F.col("was").eqNullSafe(F.struct("starts", "valid_to"))
        changed = periods.join(was, F.col("seq") == F.col("known_seq"), "left").where(~same).select(*STATE)
    else:
        changed = status_periods(fresh)
    changed = changed.checkpoint()
    if not changed.isEmpty():
        merge_by_key(changed, table_path, part=F.date_from_unix_date(F.floor(F.col("valid_from") / DAY_S).cast("int")))


def status_history(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per period: ``order_id, seq, status, valid_from, valid_to, is_current``."""
    rows = read_merged(spark, table_path) if table_exists(spark, table_path) else spark.createDataFrame([], PERIODS)
    return rows.where("starts").select(
        *EVENT, "valid_to", F.col("valid_to").isNull().alias("is_current"))
