"""Data-quality audits of the inputs: event-type variants, redelivered events and values.

These answer why a counting or pattern job sees more (or fewer) rows than expected:
variants such as ``FAIL`` or ``PAY`` that the jobs ignore, events recorded twice (same
``seq``) that the detectors count twice, and topic values re-sent by producer retries.
All are single hash aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table


def _tagged(logins: DataFrame, orders: DataFrame) -> DataFrame:
    cols = ["event_type", "event_time", "seq"]
    return (logins.select(F.lit("login_events").alias("table_name"), *cols)
            .unionByName(orders.select(F.lit("order_events").alias("table_name"), *cols)))


def event_type_profile(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows and distinct ``seq`` per table and exact ``event_type`` value (null included)."""
    return (_tagged(logins, orders).groupBy("table_name", "event_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_seq")))


def repeated_events(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Events recorded more than once: ``table_name, seq, copies, event_time``."""
    return (_tagged(logins, orders).groupBy("table_name", "seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("event_time").alias("event_time"))
            .where(F.col("copies") >= 2))


def redelivered_values(messages: DataFrame) -> DataFrame:
    """Message values held at two or more topic positions, byte for byte."""
    return (messages.groupBy("msg_value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_ts").alias("first_ts"))
            .where(F.col("copies") >= 2))


def run_event_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_type_profile(read_table(spark, tables_dir, "login_events"),
                              read_table(spark, tables_dir, "order_events"))


def run_repeated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_events(read_table(spark, tables_dir, "login_events"),
                           read_table(spark, tables_dir, "order_events"))


def run_topic_redelivered_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivered_values(read_table(spark, tables_dir, "behavior_messages"))
