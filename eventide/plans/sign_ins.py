"""Notices of sign-ins from addresses that are new to an account.

The service keeps one table: each account's addresses, with the first sign-in from each and whether
it calls for a notice. A run adds the addresses that are new in it. Addresses and notices are
the same rows, so a run that was cut off or comes twice sends nothing twice and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.landing import table_exists

ADDRESSES = "user_id long, ip string, seq long, event_time long, notice boolean"


def note_sign_ins(logins: DataFrame, table_path: str) -> None:
    """Add the addresses that are new in ``logins``, the events recorded since the last run.

    Sign-ins are successful logins with an IP, in the order they were recorded (``seq``). The first one from
    an IP calls for a notice unless it is the account's very first.
    """
    spark = logins.sparkSession
    first = (logins.where((F.col("event_type") == "success") & F.col("ip").isNotNull()).groupBy("user_id", "ip")
             .agg(F.min(F.struct("seq", "event_time")).alias("sign_in")).select("user_id", "ip", "sign_in.*"))
    seen = first.select("user_id", "seq")
    if table_exists(spark, table_path):
        known = spark.read.schema(ADDRESSES).parquet(table_path)
        seen = seen.unionByName(known.select("user_id", "seq"))
        first = first.join(known.select("user_id", "ip"), ["user_id", "ip"], "left_anti")
    opened = seen.groupBy("user_id").agg(F.min("seq").alias("opened"))
    new = first.join(opened, "user_id").withColumn("notice", F.col("seq") > F.col("opened"))
    new.select("user_id", "ip", "seq", "event_time", "notice").write.mode("append").parquet(table_path)


def sign_in_notices(spark: SparkSession, table_path: str) -> DataFrame:
    """All notices of all runs: ``user_id, ip, event_time, seq``."""
    return spark.read.schema(ADDRESSES).parquet(table_path).where("notice").select("user_id", "ip", "event_time", "seq")
