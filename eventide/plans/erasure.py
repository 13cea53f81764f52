"""Erasing users from the landed behaviour table and its quarantine.

Erased users are kept on a list, a table with the column ``user_id``. Loads that are given the list leave these users
out, so their data does not come back with a reload.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.plans.landing import land_partitioned, table_exists
from eventide.session import checkpoint_root

LISTED = "user_id long"


def erased_users(spark: SparkSession, list_path: str) -> DataFrame:
    """The users on the list; none before the first erasure."""
    return spark.read.schema(LISTED).parquet(list_path) if table_exists(spark, list_path) else spark.createDataFrame([], LISTED)


def _without(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Unparsed lines but those whose first run of digits is the id of one of ``users``."""
    named = F.regexp_extract("line", "[0-9]+", 0).try_cast("bigint")
    return lines.withColumn("user_id", named).join(users, "user_id", "left_anti").select("line")


def land_behavior_lines(lines: DataFrame, table_path: str, quarantine_path: str, list_path: str) -> DataFrame:
    """Land behaviour lines by date, with a quarantine, leaving out users on the list."""
    users = erased_users(lines.sparkSession, list_path)
    rows = ingest.behavior_events(lines, on_error="drop").join(users, "user_id", "left_anti")
    return land_partitioned(rows, table_path, _without(ingest.behavior_rejects(lines), users), quarantine_path)


def erase_users(users: DataFrame, table_path: str, quarantine_path: str, list_path: str) -> None:
    """Put ``users`` (``user_id``) on the list and erase everyone on it from the table and the quarantine.

    Only days that hold such users are written anew. The list comes first and is erased as a whole, so an
    erasure that was cut off is finished by the next one.
    """
    spark = users.sparkSession
    checkpoint_root(spark)
    new = users.select(F.col("user_id").cast("long")).where("user_id IS NOT NULL").distinct()
    new.join(erased_users(spark, list_path), "user_id", "left_anti").write.mode("append").parquet(list_path)
    listed = erased_users(spark, list_path)

    table = spark.read.parquet(table_path)
    days = table.join(listed, "user_id", "left_semi").select("event_date").distinct().checkpoint()
    kept = table.join(days, "event_date", "left_semi").join(listed, "user_id", "left_anti").select(*table.columns).checkpoint()
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table_path)
    # Days on which nobody is left get no row above, which would leave their old files in place.
    nobody = spark.createDataFrame([], table.drop("event_date").schema)
    for day in days.join(kept.select("event_date").distinct(), "event_date", "left_anti").toLocalIterator():
        nobody.write.mode("overwrite").parquet(os.path.join(table_path, f"event_date={day.event_date}"))

    ingest.write_quarantine(_without(spark.read.parquet(quarantine_path), listed).checkpoint(), quarantine_path)
