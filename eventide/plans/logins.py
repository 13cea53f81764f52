"""Login jobs: bursts of failed logins and fail, fail, fail sequences.

A failure is a row whose ``event_type`` is exactly ``fail``; ``FAIL``, ``fail `` and null
are other values. Times are epoch milliseconds; ``seq`` breaks ties.

*Bursts* follow the shop's timer rule: every failure sets a timer ``gap`` after the
user's earliest failure within the ``gap`` before it; failures flushed by the same timer
form a group, and a group of two or more raises one alert, its first failure.
*Sequences* are a failure, the very next event also a failure, and the next failure
after that, all within ``within``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import duration_ms
from eventide.operators.patterns import bursts, nearest_target, repeated_sequence
from eventide.sources.tables import read_table

FAIL = "fail"
ALERT_COLUMNS = ["user_id", "ip", "event_type", "event_time", "seq"]


def is_failure():
    return F.col("event_type") == FAIL


def login_bursts(events: DataFrame, gap: str | None = "2 seconds") -> DataFrame:
    """One alert per burst of two or more failures: the burst's first failure.

    ``gap=None`` gives the behaviour on bounded input with no timer firing: one alert per
    user with two or more failures, however far apart.
    """
    gap_ms = duration_ms(gap) if gap is not None else None
    rows = events.select(*ALERT_COLUMNS)
    return bursts(rows, "user_id", is_failure(), gap_ms).select(*ALERT_COLUMNS)


def ip_login_bursts(events: DataFrame, gap: str = "2 seconds") -> DataFrame:
    """Bursts keyed by client IP, to catch one address failing against many accounts."""
    rows = events.where(F.col("ip").isNotNull()).select("ip", "user_id", "event_type", "event_time", "seq")
    found = bursts(rows, "ip", is_failure(), duration_ms(gap))
    return found.select("ip", "user_id", "event_time", "seq")


def login_fail_sequences(events: DataFrame, within: str = "2 seconds") -> DataFrame:
    """Every fail, fail, fail sequence of a user spanning under ``within``."""
    rows = events.select(*ALERT_COLUMNS)
    found = repeated_sequence(rows, "user_id", is_failure(), duration_ms(within))
    return found.select(
        F.col("first.user_id").alias("user_id"), F.col("first.ip").alias("first_ip"),
        F.col("second.ip").alias("second_ip"), F.col("second.event_type").alias("event_type"),
        F.col("first.event_time").alias("first_time"), F.col("first.seq").alias("first_seq"))


def login_alert_summary(events: DataFrame, gap: str = "2 seconds", within: str = "2 seconds") -> DataFrame:
    """Per user, how many burst alerts and sequence matches the two detectors raise."""
    b = login_bursts(events, gap).groupBy("user_id").agg(F.count(F.lit(1)).alias("bursts"))
    s = login_fail_sequences(events, within).groupBy("user_id").agg(F.count(F.lit(1)).alias("sequences"))
    return (b.join(s, "user_id", "full")
            .select("user_id", F.coalesce("bursts", F.lit(0)).alias("bursts"),
                    F.coalesce("sequences", F.lit(0)).alias("sequences")))


def login_takeover_suspects(events: DataFrame, gap: str = "2 seconds", within: str = "10 minutes") -> DataFrame:
    """Bursts of failures followed, within ``within``, by a success from another IP.

    For each burst alert (the burst's first failure), the user's first successful login
    after it in ``(event_time, seq)`` order is looked up; the alert is kept when that
    success comes at most ``within`` later from a known IP other than the alert's. Returns
    ``user_id, burst_time, burst_ip, success_time, success_ip``.
    """
    within_ms = duration_ms(within)
    alerts = login_bursts(events, gap)
    successes = events.where(F.col("event_type") == "success").select("user_id", "ip", "event_time", "seq")
    marked = (alerts.select("user_id", "event_time", "seq", F.lit(True).alias("_alert"))
              .unionByName(successes.select("user_id", "event_time", "seq", F.lit(False).alias("_alert"))))
    found = nearest_target(marked, "user_id", F.col("_alert"), ~F.col("_alert"), "after")
    near = found.where(F.col("target_time").isNotNull() & (F.col("target_time") - F.col("event_time") <= within_ms))
    success_ip = successes.select("user_id", F.col("seq").alias("target_seq"), F.col("ip").alias("success_ip"),
                                  F.col("event_time").alias("success_time")).dropDuplicates(["user_id", "target_seq"])
    burst_ip = alerts.select("user_id", "seq", F.col("ip").alias("burst_ip")).dropDuplicates(["user_id", "seq"])
    return (near.join(success_ip, ["user_id", "target_seq"]).join(burst_ip, ["user_id", "seq"])
            .where(F.col("success_ip").isNotNull() & ~F.col("success_ip").eqNullSafe(F.col("burst_ip")))
            .select("user_id", F.col("event_time").alias("burst_time"), "burst_ip", "success_time", "success_ip"))


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_events")


def run_login_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_bursts(logins(spark, tables_dir))


def run_login_repeat_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_bursts(logins(spark, tables_dir), gap=None)


def run_login_bursts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_bursts(logins(spark, tables_dir), gap="24 hours")


def run_ip_login_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_login_bursts(logins(spark, tables_dir))


def run_login_fail_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_fail_sequences(logins(spark, tables_dir))


def run_login_fail_sequences_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_fail_sequences(logins(spark, tables_dir), within="24 hours")


def run_login_takeover_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_takeover_suspects(logins(spark, tables_dir))


def run_login_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_alert_summary(logins(spark, tables_dir))
