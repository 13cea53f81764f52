"""Jobs over the behaviour topic: decoding records, and hot items fed by the topic.

Records carry Kafka's layout (see :mod:`eventide.sources.topic`). A record is usable when
its value is valid UTF-8 and a valid behaviour line; the key is ignored, and a value re-sent
under another offset counts again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.report import ITEMS_FROM_TOPIC
from eventide.operators.ingest import topic_behavior_events, topic_rejects, write_quarantine
from eventide.operators.running import over_earlier
from eventide.operators.windows import ranking_report
from eventide.plans.items import hot_items
from eventide.session import work_dir
from eventide.sources.tables import read_table
from eventide.sources.topic import DEFAULT_TOPIC, from_exported_records

SECOND_US = 1_000_000
DAY_US = 86_400 * SECOND_US


def exported_records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Records of ``topic``, or of all topics, in the exported ``behavior_messages`` table, in Kafka's layout."""
    records = from_exported_records(read_table(spark, tables_dir, "behavior_messages"))
    return records if topic is None else records.where(F.col("topic") == topic)


def decode_behavior_records(records: DataFrame) -> DataFrame:
    """Typed rows with their position: ``topic_partition, msg_offset, user_id, ... ts``."""
    return topic_behavior_events(records, on_error="drop")


def hot_items_from_records(records: DataFrame, n: int = 3) -> DataFrame:
    """Hot items (top ``n`` per 1-hour window every 5 minutes) over topic records."""
    return hot_items(topic_behavior_events(records, on_error="drop"), n=n)


def topic_lateness(records: DataFrame) -> DataFrame:
    """How many records come how late, to choose a watermark delay: ``late_s, records, lost``.

    A record's lateness is how many seconds its event lies behind the latest event of all records appended before it,
    in any partition; at least 0. ``lost`` counts the records that a delay of ``late_s`` seconds
    would leave behind.
    """
    seen = (topic_behavior_events(records, with_msg_ts=True)
            .groupBy(F.unix_micros("msg_ts").alias("appended"), F.unix_seconds("ts").alias("event_s"))
            .agg(F.count(F.lit(1)).alias("records")))
    behind = over_earlier(seen, "appended", "event_s", "max", blocks=(SECOND_US, DAY_US))
    late = F.greatest(F.coalesce(F.col("earlier") - F.col("event_s"), F.lit(0)), F.lit(0))
    counts = behind.groupBy((-late).alias("early_s")).agg(F.sum("records").alias("records"))
    return (over_earlier(counts, "early_s", "records", "sum", blocks=(3600, 3600 * 24 * 365))
            .select((-F.col("early_s")).alias("late_s"), "records", F.coalesce("earlier", F.lit(0)).alias("lost")))


def run_behavior_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records; undecodable ones go to a quarantine folder with their position."""
    records = exported_records(spark, tables_dir)
    write_quarantine(topic_rejects(records), os.path.join(work_dir(spark, "topic-quarantine"), "rejects"))
    return decode_behavior_records(records)


def run_hot_items_from_topic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text of the topic-fed hot-items job over the whole topic."""
    ranked = hot_items_from_records(exported_records(spark, tables_dir, DEFAULT_TOPIC))
    return ranking_report(ranked, "item_id", ITEMS_FROM_TOPIC)


def run_topic_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_lateness(exported_records(spark, tables_dir))
