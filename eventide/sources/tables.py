"""Readers of the raw input tables, each with an explicit schema (no inference).

A *tables folder* holds one Parquet table per input, named ``<table>.parquet``:

``behavior_lines``     raw behaviour text lines, ``user_id,item_id,category_id,behavior,epoch_s``
``behavior_messages``  the same lines as message-topic records (partition, offset, value bytes)
``access_log_lines``   raw web access-log lines
``shop_log_lines``     the same kind of lines from the server that takes carts and orders
``login_events``       login attempts, epoch milliseconds
``order_events``       order life-cycle events, epoch seconds
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "behavior_lines": T.StructType([T.StructField("line", T.StringType())]),
    "access_log_lines": T.StructType([T.StructField("line", T.StringType())]),
    "shop_log_lines": T.StructType([T.StructField("line", T.StringType())]),
    "behavior_messages": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]),
    "login_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
