"""Message-topic source and publisher (Kafka wire format).

A topic frame has Kafka's columns: ``topic``, ``partition``, ``offset``, ``timestamp``,
``key`` and ``value`` (binary). :func:`read_topic` gets it from a broker; topic records that
were exported to a table use ``topic_partition``, ``msg_offset``, ``msg_ts``, ``msg_key``
and ``msg_value`` and are renamed by :func:`from_exported_records`. Either way the decoding
in :mod:`eventide.operators.ingest` sees the same layout.

Spark keeps consumer offsets in the query checkpoint, so no consumer group or offset-reset
property is passed to the broker; ``starting_offsets`` applies only when no checkpoint exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "hotitems"


def kafka_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                  starting_offsets: str = "latest", extra: dict | None = None) -> dict:
    """Reader options for a topic subscription; ``starting_offsets`` is latest by default."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
               starting_offsets: str = "latest", streaming: bool = True,
               extra: dict | None = None) -> DataFrame:
    """Records of a topic, as a stream by default (needs the spark-sql-kafka connector)."""
    opts = kafka_options(bootstrap_servers, topic, starting_offsets, extra)
    if not streaming and starting_offsets == "latest":
        opts["startingOffsets"] = "earliest"
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**opts).load()


def from_exported_records(records: DataFrame) -> DataFrame:
    """Rename an exported table of topic records to Kafka's column names."""
    return records.select(
        F.col("topic"),
        F.col("topic_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("msg_ts").alias("timestamp"),
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
    )


def lines_as_messages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One keyless message per line, the line's exact text as the UTF-8 value."""
    return lines.select(F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col(line_col), "UTF-8").alias("value"))


def publish_lines(lines: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                  line_col: str = "line", checkpoint: str | None = None):
    """Send every line, valid or not, as one keyless message to ``topic``.

    A batch frame is written once; a streaming frame becomes a query that needs a
    ``checkpoint`` folder. Messages carry no key, so their order across partitions is free.
    """
    msgs = lines_as_messages(lines, line_col)
    if lines.isStreaming:
        return (msgs.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).start())
    (msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
    return None
