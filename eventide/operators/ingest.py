"""Ingest of raw lines and topic records into typed rows, with a quarantine.

Each ingest function parses in one ``select`` of JVM expressions (see
:mod:`eventide.functions.parsing`), so the scan, the field cuts and the casts run inside
one whole-stage-codegen span and only the ``line`` column is read.

``on_error`` decides what happens to a line that does not parse:

``"fail"`` (default)  the job stops with an error naming the line;
``"drop"``            the line is left out; :func:`behavior_rejects` and friends return
                      exactly those lines so that they can be written to a quarantine.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import access_log_struct, behavior_struct, utf8_text

log = logging.getLogger(__name__)

BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]
ACCESS_LOG_COLUMNS = ["ip", "user_id", "ts", "method", "url"]


def _check_mode(on_error: str) -> None:
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")


def _keep_valid(df: DataFrame, valid: Column, on_error: str, what: str, text: Column) -> DataFrame:
    _check_mode(on_error)
    if on_error == "drop":
        return df.where(valid)
    message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(text, F.lit("<null>")))
    return df.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(message)))


def _typed(lines: DataFrame, line_col: str, parsed: Column, columns: list[str], on_error: str, what: str) -> DataFrame:
    """The rows of valid lines. Fields are columns of their own, so that those nobody reads are not parsed."""
    fields = lines.select(F.col(line_col).alias("_line"), parsed["valid"].alias("_valid"), *[parsed[c].alias(c) for c in columns])
    return _keep_valid(fields, F.col("_valid"), on_error, what, F.col("_line")).select(*columns)


def behavior_events(lines: DataFrame, line_col: str = "line", on_error: str = "fail") -> DataFrame:
    """Typed behaviour rows: ``user_id, item_id, category_id, behavior, ts``."""
    return _typed(lines, line_col, behavior_struct(F.col(line_col)), BEHAVIOR_COLUMNS, on_error, "behaviour line")


def behavior_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every behaviour line that does not parse, exactly as written."""
    return lines.where(~behavior_struct(F.col(line_col))["valid"]).select(F.col(line_col).alias("line"))


def access_log_events(lines: DataFrame, line_col: str = "line", on_error: str = "fail") -> DataFrame:
    """Typed request rows: ``ip, user_id, ts, method, url``."""
    return _typed(lines, line_col, access_log_struct(F.col(line_col)), ACCESS_LOG_COLUMNS, on_error, "access-log line")


def access_log_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every access-log line that does not parse, exactly as written."""
    return lines.where(~access_log_struct(F.col(line_col))["valid"]).select(F.col(line_col).alias("line"))


def _topic_parsed(records: DataFrame) -> DataFrame:
    text = utf8_text(F.col("value"))
    return records.select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("value").alias("msg_value"),
        text.alias("_text"), behavior_struct(text).alias("p"))


def topic_behavior_events(records: DataFrame, on_error: str = "drop",
                          with_msg_ts: bool = False) -> DataFrame:
    """Typed behaviour rows from topic records (Kafka layout), keeping the topic position.

    A record is usable when its value is valid UTF-8 and a valid behaviour line; keys are
    ignored. A value re-sent under another offset is a row of its own.
    """
    parsed = _topic_parsed(records)
    valid = F.col("_text").isNotNull() & F.col("p.valid")
    kept = _keep_valid(parsed, valid, on_error, "topic record",
                       F.concat_ws(":", F.col("topic_partition").cast("string"),
                                   F.col("msg_offset").cast("string")))
    cols = [F.col("topic_partition"), F.col("msg_offset")]
    if with_msg_ts:
        cols.append(F.col("msg_ts"))
    return kept.select(*cols, *[F.col(f"p.{c}").alias(c) for c in BEHAVIOR_COLUMNS])


def topic_rejects(records: DataFrame) -> DataFrame:
    """Topic records that cannot be used, with their position and raw value."""
    parsed = _topic_parsed(records)
    bad = F.col("_text").isNull() | ~F.col("p.valid")
    reason = (F.when(F.col("_text").isNull(), F.lit("invalid utf-8"))
              .when(F.length("_text") == 0, F.lit("empty value")).otherwise(F.lit("invalid line")))
    return parsed.where(bad).select("topic_partition", "msg_offset", "msg_ts", "msg_value",
                                    reason.alias("reason"))


def write_quarantine(rejects: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write rejected input to ``path`` (Parquet) and return how many rows it holds.

    The count is also written beside it, to ``<path>_count`` (JSON), for monitoring.
    """
    spark = rejects.sparkSession
    rejects.write.mode(mode).parquet(path)
    count = spark.read.parquet(path).count()
    spark.createDataFrame([(path, count)], "quarantine string, rows long").coalesce(1) \
        .write.mode("overwrite").json(path.rstrip("/") + "_count")
    if count:
        log.warning("quarantined %d rows at %s", count, path)
    return count
