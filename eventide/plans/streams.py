"""Streaming jobs: the rankings, detectors and landing jobs on Structured Streaming.

Each ``*_job`` function takes any streaming source in the right layout (files, a live
topic) and a job folder. It starts the job there, or goes on with the one that an earlier
process left, and passes further arguments, such as ``trigger``, to
:meth:`eventide.streaming.bounded.StreamJob.start`. Results are written by exactly-once
per-batch sinks into the job's folder.

The ``*_stream`` functions run these jobs over a whole input table in a new folder, then
signal end of input so that the last windows and timers close, and return the results.

Window rankings are two steps: the counts of a window are put together once, from pane
counts in the job's folder, when event time passes its end, and each micro-batch then ranks
the windows it closed with the batch top-N operator.

``restart=True`` stops a job after its first micro-batch and resumes it from the
checkpoint, which is how a job survives a driver restart or a redeploy.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.report import ReportStyle
from eventide.functions.timefmt import duration_ms, duration_us, floor_to
from eventide.operators.ingest import (access_log_events, behavior_events, topic_behavior_events,
                                       topic_rejects)
from eventide.operators.windows import ranking_report, sliding_counts, top_n
from eventide.operators.patterns import bursts
from eventide.plans.landing import merge_by_key
from eventide.plans.logins import ALERT_COLUMNS, is_failure, login_fail_sequences
from eventide.plans.orders import CREATE, PAY, outcomes_with_moment
from eventide.session import work_dir
from eventide.sources.tables import SCHEMAS, read_table, table_path
from eventide.sources.text import print_reports
from eventide.sources.topic import DEFAULT_TOPIC, from_exported_records
from eventide.streaming.bounded import END_OF_INPUT_MS, END_OF_INPUT_S, StreamJob, run_to_end, streamable_path
from eventide.streaming.panes import closed_windows
from eventide.streaming.settled import settled_results
from eventide.streaming.sinks import (batch_folder, changes_per_batch, per_batch, read_batches, read_newest,
                                      split_per_batch, write_batch)

# End-of-input rows: valid events with the far-future time, of a type no job counts.
BEHAVIOR_END_LINE = f"0,0,0,end-of-input,{END_OF_INPUT_S}"
BEHAVIOR_END_ROW = {"line": BEHAVIOR_END_LINE}
BEHAVIOR_END_RECORD = {"topic": DEFAULT_TOPIC, "value": BEHAVIOR_END_LINE.encode("utf-8")}
ACCESS_LOG_END_ROW = {"line": "0.0.0.0 - - 31/12/9999:23:59:59 +0000 END /end-of-input"}
LOGIN_END_ROW = {"user_id": 0, "event_type": "end-of-input", "event_time": END_OF_INPUT_MS, "seq": -1}
ORDER_END_ROW = {"order_id": 0, "event_type": "end-of-input", "event_time": END_OF_INPUT_S, "seq": -1}

RANKED = {
    "item_id": T.StructType([T.StructField("window_end", T.TimestampType()), T.StructField("rank", T.IntegerType()),
                             T.StructField("item_id", T.LongType()), T.StructField("cnt", T.LongType())]),
    "url": T.StructType([T.StructField("window_end", T.TimestampType()), T.StructField("rank", T.IntegerType()),
                         T.StructField("url", T.StringType()), T.StructField("cnt", T.LongType())]),
}


ALERT_SCHEMA = "user_id long, ip string, event_type string, event_time long, seq long"
SEQUENCE_SCHEMA = ("user_id long, first_ip string, second_ip string, event_type string, first_time long, "
                   "first_seq long")
OUTCOME_SCHEMA = "order_id long, status string, create_time long, deadline long, seq long"
COUNT_SCHEMA = "window_end timestamp, item_id long, cnt long"


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(streamable_path(spark, table_path(tables_dir, name)))


def ranked_windows(job: StreamJob, key: str) -> DataFrame:
    """All rows that a ranking job has written to its folder so far."""
    return read_batches(job.spark, job.output("ranked"), RANKED[key])


def ranked_window_job(job: StreamJob, rows: DataFrame, key: str, where, n: int, size: str, slide: str,
                      delay: str, style: ReportStyle | None = None, **start) -> StreamJob:
    """Rank the windows of a stream of typed rows as they close; with a ``style``, print their reports."""
    out, schema = job.output("ranked"), RANKED[key]
    write = per_batch(out, lambda b: top_n(b, "window_end", key, n).select(*schema.fieldNames()))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if style is not None:
            ranked = job.spark.read.schema(schema).parquet(batch_folder(out, batch_id))
            print_reports(ranking_report(ranked, key, style))

    job.start(rows, closed_windows(job.spark, job.root, key, where, size, slide, delay, sink, best=n), **start)
    return job


def hot_items_job(lines: DataFrame, folder: str, n: int = 3, size: str = "1 hour", slide: str = "5 minutes",
                  **start) -> StreamJob:
    """Hot items over a stream of behaviour lines; ascending event time assumed."""
    job = StreamJob(lines.sparkSession, folder)
    rows = behavior_events(job.with_control(lines), on_error="drop")
    return ranked_window_job(job, rows, "item_id", F.col("behavior") == "pv", n, size, slide, "0 seconds", **start)


def hot_urls_job(lines: DataFrame, folder: str, n: int = 5, size: str = "1 minute", slide: str = "5 seconds",
                 disorder: str = "10 seconds", **start) -> StreamJob:
    """Hot URLs over a stream of access-log lines, allowing ``disorder``."""
    job = StreamJob(lines.sparkSession, folder)
    rows = access_log_events(job.with_control(lines), on_error="drop")
    return ranked_window_job(job, rows, "url", F.col("method") == "GET", n, size, slide, disorder, **start)


def hot_items_topic_job(records: DataFrame, folder: str, n: int = 3, size: str = "1 hour", slide: str = "5 minutes",
                        style: ReportStyle | None = None, **start) -> StreamJob:
    """Hot items over a stream of topic records in Kafka's layout, such as a live subscription.

    Unusable records go to a quarantine, ``rejects`` among the outputs, with their position.
    """
    job = StreamJob(records.sparkSession, folder)
    job.part("reject-job").start(topic_rejects(records), per_batch(job.output("rejects")), **start)
    rows = topic_behavior_events(job.with_control(records), on_error="drop")
    return ranked_window_job(job, rows, "item_id", F.col("behavior") == "pv", n, size, slide, "0 seconds", style,
                             **start)


def hot_items_stream(spark: SparkSession, tables_dir: str, restart: bool = False,
                     max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Hot items over the whole table of behaviour lines, arriving as a stream."""
    lines = table_stream(spark, tables_dir, "behavior_lines", max_files_per_trigger)
    start = partial(hot_items_job, lines, work_dir(spark, "hot-items-stream"), **options)
    return ranked_windows(run_to_end(start, lines, BEHAVIOR_END_ROW, restart), "item_id")


def hot_urls_stream(spark: SparkSession, tables_dir: str, restart: bool = False,
                    max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Hot URLs over the whole table of access-log lines, arriving as a stream."""
    lines = table_stream(spark, tables_dir, "access_log_lines", max_files_per_trigger)
    start = partial(hot_urls_job, lines, work_dir(spark, "hot-urls-stream"), **options)
    return ranked_windows(run_to_end(start, lines, ACCESS_LOG_END_ROW, restart), "url")


def hot_items_from_topic(spark: SparkSession, tables_dir: str, restart: bool = False,
                         topic: str = DEFAULT_TOPIC, **options) -> DataFrame:
    """Hot items over all records of ``topic`` in an exported topic table, replayed as a stream."""
    records = from_exported_records(table_stream(spark, tables_dir, "behavior_messages")).where(F.col("topic") == topic)
    start = partial(hot_items_topic_job, records, work_dir(spark, "hot-items-topic"), **options)
    return ranked_windows(run_to_end(start, records, BEHAVIOR_END_RECORD, restart), "item_id")


TOPIC_ROWS = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
                           T.StructField("msg_ts", T.TimestampType()), T.StructField("user_id", T.LongType()),
                           T.StructField("item_id", T.LongType()), T.StructField("category_id", T.IntegerType()),
                           T.StructField("behavior", T.StringType()), T.StructField("ts", T.TimestampType())])


def topic_table_job(records: DataFrame, folder: str, **start) -> StreamJob:
    """Land the usable records of a topic stream in a table, exactly once, and the others in a quarantine."""
    job = StreamJob(records.sparkSession, folder)
    job.start(records, split_per_batch({
        "rows": (job.output("behavior"), lambda b: topic_behavior_events(b, on_error="drop", with_msg_ts=True)
                 .select(*TOPIC_ROWS.fieldNames())),
        "rejects": (job.output("rejects"), topic_rejects),
    }), **start)
    return job


def behavior_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the decoded records of all topics in a table, stopping and resuming on the way."""
    records = from_exported_records(table_stream(spark, tables_dir, "behavior_messages"))
    start = partial(topic_table_job, records, work_dir(spark, "topic-table"))
    start(stop_after=1)
    return read_batches(spark, start().output("behavior"), TOPIC_ROWS)


def item_window_counts_job(lines: DataFrame, folder: str, lateness: str | None = None, **start) -> StreamJob:
    """Page views per item and window, upserted into a table after every micro-batch.

    The table is a log of what each micro-batch added, read with :func:`live_window_counts`, so
    counts take no memory while the job runs. With a ``lateness`` limit, rows no longer count in
    windows that ended so long before the largest time seen.
    """
    job = StreamJob(lines.sparkSession, folder)
    upsert = changes_per_batch(job.spark, job.output("item_window_counts"), ["window_end", "item_id"], COUNT_SCHEMA, summed="cnt")

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = sliding_counts(batch, "item_id", size="1 hour", slide="5 minutes", where=F.col("behavior") == "pv")
        if lateness:
            # As with Spark's watermarks, the rows of the micro-batch before do not yet close windows for this one.
            times = job.output("latest")
            write_batch(batch.agg(F.max(F.unix_micros("ts")).alias("latest")), times, batch_id)
            earlier = read_batches(job.spark, times, "latest long", with_id=True).where(F.col("batch_id") < batch_id - 1)
            latest = earlier.agg(F.max("latest")).first()[0]
            if latest is not None:
                counts = counts.where(F.unix_micros("window_end") > latest - duration_us(lateness))
        upsert(counts, batch_id)

    job.start(behavior_events(lines, on_error="drop"), sink, **start)
    return job


def live_window_counts(job: StreamJob) -> DataFrame:
    """The current count of every window and item seen so far."""
    return read_newest(job.spark, job.output("item_window_counts"), ["window_end", "item_id"], COUNT_SCHEMA, summed="cnt")


def item_window_counts_live(spark: SparkSession, tables_dir: str, lateness: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The live table of page views per item and window after the whole table of lines."""
    lines = table_stream(spark, tables_dir, "behavior_lines", max_files_per_trigger)
    return live_window_counts(item_window_counts_job(lines, work_dir(spark, "item-window-live"), lateness))


def login_bursts_job(events: DataFrame, folder: str, gap: str = "2 seconds", **start) -> StreamJob:
    """Login-burst alerts on a stream of login events; each alert is emitted once, at its flush time."""
    job = StreamJob(events.sparkSession, folder)
    gap_ms = duration_ms(gap)

    def alerts(rows: DataFrame) -> DataFrame:
        return bursts(rows.select(*ALERT_COLUMNS), "user_id", is_failure(), gap_ms).select(
            *ALERT_COLUMNS, F.col("flush_time").alias("final_ms"))

    # A burst's first failure is one gap before its flush time and looks back one more.
    job.start(job.with_control(events), settled_results(job.spark, job.root, F.col("event_time"), is_failure(),
                                                        2 * gap_ms, alerts, per_batch(job.output("alerts"))), **start)
    return job


def login_fail_sequences_job(events: DataFrame, folder: str, within: str = "2 seconds", **start) -> StreamJob:
    """Fail, fail, fail matches on a stream of login events; each match is emitted once."""
    job = StreamJob(events.sparkSession, folder)
    within_ms = duration_ms(within)

    def matches(rows: DataFrame) -> DataFrame:
        return login_fail_sequences(rows, within).withColumn("final_ms", F.col("first_time") + within_ms - 1)

    job.start(job.with_control(events), settled_results(job.spark, job.root, F.col("event_time"), F.lit(True),
                                                        within_ms, matches, per_batch(job.output("matches"))), **start)
    return job


def order_outcomes_job(events: DataFrame, folder: str, bound: str = "15 minutes", status_table: str | None = None,
                       **start) -> StreamJob:
    """Order outcomes on a stream: successes to the main output, timeouts to a side output.

    With ``status_table``, every micro-batch's outcomes are also merged into that table,
    keyed by the create's ``seq`` (see :func:`eventide.plans.landing.merge_by_key`); a
    replayed micro-batch merges to the same rows.
    """
    job = StreamJob(events.sparkSession, folder)
    split = split_per_batch({s: (job.output(s), lambda b, s=s: b.where(F.col("status") == s))
                             for s in ("success", "timeout")})

    def sink(batch: DataFrame, batch_id: int) -> None:
        split(batch, batch_id)
        if status_table:
            merge_by_key(batch.select("order_id", "seq", "status", "create_time", "deadline"), status_table,
                         part=F.date_from_unix_date(F.floor(F.col("create_time") / 86400).cast("int")))

    def outcomes(rows: DataFrame) -> DataFrame:
        return outcomes_with_moment(rows, bound).withColumn("final_ms", F.col("known_at") * 1000).drop("known_at")

    def still_open(rows: DataFrame, watermark: int) -> DataFrame:
        """Creates without a final outcome, and pays that a create may still find as its first."""
        creates = outcomes(rows).where(F.col("final_ms") >= watermark).select(
            "order_id", F.lit(CREATE).alias("event_type"), F.col("create_time").alias("event_time"), "seq")
        pays = rows.where((F.col("event_type") == PAY) & (F.col("event_time") * 1000 >= watermark))
        return creates.unionByName(pays.select(creates.columns))

    used = F.col("event_type").isin(CREATE, PAY)
    job.start(job.with_control(events), settled_results(job.spark, job.root, F.col("event_time") * 1000, used,
                                                        duration_ms(bound) + 1, outcomes, sink, still_open), **start)
    return job


def login_bursts_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                        **options) -> DataFrame:
    """Login-burst alerts over the whole table of login events, arriving as a stream."""
    events = table_stream(spark, tables_dir, "login_events", max_files_per_trigger)
    start = partial(login_bursts_job, events, work_dir(spark, "login-bursts-stream"), **options)
    return read_batches(spark, run_to_end(start, events, LOGIN_END_ROW).output("alerts"), ALERT_SCHEMA)


def login_fail_sequences_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                                **options) -> DataFrame:
    """Fail, fail, fail matches over the whole table of login events, arriving as a stream."""
    events = table_stream(spark, tables_dir, "login_events", max_files_per_trigger)
    start = partial(login_fail_sequences_job, events, work_dir(spark, "login-sequences-stream"), **options)
    return read_batches(spark, run_to_end(start, events, LOGIN_END_ROW).output("matches"), SEQUENCE_SCHEMA)


def order_outcomes_stream(spark: SparkSession, tables_dir: str, restart: bool = False,
                          max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Order outcomes over the whole table of order events, arriving as a stream."""
    events = table_stream(spark, tables_dir, "order_events", max_files_per_trigger)
    start = partial(order_outcomes_job, events, work_dir(spark, "order-outcomes-stream"), **options)
    job = run_to_end(start, events, ORDER_END_ROW, restart)
    return (read_batches(spark, job.output("success"), OUTCOME_SCHEMA)
            .unionByName(read_batches(spark, job.output("timeout"), OUTCOME_SCHEMA)))


def _window_job_with_late_rows(job: StreamJob, source: DataFrame, parse, key: str, where, size: str, slide: str,
                               delay: str, end_row: dict):
    """The counts of a window job and the rows that came too late for some of their windows.

    A window that event time has passed still takes the rows of the next micro-batch.
    """
    rows = parse(job.with_control(source), on_error="drop")
    counted, late = job.output("counts"), job.output("late")
    step = closed_windows(job.spark, job.root, key, where, size, slide, delay, per_batch(counted), patience=1, late_rows=late)

    def start() -> StreamJob:
        job.start(rows, step)
        return job

    # The first end row passes the last windows, the second closes them.
    run_to_end(start, source, end_row).end_input(source, end_row)
    start()
    counts = T.StructType([T.StructField("window_end", T.TimestampType()), rows.schema[key], T.StructField("cnt", T.LongType())])
    late_rows = rows.schema.add("lost_windows", T.LongType()).add("batch", T.LongType())
    return read_batches(job.spark, counted, counts), read_batches(job.spark, late, late_rows)


def late_window_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1,
                       size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Per window and item: page views the stream counted, and those it lost as late.

    The input is replayed with ``max_files_per_trigger`` files per micro-batch, so the
    split into micro-batches, and with it what arrives late, is fixed by the input files.
    ``lost`` is the batch count over the same input minus the stream's count, so
    ``cnt + lost`` is always the full count; ``late_rows`` holds the late rows themselves.
    Returns ``window_end, item_id, cnt, lost, late_rows``.
    """
    lines = table_stream(spark, tables_dir, "behavior_lines", max_files_per_trigger)
    pv = F.col("behavior") == "pv"
    counts, late = _window_job_with_late_rows(StreamJob(spark, work_dir(spark, "late-window-counts")), lines,
                                              behavior_events, "item_id", pv, size, slide, "0 seconds",
                                              BEHAVIOR_END_ROW)
    slide_us = duration_us(slide)
    pane = floor_to(F.unix_micros("ts"), slide_us)
    late_per_window = (late.select("item_id", F.explode(F.sequence(pane + slide_us,
                                                                   pane + F.col("lost_windows") * slide_us,
                                                                   F.lit(slide_us))).alias("end_us"))
                       .groupBy(F.timestamp_micros("end_us").alias("window_end"), "item_id")
                       .agg(F.count(F.lit(1)).alias("late_rows")))
    full = sliding_counts(behavior_events(read_table(spark, tables_dir, "behavior_lines"), on_error="drop"),
                          "item_id", size=size, slide=slide, where=pv).withColumnRenamed("cnt", "full")
    return (full.join(counts, ["window_end", "item_id"], "left")
            .join(late_per_window, ["window_end", "item_id"], "left")
            .select("window_end", "item_id", F.coalesce("cnt", F.lit(0)).alias("cnt"),
                    (F.col("full") - F.coalesce("cnt", F.lit(0))).alias("lost"),
                    F.coalesce("late_rows", F.lit(0)).alias("late_rows")))


def late_rows_side_output(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The rows that the hot-items and hot-URL stream jobs drop as late, with what they lost."""
    lines = table_stream(spark, tables_dir, "behavior_lines", max_files_per_trigger)
    _, items = _window_job_with_late_rows(StreamJob(spark, work_dir(spark, "late-rows-items")), lines, behavior_events,
                                          "item_id", F.col("behavior") == "pv", "1 hour", "5 minutes", "0 seconds",
                                          BEHAVIOR_END_ROW)
    lines = table_stream(spark, tables_dir, "access_log_lines", max_files_per_trigger)
    _, urls = _window_job_with_late_rows(StreamJob(spark, work_dir(spark, "late-rows-urls")), lines, access_log_events,
                                         "url", F.col("method") == "GET", "1 minute", "5 seconds", "10 seconds",
                                         ACCESS_LOG_END_ROW)
    return (items.select(F.lit("hot_items").alias("job"), "ts", F.col("item_id").cast("string").alias("key"),
                         "lost_windows", "batch")
            .unionByName(urls.select(F.lit("hot_urls").alias("job"), "ts", F.col("url").alias("key"), "lost_windows",
                                     "batch")))


def run_hot_items_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_stream(spark, tables_dir)


def run_hot_items_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_stream(spark, tables_dir, restart=True)


def run_hot_urls_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_urls_stream(spark, tables_dir)


def run_hot_urls_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_urls_stream(spark, tables_dir, restart=True)


def run_hot_items_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_from_topic(spark, tables_dir)


def run_behavior_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_topic_to_table(spark, tables_dir)


def run_item_window_counts_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_window_counts_live(spark, tables_dir)


def run_login_bursts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_bursts_stream(spark, tables_dir)


def run_login_fail_sequences_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_fail_sequences_stream(spark, tables_dir)


def run_order_outcomes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_outcomes_stream(spark, tables_dir)


def run_order_outcomes_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_outcomes_stream(spark, tables_dir, restart=True)
