"""Streaming jobs equal their batch versions on replays with fixed micro-batch splits."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventide.operators.windows import streaming_window_counts
from eventide.plans import streams
from eventide.plans.items import hot_items
from eventide.plans.logins import login_bursts, login_fail_sequences
from eventide.plans.orders import order_outcomes
from eventide.operators import ingest
from eventide.session import work_dir
from eventide.sources.tables import SCHEMAS
from eventide.streaming.bounded import StreamJob
from eventide.streaming.sinks import per_batch, read_batches

ARROW = {
    "behavior_lines": pa.schema([("line", pa.string())]),
    "access_log_lines": pa.schema([("line", pa.string())]),
    "login_events": pa.schema([("user_id", pa.int64()), ("ip", pa.string()), ("event_type", pa.string()),
                               ("event_time", pa.int64()), ("seq", pa.int64())]),
    "order_events": pa.schema([("order_id", pa.int64()), ("event_type", pa.string()),
                               ("event_time", pa.int64()), ("seq", pa.int64())]),
}


def write_parts(folder, name, parts):
    """One Parquet file per micro-batch, with ascending modification times."""
    table_dir = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table_dir, exist_ok=True)
    schema = ARROW[name]
    for i, rows in enumerate(parts):
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        path = os.path.join(table_dir, f"part-{i:05d}.parquet")
        pq.write_table(pa.table([list(c) for c in cols], schema=schema), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
    return folder


def bag(rows):
    return Counter(tuple(r) for r in rows)


def chunks(rows, n):
    size = max(1, len(rows) // n)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def behavior_lines(seed, n=400):
    # Made-up behaviour lines in ascending time, a few of them malformed.
    rnd = random.Random(seed)
    t, out = 1_772_409_600, []
    for _ in range(n):
        t += rnd.randrange(0, 120)
        beh = rnd.choice(["pv", "pv", "pv", "buy", "PV"])
        out.append((f"{rnd.randrange(50)},{rnd.randrange(12)},{rnd.randrange(3)},{beh},{t}",))
    out.insert(5, ("not,a,line",))
    return out


def test_hot_items_stream_equals_batch(spark, tmp_path):
    lines = behavior_lines(1)
    folder = write_parts(str(tmp_path), "behavior_lines", chunks(lines, 4))
    got = streams.hot_items_stream(spark, folder, max_files_per_trigger=1)
    want = hot_items(ingest.behavior_events(spark.createDataFrame(lines, "line string"), on_error="drop"))
    assert bag(got.collect()) == bag(want.collect())


def test_hot_items_stream_restart_equals_batch(spark, tmp_path):
    lines = behavior_lines(2)
    folder = write_parts(str(tmp_path), "behavior_lines", chunks(lines, 3))
    got = streams.hot_items_stream(spark, folder, restart=True, max_files_per_trigger=1)
    want = hot_items(ingest.behavior_events(spark.createDataFrame(lines, "line string"), on_error="drop"))
    assert bag(got.collect()) == bag(want.collect())


def test_late_rows_are_dropped_from_closed_windows_only(spark, tmp_path):
    # Four micro-batches, times in seconds: key 1 at 111, key 1 at 111, key 2 at 107, then a sentinel.
    parts = [[("1,1,1,pv,111",)], [("1,1,1,pv,111",)], [("1,2,1,pv,107",)], [("1,9,1,pv,300",)]]
    folder = write_parts(str(tmp_path), "behavior_lines", parts)
    job = StreamJob(spark, work_dir(spark, "late-test"))
    src = streams.table_stream(spark, folder, "behavior_lines", 1)
    rows = ingest.behavior_events(src, on_error="drop")
    counts = streaming_window_counts(rows, "item_id", size="10 seconds", slide="5 seconds",
                                     where=F.col("behavior") == "pv")
    out = job.output("counts")
    job.start(counts, per_batch(out))
    ends = sorted(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp())
                  for r in read_batches(spark, out, counts.schema).collect() if r.item_id == 2)
    # [100, 110) had closed when key 2 arrived; [105, 115) was still open.
    assert ends == [115]


def login_rows(seed, n=300):
    rnd = random.Random(seed)
    t, out = 1_772_409_600_000, []
    for i in range(n):
        t += rnd.randrange(0, 900)
        out.append((rnd.randrange(4), rnd.choice(["a", "b", None]), rnd.choice(["fail", "fail", "success", None]), t, i))
    return out


def test_login_streams_equal_batch(spark, tmp_path):
    rows = login_rows(3)
    folder = write_parts(str(tmp_path), "login_events", chunks(rows, 5))
    batch = spark.createDataFrame(rows, SCHEMAS["login_events"])
    got = streams.login_bursts_stream(spark, folder, max_files_per_trigger=1)
    assert bag(got.collect()) == bag(login_bursts(batch).collect())
    got = streams.login_fail_sequences_stream(spark, folder, max_files_per_trigger=1)
    assert bag(got.collect()) == bag(login_fail_sequences(batch).collect())


def order_rows(seed, n=300):
    rnd = random.Random(seed)
    t, out = 1_772_409_600, []
    for i in range(n):
        t += rnd.randrange(0, 200)
        out.append((rnd.randrange(6), rnd.choice(["create", "pay", "pay", "modify", None]), t, i))
    return out


def test_order_stream_restart_equals_batch(spark, tmp_path):
    rows = order_rows(4)
    folder = write_parts(str(tmp_path), "order_events", chunks(rows, 4))
    batch = spark.createDataFrame(rows, SCHEMAS["order_events"])
    got = streams.order_outcomes_stream(spark, folder, restart=True, max_files_per_trigger=1)
    assert bag(got.collect()) == bag(order_outcomes(batch).collect())


def test_live_window_counts_upserted_over_micro_batches(spark, tmp_path):
    from eventide.plans.items import window_counts
    lines = behavior_lines(7)
    folder = write_parts(str(tmp_path), "behavior_lines", chunks(lines, 5))
    got = streams.item_window_counts_live(spark, folder, max_files_per_trigger=1)
    want = window_counts(ingest.behavior_events(spark.createDataFrame(lines, "line string"), on_error="drop"))
    rows = got.collect()
    assert len(rows) == len({(r.window_end, r.item_id) for r in rows})
    assert bag(rows) == bag(want.select("window_end", "item_id", "cnt").collect())


def test_stopped_job_leaves_input_unread_and_goes_on_where_it_stopped(spark, tmp_path):
    lines = behavior_lines(8)
    parts = chunks(lines, 5)
    folder = write_parts(str(tmp_path / "in"), "behavior_lines", parts[:3])
    source = streams.table_stream(spark, folder, "behavior_lines", 1)
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    job = streams.hot_items_job(source, twice, stop_after=1)
    first = streams.ranked_windows(job, "item_id").count()
    # More input arrives while the job is stopped; a new call on the same folder goes on.
    write_parts(str(tmp_path / "in"), "behavior_lines", parts)
    job = streams.hot_items_job(source, twice)
    assert first < streams.ranked_windows(job, "item_id").count()
    job.end_input(source, streams.BEHAVIOR_END_ROW)
    got = streams.ranked_windows(streams.hot_items_job(source, twice), "item_id")
    job = streams.run_to_end(lambda **start: streams.hot_items_job(source, once, **start), source,
                             streams.BEHAVIOR_END_ROW)
    assert bag(got.collect()) == bag(streams.ranked_windows(job, "item_id").collect())
    want = hot_items(ingest.behavior_events(spark.createDataFrame(lines, "line string"), on_error="drop"))
    assert bag(got.collect()) == bag(want.collect())


def test_batch_that_failed_after_writing_is_written_once(spark, tmp_path):
    rows = [(f"{i}",) for i in range(40)]
    folder = write_parts(str(tmp_path), "behavior_lines", chunks(rows, 4))
    source = streams.table_stream(spark, folder, "behavior_lines", 1)
    job = StreamJob(spark, work_dir(spark, "failing-sink"))
    write = per_batch(job.output("lines"))

    def failing(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 2:
            raise RuntimeError("made up for the test")

    with pytest.raises(StreamingQueryException):
        job.start(source, failing)
    job.start(source, write)
    assert bag(read_batches(spark, job.output("lines"), SCHEMAS["behavior_lines"]).collect()) == bag(rows)


def test_job_with_a_trigger_runs_until_stopped(spark, tmp_path):
    folder = write_parts(str(tmp_path), "behavior_lines", [[("a",)]])
    source = streams.table_stream(spark, folder, "behavior_lines")
    job = StreamJob(spark, work_dir(spark, "running"))
    query = job.start(source, per_batch(job.output("lines")), trigger={"processingTime": "100 milliseconds"})
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert read_batches(spark, job.output("lines"), SCHEMAS["behavior_lines"]).count() == 1
