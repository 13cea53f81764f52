"""Window jobs on streams count with the batch operators and keep no count in operator state."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.plans import streams
from eventide.plans.items import hot_items, window_counts
from eventide.plans.urls import hot_urls
from eventide.streaming.panes import closed_windows
from tests.test_streaming import bag, behavior_lines, chunks, write_parts


def access_log_lines(n=200):
    # Made-up log lines in ascending time.
    start = dt.datetime(2026, 3, 2)
    return [(f"10.0.0.{i % 5} - - {start + dt.timedelta(seconds=3 * i):%d/%m/%Y:%H:%M:%S} +0000 GET /page/{i * i % 7}",)
            for i in range(n)]


JOBS = {
    "item_id": ("behavior_lines", behavior_lines(21), streams.hot_items_job, ingest.behavior_events, hot_items, streams.BEHAVIOR_END_ROW),
    "url": ("access_log_lines", access_log_lines(), streams.hot_urls_job, ingest.access_log_events, hot_urls, streams.ACCESS_LOG_END_ROW),
}


@pytest.mark.parametrize("key, restart", [("item_id", False), ("item_id", True), ("url", False), ("url", True)])
def test_rankings_over_many_micro_batches_need_no_operator_state(spark, tmp_path, key, restart):
    table, lines, job, parse, ranked, end_row = JOBS[key]
    source = streams.table_stream(spark, write_parts(str(tmp_path), table, chunks(lines, 11)), table, 1)
    done = streams.run_to_end(lambda **start: job(source, str(tmp_path / "job"), **start), source, end_row, restart)
    assert not os.path.exists(tmp_path / "job" / "checkpoint" / "state")
    want = ranked(parse(spark.createDataFrame(lines, "line string"), on_error="drop"))
    assert bag(streams.ranked_windows(done, key).collect()) == bag(want.collect())


def test_live_counts_need_no_operator_state(spark, tmp_path):
    lines = behavior_lines(22)
    source = streams.table_stream(spark, write_parts(str(tmp_path), "behavior_lines", chunks(lines, 17)), "behavior_lines", 1)
    job = streams.item_window_counts_job(source, str(tmp_path / "job"))
    assert not os.path.exists(tmp_path / "job" / "checkpoint" / "state")
    want = window_counts(ingest.behavior_events(spark.createDataFrame(lines, "line string"), on_error="drop"))
    assert bag(streams.live_window_counts(job).collect()) == bag(want.select("window_end", "item_id", "cnt").collect())


def test_late_rows_are_found_in_the_pass_that_counts(spark, tmp_path):
    # Four micro-batches; the third brings a view that is too late for 7 of its 12 windows.
    lines = [[("1,1,1,pv,7200",)], [("1,1,1,pv,7210",)], [("1,2,1,pv,5100",)], [("1,1,1,pv,7220",)]]
    folder = write_parts(str(tmp_path), "behavior_lines", lines)
    rows = {(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp(), r.item_id): (r.cnt, r.lost, r.late_rows)
            for r in streams.late_window_counts(spark, folder).collect()}
    assert {end: counts for (end, item), counts in rows.items() if item == 2} == {
        end: (0, 1, 1) if end <= 7200 else (1, 0, 0) for end in range(5400, 8701, 300)}


def test_a_ranking_job_passes_on_only_keys_that_can_rank(spark, tmp_path):
    # Made-up views of 20 minutes: item 0 every second, the others once.
    rows = spark.createDataFrame([(i % 2 * i, i * 500_000) for i in range(2400)], "item_id long, us long").withColumn("ts", F.timestamp_micros("us"))
    passed = {}
    for best in (None, 1):
        closed_windows(spark, str(tmp_path / str(best)), "item_id", F.lit(True), "60 seconds", "5 seconds", "0 seconds",
                       lambda counts, _, best=best: passed.update({best: counts.collect()}), best=best)(rows, 0)
    assert bag(r for r in passed[None] if r.item_id == 0 and r.cnt == 60) == bag(r for r in passed[1] if r.cnt == 60)
    assert len(passed[1]) < len(passed[None]) / 5


def test_rows_are_not_read_again_for_late_ones_where_none_is_late(spark, tmp_path):
    # Made-up views: the second micro-batch is in time, the third an hour late.
    late = str(tmp_path / "late")
    step = closed_windows(spark, str(tmp_path / "job"), "item_id", F.lit(True), "60 seconds", "5 seconds", "0 seconds",
                          lambda counts, _: counts.count(), late_rows=late)
    for i, second in enumerate([7200, 7260, 3600]):
        step(spark.createDataFrame([(1, second)], "item_id long, s long").select("item_id", F.timestamp_seconds("s").alias("ts")), i)
    assert [name for name in os.listdir(late) if name.startswith("batch_id")] == ["batch_id=2"]
