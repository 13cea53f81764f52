"""Detectors on streams settle each result once, drop late rows and leave idle rows alone."""

from __future__ import annotations

import os

from eventide.plans import streams
from eventide.plans.orders import order_outcomes
from eventide.streaming import settled
from eventide.streaming.settled import rows_dropped_as_late
from eventide.streaming.sinks import batch_folder, changes_per_batch, read_batches, read_newest
from tests.test_streaming import bag, write_parts


def files_below(folder):
    found = {}
    for base, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(base, name)
            found[path] = os.stat(path).st_mtime_ns
    return found


def test_one_new_row_rewrites_no_waiting_orders(spark, tmp_path):
    # Made-up orders: 500 creates wait for their pays, then one more event arrives.
    waiting = [(i, "create", 1000 + i % 50, i) for i in range(500)]
    folder = write_parts(str(tmp_path / "in"), "order_events", [waiting])
    source, job_folder = streams.table_stream(spark, folder, "order_events", 1), str(tmp_path / "job")
    job = streams.order_outcomes_job(source, job_folder)
    before = files_below(os.path.join(job_folder, "slices"))
    write_parts(str(tmp_path / "in"), "order_events", [waiting, [(7, "pay", 1100, 900)]])
    streams.order_outcomes_job(source, job_folder)
    after = files_below(os.path.join(job_folder, "slices"))
    assert before and before.items() <= after.items()
    assert read_batches(spark, job.output("success"), streams.OUTCOME_SCHEMA).count() == 0  # 1100 is not settled yet
    job.end_input(source, streams.ORDER_END_ROW)
    streams.order_outcomes_job(source, job_folder)
    assert [r.order_id for r in read_batches(spark, job.output("success"), streams.OUTCOME_SCHEMA).collect()] == [7]
    assert read_batches(spark, job.output("timeout"), streams.OUTCOME_SCHEMA).count() == 499


def test_rows_behind_the_watermark_are_dropped_and_rows_at_it_count(spark, tmp_path):
    # Made-up logins. The first part moves the watermark to 4999.
    parts = [[(1, "a", "fail", 1000, 1), (2, "a", "success", 5000, 2)],
             [(1, "a", "fail", 4998, 3), (1, "a", "fail", 4999, 4), (1, "c", "fail", 5000, 7), (3, "b", "fail", 5000, 5),
              (3, None, "fail", 5100, 6)]]
    folder = write_parts(str(tmp_path / "in"), "login_events", parts)
    source, job_folder = streams.table_stream(spark, folder, "login_events", 1), str(tmp_path / "job")
    job = streams.run_to_end(lambda **start: streams.login_bursts_job(source, job_folder, **start), source,
                             streams.LOGIN_END_ROW)
    alerts = read_batches(spark, job.output("alerts"), streams.ALERT_SCHEMA)
    assert sorted(tuple(r) for r in alerts.collect()) == [(1, "a", "fail", 4999, 4), (3, "b", "fail", 5000, 5)]
    assert rows_dropped_as_late(spark, job_folder) == 1


def test_a_result_waits_for_rows_at_the_watermark(spark, tmp_path):
    # Made-up logins. The failure at 3000 is flushed with the one at 1000; it comes when the watermark stands there.
    parts = [[(1, "a", "fail", 1000, 1), (2, "a", "success", 3001, 2)], [(1, "b", "fail", 3000, 3)]]
    folder = write_parts(str(tmp_path / "in"), "login_events", parts)
    alerts = streams.login_bursts_stream(spark, folder, max_files_per_trigger=1)
    assert [tuple(r) for r in alerts.collect()] == [(1, "a", "fail", 1000, 1)]


def test_a_long_wait_reads_open_orders_and_few_slices(spark, tmp_path, monkeypatch):
    # Made-up orders, one part an hour: of 20 creates an hour 19 are paid at once, one late, one never.
    monkeypatch.setattr(settled, "MERGED_AFTER", 3)
    hour = lambda h: ([(h * 100 + i, "create", h * 3600 + i, h * 1000 + i) for i in range(20)]
                      + [(h * 100 + i, "pay", h * 3600 + i + 30, h * 1000 + 100 + i) for i in range(18)]
                      + [((h - 4) * 100 + 18, "pay", h * 3600 + 60, h * 1000 + 200)])
    parts = [hour(h) for h in range(12)]
    folder = write_parts(str(tmp_path / "in"), "order_events", parts)
    source, job_folder = streams.table_stream(spark, folder, "order_events", 1), str(tmp_path / "job")
    job = streams.order_outcomes_job(source, job_folder, bound="24 hours")
    last = spark.read.schema(settled.PROGRESS).parquet(batch_folder(os.path.join(job_folder, "progress"), 11)).first()
    assert len(last.slices) <= 3 and last.slices[0].folder.startswith("merged")
    held = spark.read.parquet(os.path.join(job_folder, last.slices[0].folder)).where("event_type = 'create'")
    assert held.count() < 30  # of more than 180 creates within the bound
    job.end_input(source, streams.ORDER_END_ROW)
    streams.order_outcomes_job(source, job_folder, bound="24 hours")
    found = read_batches(spark, job.output("success"), streams.OUTCOME_SCHEMA).unionByName(
        read_batches(spark, job.output("timeout"), streams.OUTCOME_SCHEMA))
    everything = spark.createDataFrame([e for part in parts for e in part], "order_id long, event_type string, event_time long, seq long")
    assert bag(found.collect()) == bag(order_outcomes(everything, "24 hours").select(found.columns).collect())


def test_stream_without_rows_gives_no_results(spark, tmp_path):
    folder = write_parts(str(tmp_path), "login_events", [[]])
    assert streams.login_fail_sequences_stream(spark, folder).count() == 0


def test_upserts_keep_the_newest_row_of_each_key(spark, tmp_path):
    root, schema, want = str(tmp_path), "k long, v long", {}
    sink = changes_per_batch(spark, root, ["k"], schema)
    assert read_newest(spark, root, ["k"], schema).count() == 0
    for batch in range(18):
        changed = {batch % 5: -batch, 100 + batch: batch}
        want |= changed
        rows = spark.createDataFrame(list(changed.items()), schema)
        sink(rows, batch)
        if batch in (15, 17):
            sink(rows, batch)  # replayed after a failure
            assert bag(read_newest(spark, root, ["k"], schema).collect()) == bag(want.items())
    assert os.listdir(os.path.join(root, "base")) == ["batch_id=15"]
