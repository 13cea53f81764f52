"""Text-file and topic sources, and the console output."""

from __future__ import annotations

import os

from eventide.plans.items import hot_items
from eventide.operators import ingest
from eventide.sources import text, topic
from eventide.streaming.bounded import StreamJob, streamable_path
from eventide.streaming.sinks import per_batch
from eventide.session import work_dir


LINES = ["1,10,100,pv,1511658000", "2,10,100,pv,1511658060", "3,20,100,pv,1511658120",
         "4,30,200,pv,1511658180", "5,40,200,pv,1511658240", "6,40,200,buy,1511658299",
         "7,40,200,pv,1511658300"]


def test_read_lines_from_text_files(spark, tmp_path):
    path = tmp_path / "UserBehavior.csv"
    path.write_text("\n".join(LINES) + "\n")
    rows = ingest.behavior_events(text.read_lines(spark, str(path)))
    assert hot_items(rows).count() == 37


def test_stream_lines_from_a_folder(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "part-0.txt").write_text("\n".join(LINES[:4]) + "\n")
    (folder / "part-1.txt").write_text("\n".join(LINES[4:]) + "\n")
    job = StreamJob(spark, work_dir(spark, "text-stream"))
    lines = text.stream_lines(spark, str(folder), max_files_per_trigger=1)
    out = job.output("lines")
    job.start(lines, per_batch(out))
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == sorted(LINES)


def test_streamable_path_of_a_single_file(spark, sf_dir):
    path = os.path.join(sf_dir, "behavior_lines.parquet")
    assert streamable_path(spark, path) == path[:-1] + "[t]"
    assert streamable_path(spark, sf_dir) == sf_dir


def test_topic_options_and_messages(spark):
    opts = topic.kafka_options("broker:9092")
    assert opts["subscribe"] == "hotitems" and opts["startingOffsets"] == "latest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    # Made-up lines, including an empty one and a repeat, published as keyless messages.
    lines = spark.createDataFrame([("a,b",), ("",), ("a,b",)], "line string")
    msgs = topic.lines_as_messages(lines).collect()
    assert [m.key for m in msgs] == [None, None, None]
    assert sorted(bytes(m.value).decode() for m in msgs) == ["", "a,b", "a,b"]


def test_exported_records_use_kafka_names(spark, sf_dir):
    from eventide.sources.tables import read_table
    recs = topic.from_exported_records(read_table(spark, sf_dir, "behavior_messages"))
    assert recs.columns == ["topic", "partition", "offset", "timestamp", "key", "value"]


def test_print_reports_keeps_newlines(spark, capsys):
    df = spark.createDataFrame([(2, "b\n\n"), (1, "a\n")], "window_end int, report string")
    text.print_reports(df)
    assert capsys.readouterr().out == "a\nb\n\n"
