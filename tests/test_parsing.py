"""Strict parsing of behaviour lines, access-log lines and topic values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import ingest


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_behavior_valid_and_invalid_lines(spark):
    # Made-up lines covering each rule of the behaviour layout.
    lines = [
        "1,10,100,pv,1511658000",          # plain
        "1,10,100,pv,1511658000,extra",    # fields past the fifth are ignored
        " 2 , 20 ,200,PV,1511658060\r",    # white space around numbers, behaviour kept as written
        "+3,-30,300,pv ,1511658120",       # signs are allowed
        "user_id,item_id,category_id,behavior,timestamp",  # header
        "",                                 # empty
        "1,10,100,pv",                      # four fields
        "x,10,100,pv,1511658000",           # non-numeric id
        "1;10;100;pv;1511658000",           # wrong separator
        "1,10,100,pv,1511658000.5",         # fractional time
        "1,10,2147483648,pv,1511658000",    # category beyond 32 bits
        "1,99999999999999999999,1,pv,1",    # id beyond 64 bits
        "1,1 0,100,pv,1511658000",          # inner blank
    ]
    df = lines_df(spark, lines)
    good = ingest.behavior_events(df, on_error="drop").collect()
    assert [(r.user_id, r.item_id, r.category_id, r.behavior) for r in good] == [
        (1, 10, 100, "pv"), (1, 10, 100, "pv"), (2, 20, 200, "PV"), (3, -30, 300, "pv ")]
    assert good[0].ts == dt.datetime(2017, 11, 26, 1, 0, 0)
    bad = [r.line for r in ingest.behavior_rejects(df).collect()]
    assert bad == lines[4:]


def test_behavior_fail_mode_raises(spark):
    df = lines_df(spark, ["1,10,100,pv,1511658000", "1,10,100,pv"])
    with pytest.raises(Exception, match="malformed behaviour line"):
        ingest.behavior_events(df).collect()


def test_valid_plus_invalid_is_everything(spark, sf_dir):
    from eventide.sources.tables import read_table
    lines = read_table(spark, sf_dir, "behavior_lines")
    assert ingest.behavior_events(lines, on_error="drop").count() + ingest.behavior_rejects(lines).count() \
        == lines.count()


def test_access_log_lines(spark):
    # Made-up log lines: numeric month, no brackets or quotes, zone ignored.
    lines = [
        "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
        "10.0.0.4 u7 - 17/05/2015:10:05:01 +0800 GET /b?x=1 extra fields",
        "10.0.0.5 - - 2/3/2026:5:9:4 +0000 get /c",           # unpadded fields are valid
        "10.0.0.6 - - 31/02/2026:00:00:00 +0000 GET /d",       # impossible date
        "10.0.0.7 - - 02/03/2026T09:03:01 +0000 GET /e",       # T in the date
        "10.0.0.8  - - 02/03/2026:07:50:38 +0000 GET /f",      # doubled space shifts fields
        "10.0.0.9 - - 02/03/2026:07:19:32 +0000 GET",          # no URL
        "-",
        "10.0.0.1 - - 002/03/2026:01:01:01 +0000 GET /g",      # three-digit day
    ]
    df = lines_df(spark, lines)
    good = ingest.access_log_events(df, on_error="drop").collect()
    assert [(r.ip, r.user_id, r.method, r.url) for r in good] == [
        ("10.0.0.1", "-", "GET", "/a"), ("10.0.0.4", "u7", "GET", "/b?x=1"), ("10.0.0.5", "-", "get", "/c")]
    assert good[1].ts == dt.datetime(2015, 5, 17, 10, 5, 1)
    assert good[2].ts == dt.datetime(2026, 3, 2, 5, 9, 4)
    assert [r.line for r in ingest.access_log_rejects(df).collect()] == lines[3:]


def test_topic_values(spark):
    # Made-up topic records, one of them not valid UTF-8.
    rows = [(0, 1, bytearray(b"1,10,100,pv,1511658000")), (0, 2, bytearray(b"\xff\xfe,10,100,pv,1")),
            (1, 1, bytearray(b"")), (1, 2, bytearray(b"1,10,100,pv"))]
    recs = (spark.createDataFrame(rows, "partition int, offset long, value binary")
            .withColumn("timestamp", F.current_timestamp()).withColumn("topic", F.lit("hotitems"))
            .withColumn("key", F.lit(None).cast("binary")))
    good = ingest.topic_behavior_events(recs).collect()
    assert [(r.topic_partition, r.msg_offset, r.item_id) for r in good] == [(0, 1, 10)]
    bad = {(r.topic_partition, r.msg_offset): r.reason for r in ingest.topic_rejects(recs).collect()}
    assert bad == {(0, 2): "invalid utf-8", (1, 1): "empty value", (1, 2): "invalid line"}


def test_times_after_the_year_9999_are_valid(spark):
    lines = spark.createDataFrame([("1,2,3,pv,1772409600000",), ("1,2,3,pv,9300000000000",)], "line string")
    rows = ingest.behavior_events(lines, on_error="drop").select(F.unix_micros("ts")).collect()
    assert [r[0] for r in rows] == [1772409600000 * 1_000_000]


def test_fields_that_nobody_reads_are_not_parsed(spark):
    lines = spark.createDataFrame([("1,2,3,pv,4",)], "line string")
    plan = ingest.behavior_events(lines, on_error="drop").select("item_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "item_id" in plan and "category_id" not in plan


def test_log_times_are_real_dates_in_any_session_time_zone(spark):
    good = {"29/2/2024:23:59:59": 1709251199, "1/01/1970:0:00:1": 1, "31/12/1969:23:59:59": -1}
    bad = ["29/2/2026:0:0:0", "1/13/2026:0:0:0", "1/1/2026:24:0:0", "1/1/2026:0:60:0", "1/1/2026:0:0:60", "1/1/26:0:0:0", "1/1/2026:0:0", "+1/1/2026:0:0:0"]
    lines = spark.createDataFrame([(f"10.0.0.1 - - {time} +0100 GET /a",) for time in [*good, *bad]], "line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = ingest.access_log_events(lines, on_error="drop").select(F.unix_seconds("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r[0] for r in found) == sorted(good.values())
