"""Sliding-window counts, top-N and report text on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.report import ITEMS, ITEMS_FROM_TOPIC, URLS
from eventide.operators import ingest
from eventide.operators.windows import ranking_report, sliding_counts, top_n
from eventide.plans.items import hot_items, window_counts
from eventide.plans.urls import hot_urls

# Behaviour lines of one hour on 2017-11-26 (UTC), one of them a buy.
ITEM_LINES = [
    "1,10,100,pv,1511658000",
    "2,10,100,pv,1511658060",
    "3,20,100,pv,1511658120",
    "4,30,200,pv,1511658180",
    "5,40,200,pv,1511658240",
    "6,40,200,buy,1511658299",
    "7,40,200,pv,1511658300",
]

# Access-log lines; the last one is 4 s out of order and has another zone offset.
URL_LINES = [
    "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "10.0.0.2 - - 17/05/2015:10:05:04 +0000 POST /a",
    "10.0.0.3 - - 17/05/2015:10:05:05 +0000 GET /b?x=1",
    "10.0.0.4 - - 17/05/2015:10:05:01 +0800 GET /a",
]


def behaviors(spark, lines=ITEM_LINES):
    return ingest.behavior_events(spark.createDataFrame([(x,) for x in lines], "line string"))


def requests(spark, lines=URL_LINES):
    return ingest.access_log_events(spark.createDataFrame([(x,) for x in lines], "line string"))


def at(h, m, s=0, day=26, month=11, year=2017):
    return dt.datetime(year, month, day, h, m, s)


def test_item_windows_and_ranking(spark):
    rows = behaviors(spark)
    counts = window_counts(rows, "item_id")
    assert counts.count() == 49
    ranked = hot_items(rows).collect()
    assert len(ranked) == 37
    by_end = {}
    for r in ranked:
        by_end.setdefault(r.window_end, []).append((r.rank, r.item_id, r.cnt))
    assert len(by_end) == 13
    # The end is exclusive, buy is ignored, and the tie on count cuts item 40.
    assert by_end[at(1, 5)] == [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    for minute in range(10, 61, 5):
        end = at(1, minute) if minute < 60 else at(2, 0)
        assert by_end[end] == [(1, 10, 2), (2, 40, 2), (3, 20, 1)]
    # The start is inclusive; fewer than three keys give fewer rows.
    assert by_end[at(2, 5)] == [(1, 40, 1)]


def test_panes_equal_window_fan_out(spark):
    rows = behaviors(spark)
    for size, slide in [("1 hour", "5 minutes"), ("10 minutes", "1 minute"), ("7 minutes", "3 minutes")]:
        a = sliding_counts(rows, "item_id", size=size, slide=slide, method="panes")
        b = sliding_counts(rows, "item_id", size=size, slide=slide, method="window")
        assert sorted(a.collect()) == sorted(b.collect())


def test_url_windows(spark):
    ranked = hot_urls(requests(spark)).collect()
    assert len(ranked) == 24
    by_end = {}
    for r in ranked:
        by_end.setdefault(r.window_end, []).append((r.rank, r.url, r.cnt))
    assert len(by_end) == 13
    assert by_end[dt.datetime(2015, 5, 17, 10, 5, 5)] == [(1, "/a", 2)]
    assert by_end[dt.datetime(2015, 5, 17, 10, 6, 0)] == [(1, "/a", 2), (2, "/b?x=1", 1)]
    assert by_end[dt.datetime(2015, 5, 17, 10, 6, 5)] == [(1, "/b?x=1", 1)]


def test_top_n_ties_break_by_key(spark):
    counts = spark.createDataFrame([(1, "b", 5), (1, "a", 5), (1, "c", 7), (1, "d", 1), (2, "z", 1)],
                                   "g int, k string, cnt long")
    got = [(r.g, r.rank, r.k) for r in top_n(counts, "g", "k", 3).orderBy("g", "rank").collect()]
    assert got == [(1, 1, "c"), (1, 2, "a"), (1, 3, "b"), (2, 1, "z")]


def test_report_text(spark):
    ranked = hot_items(behaviors(spark))
    first = ranking_report(ranked, "item_id", ITEMS).orderBy("window_end").first()
    assert first.report == ("=" * 36 + "\n" + "时间：2017-11-26 01:05:00.0\n"
                            "No1:  商品ID=10  浏览量=2\nNo2:  商品ID=20  浏览量=1\nNo3:  商品ID=30  浏览量=1\n"
                            + "=" * 36 + "\n\n")
    topic = ranking_report(ranked, "item_id", ITEMS_FROM_TOPIC).orderBy("window_end").first()
    assert topic.report.startswith("=" * 41 + "时间：2017-11-26 01:05:00.0\n")
    urls = ranking_report(hot_urls(requests(spark)), "url", URLS).orderBy("window_end").first()
    assert urls.report == ("=" * 45 + "\n" + "时间： 2015-05-17 10:05:05.0\nNo1:  URL=/a  流量=2\n"
                           + "=" * 45 + "\n\n")


def test_report_is_utc_whatever_the_session_zone(spark):
    ranked = hot_items(behaviors(spark))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        first = ranking_report(ranked, "item_id", ITEMS).orderBy("window_end").first()
        assert "时间：2017-11-26 01:05:00.0\n" in first.report
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_report_time_inside_a_daylight_saving_gap(spark):
    # 2026-03-08 02:30 UTC falls where New York clocks jump from 02:00 to 03:00 local.
    ranked = hot_items(behaviors(spark, ["1,10,100,pv,1772937000"]))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        texts = [r.report for r in ranking_report(ranked, "item_id", ITEMS).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    times = sorted(t.split("\n")[1] for t in texts)
    assert times[0] == "时间：2026-03-08 02:35:00.0" and times[-1] == "时间：2026-03-08 03:30:00.0"
    assert len(times) == 12


def test_plan_prunes_columns_and_limits_before_shuffle(spark, sf_dir):
    from eventide.plans.items import run_hot_items
    plan = run_hot_items(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_exact_behaviour_counts(spark):
    rows = behaviors(spark, ["1,10,100,PV,1511658000", "1,10,100,pv ,1511658000", "1,10,100,pv,1511658000"])
    assert window_counts(rows, "item_id").agg(F.sum("cnt")).first()[0] == 12


@pytest.mark.parametrize("size, slide, n", [(60, 5, 3), (50, 10, 1), (10, 5, 2), (25, 10, 3), (7, 7, 2)])
def test_keys_that_cannot_rank_are_left_out_before_windows_are_counted(spark, size, slide, n):
    # Made-up views: a few items come often, most once or twice, and some minutes have none.
    rng = random.Random(size)
    views = [(int(min(rng.paretovariate(0.4), 10 ** 6)), int((rng.choice([0, 0, 400]) + rng.random() * 300) * 10 ** 6)) for _ in range(4000)]
    rows = spark.createDataFrame(views, "item_id long, us long").withColumn("ts", F.timestamp_micros("us"))
    every, best = (sliding_counts(rows, "item_id", size=f"{size} seconds", slide=f"{slide} seconds", best=b) for b in (None, n))
    ranked = [sorted(map(tuple, top_n(counts, "window_end", "item_id", n).collect())) for counts in (every, best)]
    assert ranked[0] == ranked[1]
    assert size % slide or size == slide or best.count() < every.count() / 2


def test_keys_level_with_others_that_sort_before_them_are_left_out(spark):
    # Made-up views: every item comes once, so each window's first items are those with the smallest ids.
    rows = spark.createDataFrame([(i * 7919 % 3000, i * 100_000) for i in range(3000)], "item_id long, us long").withColumn("ts", F.timestamp_micros("us"))
    every, best = (sliding_counts(rows, "item_id", size="60 seconds", slide="5 seconds", best=b) for b in (None, 3))
    ranked = [sorted(map(tuple, top_n(counts, "window_end", "item_id", 3).collect())) for counts in (every, best)]
    assert ranked[0] == ranked[1]
    assert best.count() < every.count() / 4  # the first and last minute have no windows to compare with
