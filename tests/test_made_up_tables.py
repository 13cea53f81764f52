"""Jobs on small made-up tables full of ties, repeats and busy keys, against their reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.plans import orders_sql, refunds, searches, topic, topic_sql, urls_sql
from tests.oracle import assert_same, duck

DAY = 86_400


def write(folder, name: str, columns: dict) -> None:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


@pytest.mark.parametrize("seed", [1, 2])
def test_refunds_of_orders_with_events_on_many_days(spark, tmp_path, seed):
    rng = random.Random(seed)
    kinds = ["create", "create", "pay", "pay", "pay", "cancel", "modify", "PAY", None]
    times = [0, 899, 900, DAY - 1, DAY, DAY + 898, DAY + 899, 3 * DAY]
    rows = [(rng.choice([1, 1, 1, *range(2, 60)]), rng.choice(kinds), rng.choice(times), seq) for seq in range(400)]
    rows += rows[::7]  # events recorded twice
    rng.shuffle(rows)
    write(tmp_path, "order_events", dict(zip(["order_id", "event_type", "event_time", "seq"], zip(*rows, strict=True), strict=True)))
    assert assert_same(refunds.run_refunds_due(spark, str(tmp_path)), duck(tmp_path), orders_sql.REFUNDS_DUE_SQL) > 50


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_searches_at_equal_times_and_across_hours(spark, tmp_path, seed):
    rng = random.Random(seed)
    urls = ["/search?q=a", "/search?q=a", "/search?q=b", "/search?page=2&q=a&q=b", "/search?q=", "/search?xq=a", "/search", "/searches?q=a",
            "/item/1", "/item/2?q=a", "/items"]
    lines = []
    for _ in range(600):
        at = dt.datetime(2015, 5, 17) + dt.timedelta(seconds=rng.choice([60, 600, 1799, 1800]) * rng.randrange(40))
        ip = rng.choice(["1.1.1.1", "1.1.1.1", *(f"10.0.0.{i}" for i in range(20))])
        lines.append(f"{ip} - {at:%d/%m/%Y:%H:%M:%S} +0000 {rng.choice(['GET', 'GET', 'GET', 'POST'])} {rng.choice(urls)}".replace(" - ", " - - ", 1))
    write(tmp_path, "access_log_lines", {"line": lines[:300] + lines[:20]})
    write(tmp_path, "shop_log_lines", {"line": lines[300:]})
    assert assert_same(searches.run_search_clicks(spark, str(tmp_path)), duck(tmp_path), urls_sql.SEARCH_CLICKS_SQL) == 3


def test_lateness_of_records_appended_at_one_time_and_over_days(spark, tmp_path):
    rng = random.Random(4)
    start = dt.datetime(2017, 11, 26, tzinfo=dt.timezone.utc)
    appended = [start + dt.timedelta(microseconds=rng.choice([0, 1, 999_999, 1_000_000, DAY * 10 ** 6, rng.randrange(3 * DAY * 10 ** 6)]))
                for _ in range(300)]
    values = [f"1,2,3,pv,{int(t.timestamp()) - rng.choice([0, 0, 5, 3600, 3601, -30])}".encode() for t in appended]
    values[:3] = [b"", b"\xff\xfe", b"1,2,3,pv"]
    write(tmp_path, "behavior_messages", {
        "topic": ["hotitems"] * 300, "topic_partition": pa.array([i % 3 for i in range(300)], pa.int32()), "msg_offset": list(range(300)),
        "msg_ts": pa.array(appended, pa.timestamp("us", tz="UTC")), "msg_key": pa.nulls(300, pa.binary()), "msg_value": values})
    found = topic.run_topic_lateness(spark, str(tmp_path))
    assert assert_same(found, duck(tmp_path), topic_sql.TOPIC_LATENESS_SQL) > 10
    rows = found.collect()
    assert sum(r.records for r in rows) == 297 and max(rows).lost == 0
