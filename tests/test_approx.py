"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from eventide.plans import items, orders, urls
from eventide.plans.items_sql import ITEM_WINDOW_COUNTS_SQL
from eventide.plans.urls_sql import URL_DISTINCT_IPS_EXACT_SQL
from tests.oracle import duck

WINDOW_USERS_EXACT_SQL = ITEM_WINDOW_COUNTS_SQL.replace(
    "SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS cnt\nFROM windowed GROUP BY ALL",
    "SELECT make_timestamp(end_s * 1000000) AS window_end, count(DISTINCT user_id) AS users\n"
    "FROM windowed GROUP BY ALL").replace("SELECT item_id, (epoch_s", "SELECT item_id, user_id, (epoch_s")


def test_hot_items_approx_error_bounds(spark, sf01_dir):
    con = duck(sf01_dir)
    exact = defaultdict(dict)
    for end, item, cnt in con.execute(ITEM_WINDOW_COUNTS_SQL).fetchall():
        exact[end][item] = cnt
    got = defaultdict(list)
    for r in items.run_hot_items_approx(spark, sf01_dir).collect():
        got[r.window_end].append((r.rank, r.item_id, r.est_cnt))
    assert set(got) == set(exact)
    for end, counts in exact.items():
        total = sum(counts.values())
        ordered = sorted(counts.values(), reverse=True)
        c3 = ordered[2] if len(ordered) >= 3 else 0
        listed = sorted(got[end])
        assert [r[0] for r in listed] == list(range(1, min(3, len(counts)) + 1))
        for _, item, est in listed:
            assert abs(est - counts.get(item, 0)) <= 0.001 * total
            assert counts.get(item, 0) >= c3 - 0.002 * total
        names = {item for _, item, _ in listed}
        assert all(i in names for i, c in counts.items() if c > c3 + 0.002 * total)
        ests = [(-est, item) for _, item, est in listed]
        assert ests == sorted(ests)


def test_window_distinct_users_within_bounds(spark, sf01_dir):
    exact = {end: n for end, n in duck(sf01_dir).execute(WINDOW_USERS_EXACT_SQL).fetchall()}
    got = {r.window_end: r.users_est for r in items.run_window_distinct_users_approx(spark, sf01_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_url_distinct_ips_within_bounds(spark, sf01_dir):
    exact = {(d, u): n for d, u, n in duck(sf01_dir).execute(URL_DISTINCT_IPS_EXACT_SQL).fetchall()}
    got = {(r.day, r.url): r.ips_est for r in urls.run_url_distinct_ips_approx(spark, sf01_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v <= 100:
            assert got[k] == v
        assert abs(got[k] - v) <= 0.10 * v


def test_pay_latency_quantiles_rank_error(spark, sf01_dir):
    lat = defaultdict(list)
    for r in orders.run_order_pay_latency(spark, sf01_dir).collect():
        lat[r.create_time - r.create_time % 3600].append(r.latency_s)
    got = orders.run_pay_latency_quantiles(spark, sf01_dir).collect()
    assert len(got) == len(lat)
    for r in got:
        values = sorted(lat[int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp())])
        assert r.paid == len(values)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            target = q * len(values)
            assert below - 1 <= target <= at_most + 1


def test_approximate_ranking_is_as_long_as_asked(spark):
    rows = spark.range(200).selectExpr("id AS user_id", "id AS item_id", "1 AS category_id", "'pv' AS behavior",
                                       "TIMESTAMP '2026-03-02 10:00:00' AS ts")
    assert {r["count"] for r in items.hot_items_approx(rows, n=120).groupBy("window_end").count().collect()} == {120}
