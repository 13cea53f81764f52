"""Login bursts, fail sequences and order outcomes: fixtures, edge cases and brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from eventide.plans.logins import ip_login_bursts, login_alert_summary, login_bursts, login_fail_sequences
from eventide.plans.orders import (late_paid_orders, order_outcomes, order_pay_latency, order_timeouts, read_outcomes,
                                   unmatched_pays, write_outcomes)

LOGIN_SCHEMA = "user_id long, ip string, event_type string, event_time long, seq long"
ORDER_SCHEMA = "order_id long, event_type string, event_time long, seq long"


def logins(spark, rows):
    return spark.createDataFrame([(u, ip, t, ms, i) for i, (u, ip, t, ms) in enumerate(rows)], LOGIN_SCHEMA)


def orders(spark, rows):
    return spark.createDataFrame([(o, t, s, i) for i, (o, t, s) in enumerate(rows)], ORDER_SCHEMA)


def test_bursts_of_one_user(spark):
    # Login events made up for the test.
    ev = logins(spark, [(41, "10.0.3.7", "fail", 1_772_500_000_000), (41, "10.0.3.8", "fail", 1_772_500_000_700),
                        (41, "10.0.3.9", "fail", 1_772_500_001_900), (52, "10.0.8.1", "success", 1_772_500_002_000)])
    for gap in ("2 seconds", None):
        got = [(r.user_id, r.ip, r.event_type, r.event_time) for r in login_bursts(ev, gap).collect()]
        assert got == [(41, "10.0.3.7", "fail", 1_772_500_000_000)]


def test_sequences_of_one_user(spark):
    ev = logins(spark, [(41, "10.0.3.7", "fail", 1_772_500_000_000), (41, "10.0.3.8", "fail", 1_772_500_000_900),
                        (41, "10.0.3.8", "fail", 1_772_500_001_000), (41, "10.0.3.9", "fail", 1_772_500_002_400),
                        (52, "10.0.8.1", "fail", 1_772_500_003_000), (52, "10.0.8.1", "success", 1_772_500_003_000)])
    got = sorted((r.user_id, r.first_ip, r.second_ip, r.event_type) for r in login_fail_sequences(ev).collect())
    assert got == [(41, "10.0.3.7", "10.0.3.8", "fail"), (41, "10.0.3.8", "10.0.3.8", "fail")]


def test_orders_in_time_and_late(spark):
    ev = orders(spark, [(7, "create", 1_772_500_000), (8, "create", 1_772_500_030), (7, "pay", 1_772_503_600),
                        (8, "pay", 1_772_500_090)])
    got = sorted((r.order_id, r.status, r.deadline) for r in order_outcomes(ev).collect())
    assert got == [(7, "timeout", 1_772_500_900), (8, "success", 1_772_500_930)]


def test_rewritten_outcomes_leave_no_stale_rows(spark, tmp_path):
    folder = str(tmp_path / "outcomes")
    unpaid = [(7, "create", 1_772_500_000)]
    for events, status in ((unpaid, "timeout"), (unpaid + [(7, "pay", 1_772_500_060)], "success")):
        write_outcomes(order_outcomes(orders(spark, events)), folder)
        assert [r.status for r in read_outcomes(spark, folder).collect()] == [status]


def _code(rows, kind):
    """Events as (type, time) pairs from a compact code such as 'F0 S500 F1000'."""
    out = []
    for tok in rows.split():
        out.append((kind[tok[0]], int(tok[1:])))
    return out


@pytest.mark.parametrize("code,expected", [
    ("F0", []), ("F0 F2000", [0]), ("F0 F2001", []), ("F0 S500 F1000", [0]), ("F0 F1000 F2500 F3500", [0]),
])
def test_burst_edges(spark, code, expected):
    ev = logins(spark, [(1, "ip", t, ms) for t, ms in _code(code, {"F": "fail", "S": "success"})])
    assert sorted(r.event_time for r in login_bursts(ev).collect()) == expected


@pytest.mark.parametrize("code,expected", [
    ("F0 F500", []), ("F0 F500 S600 F1000", [0]), ("F0 S100 F500 F1000", []), ("F0 F1000 F1999", [0]),
    ("F0 F1000 F2000", []), ("F0 F100 F200 F300 F400", [0, 100, 200]),
])
def test_sequence_edges(spark, code, expected):
    ev = logins(spark, [(1, "ip", t, ms) for t, ms in _code(code, {"F": "fail", "S": "success"})])
    assert sorted(r.first_time for r in login_fail_sequences(ev).collect()) == expected


@pytest.mark.parametrize("code,expected", [
    ("C0 P899", ["success"]), ("C0 P900", ["timeout"]), ("C0 P0", ["success"]), ("C0", ["timeout"]),
    ("P0", []), ("P0 C1", ["timeout"]), ("C0 P1 P2", ["success"]), ("C0 C1 P2", ["success", "success"]),
    ("C0 C600 P1000", ["timeout", "success"]),
])
def test_order_edges(spark, code, expected):
    ev = orders(spark, [(1, t, s) for t, s in _code(code, {"C": "create", "P": "pay"})])
    got = [r.status for r in order_outcomes(ev).orderBy("create_time", "seq").collect()]
    assert got == expected


# Brute-force models --------------------------------------------------------------------

def bag(rows):
    """Rows as a multiset, so that nulls need no ordering."""
    return Counter(tuple(r) for r in rows)


def brute_bursts(rows, gap):
    out = []
    for u in {r[0] for r in rows}:
        fails = sorted((r for r in rows if r[0] == u and r[2] == "fail"), key=lambda r: (r[3], r[4]))
        groups = {}
        for f in fails:
            first = min(g[3] for g in fails if f[3] - gap <= g[3] <= f[3])
            groups.setdefault(first + gap, []).append(f)
        out += [g[0] for g in groups.values() if len(g) >= 2]
    return out


def brute_sequences(rows, within):
    out = []
    for u in {r[0] for r in rows}:
        ev = sorted((r for r in rows if r[0] == u), key=lambda r: (r[3], r[4]))
        for i, a in enumerate(ev):
            if a[2] != "fail" or i + 1 >= len(ev) or ev[i + 1][2] != "fail":
                continue
            later = [c for c in ev[i + 2:] if c[2] == "fail"]
            if later and later[0][3] - a[3] < within:
                b = ev[i + 1]
                out.append((u, a[1], b[1], b[2], a[3], a[4]))
    return out


def brute_outcomes(rows, bound):
    out = []
    for o in {r[0] for r in rows}:
        ev = sorted((r for r in rows if r[0] == o), key=lambda r: (r[2], r[3]))
        for i, c in enumerate(ev):
            if c[1] != "create":
                continue
            pays = [p for p in ev[i + 1:] if p[1] == "pay"]
            ok = bool(pays) and pays[0][2] - c[2] < bound
            out.append((o, "success" if ok else "timeout", c[2], c[2] + bound, c[3]))
    return out


def random_logins(seed, n=300, users=4, span=20_000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = rnd.choice(["fail", "fail", "fail", "success", "FAIL", None])
        rows.append((rnd.randrange(users), rnd.choice(["a", "b", None]), t, rnd.randrange(span), i))
    # Repeated rows keep their seq, as a redelivered event does.
    rows += [rows[rnd.randrange(len(rows))] for _ in range(15)]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", [None, 1000])
def test_bursts_match_brute_force(spark, seed, bucket):
    from eventide.operators.patterns import bursts
    from pyspark.sql import functions as F
    rows = random_logins(seed)
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    got = bursts(df, "user_id", F.col("event_type") == "fail", 700, bucket=bucket).drop("hits", "flush_time").collect()
    assert bag(got) == bag(brute_bursts(rows, 700))


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_sequences_match_brute_force(spark, seed):
    rows = random_logins(seed, span=8000)
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    got = bag(login_fail_sequences(df, within="900 milliseconds").collect())
    assert got == bag(brute_sequences(rows, 900))


@pytest.mark.parametrize("seed", [4, 7])
def test_sequences_across_buckets(spark, seed):
    from eventide.operators.patterns import repeated_sequence
    from pyspark.sql import functions as F
    rows = random_logins(seed, span=8000)
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    found = repeated_sequence(df, "user_id", F.col("event_type") == "fail", 900, bucket=1000)
    got = bag((r.first.user_id, r.first.ip, r.second.ip, r.second.event_type, r.first.event_time, r.first.seq)
              for r in found.collect())
    assert got == bag(brute_sequences(rows, 900))


def random_orders(seed, n=300, orders_=5, span=30_000):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(orders_), rnd.choice(["create", "pay", "pay", "PAY", "modify", None]),
             rnd.randrange(span), i) for i in range(n)]
    rows += [rows[rnd.randrange(len(rows))] for _ in range(10)]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_outcomes_match_brute_force(spark, seed):
    rows = random_orders(seed)
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = bag(order_outcomes(df, bound="900 seconds").collect())
    assert got == bag(brute_outcomes(rows, 900))
    # The hour-long buckets split these 30 000 s; a timeout plus a success is every create.
    assert order_timeouts(df).count() + order_outcomes(df).where("status = 'success'").count() == sum(got.values())


@pytest.mark.parametrize("seed", [8, 9])
def test_first_pay_and_unmatched_pays(spark, seed):
    rows = random_orders(seed, span=20_000)
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    want_latency, want_late, want_unmatched = [], [], []
    for o in {r[0] for r in rows}:
        ev = sorted((r for r in rows if r[0] == o), key=lambda r: (r[2], r[3]))
        for i, e in enumerate(ev):
            if e[1] == "create":
                pays = [p for p in ev[i + 1:] if p[1] == "pay"]
                if pays and pays[0][2] - e[2] < 900:
                    want_latency.append((o, e[3], e[2], pays[0][2], pays[0][2] - e[2]))
                elif pays:
                    want_late.append((o, e[3], e[2], pays[0][2], pays[0][2] - e[2]))
            elif e[1] == "pay" and not any(c[1] == "create" for c in ev[:i]):
                want_unmatched.append((o, e[2], e[3]))
    assert bag(order_pay_latency(df).collect()) == bag(want_latency)
    assert bag(late_paid_orders(df).collect()) == bag(want_late)
    assert bag(unmatched_pays(df).collect()) == bag(want_unmatched)


def test_ip_bursts_and_summary(spark):
    rows = random_logins(11, span=6000)
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    want = brute_bursts([(r[1], r[0], r[2], r[3], r[4]) for r in rows if r[1] is not None], 2000)
    got = bag(ip_login_bursts(df).collect())
    assert got == bag((w[0], w[1], w[3], w[4]) for w in want)
    summary = {r.user_id: (r.bursts, r.sequences) for r in login_alert_summary(df).collect()}
    b = brute_bursts(rows, 2000)
    s = brute_sequences(rows, 2000)
    for u, (nb, ns) in summary.items():
        assert nb == sum(1 for x in b if x[0] == u) and ns == sum(1 for x in s if x[0] == u)
    assert set(summary) == {x[0] for x in b} | {x[0] for x in s}
