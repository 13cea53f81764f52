"""One key holding a third of all rows: results stay exact and the work is spread."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventide.operators.patterns import bursts, nearest_target, repeated_sequence
from tests.test_patterns import LOGIN_SCHEMA, ORDER_SCHEMA, brute_bursts, brute_outcomes, brute_sequences


def hot_logins(n=1500, seed=5):
    # Made-up login events: account 7 holds a third of them, spread over ten hours.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = 7 if i % 3 == 0 else rnd.randrange(100, 140)
        rows.append((user, rnd.choice(["a", "b"]), rnd.choice(["fail", "fail", "success"]),
                     rnd.randrange(36_000_000), i))
    return rows


def exchange_keys(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\(([^)]*)\)", plan)


def test_hot_account_bursts_and_sequences(spark):
    rows = hot_logins()
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    fail = F.col("event_type") == "fail"
    got = bursts(df, "user_id", fail, 60_000).drop("hits", "flush_time")
    assert Counter(tuple(r) for r in got.collect()) == Counter(brute_bursts(rows, 60_000))
    seqs = repeated_sequence(df, "user_id", fail, 60_000)
    got_seqs = [(r.first.user_id, r.first.ip, r.second.ip, r.second.event_type, r.first.event_time, r.first.seq)
                for r in seqs.collect()]
    assert Counter(got_seqs) == Counter(brute_sequences(rows, 60_000))
    # The rows are shuffled by (user, time bucket), never by user alone.
    for keys in exchange_keys(seqs) + exchange_keys(got):
        if "user_id" in keys:
            assert "_b" in keys or "_flush" in keys, keys


def test_hot_order_outcomes(spark):
    # Made-up order events: order 1 holds a third of them, created and paid all day.
    rnd = random.Random(9)
    rows = [(1 if i % 3 == 0 else rnd.randrange(2, 60), rnd.choice(["create", "pay", "pay", None]),
             rnd.randrange(86_400), i) for i in range(1200)]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    found = nearest_target(df, "order_id", F.col("event_type") == "create", F.col("event_type") == "pay",
                           "after", bucket=3600)
    got = [(r.order_id, "success" if r.target_time is not None and r.target_time - r.event_time < 900
            else "timeout", r.event_time, r.event_time + 900, r.seq) for r in found.collect()]
    assert Counter(got) == Counter(brute_outcomes(rows, 900))
    big = [k for k in exchange_keys(found) if k.startswith("order_id") and "_b" in k]
    assert big, exchange_keys(found)
