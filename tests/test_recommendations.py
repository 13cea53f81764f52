"""Recommendations leave out what was bought and find purchases that were held back."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from eventide.plans import recommendations
from eventide.plans.recommendations import best_new_items, best_of_longest, item_recommendations, numbered
from eventide.session import checkpoint_root

SCHEMA = "user_id long, item_id long, category_id int, behavior string, ts timestamp"
NOW = dt.datetime(2026, 3, 2)


def test_held_out_purchases_are_found_more_often_than_by_popularity(spark):
    # Made-up shop: each user cares for one of six ranges of 30 items.
    rng = random.Random(11)
    own = lambda user: 10 ** 12 + user % 6 * 30 + rng.randrange(30)
    seen = {(user, own(user), 1, rng.choice(["pv", "pv", "cart", "fav", "buy"]), NOW) for user in range(150) for _ in range(16)}
    seen |= {(999, 10 ** 12 + i, 1, "buy", NOW) for i in range(170)} | {(1000, 10 ** 12, 1, "other", NOW)}
    bought = {(u, i) for u, i, _, b, _ in seen if b == "buy"}
    held = {(user, own(user)) for user in range(150)} - bought
    rows = [r for r in sorted(seen) if r[:2] not in held]

    found = item_recommendations(spark.createDataFrame(rows, SCHEMA)).collect()
    pairs = {(r.user_id, r.item_id) for r in found}
    assert len(pairs) == len(found) and not pairs & bought
    assert Counter(r.user_id for r in found) == {**dict.fromkeys(range(150), 10), 999: 10}
    popular = [i for i, _ in Counter(i for u, i in bought).most_common()]
    usual = {(u, i) for u in range(150) for i in [i for i in popular if (u, i) not in bought][:10]}
    assert len(pairs & held) > 2 * len(usual & held)


def test_no_behaviour_gives_no_recommendation(spark):
    assert item_recommendations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_values_are_numbered_once_and_without_gaps(spark):
    checkpoint_root(spark)
    rows = spark.createDataFrame([(i % 500 * 10 ** 12,) for i in range(900)], "k long").repartition(7)
    found = numbered(rows, "k", "n").collect()
    assert len(found) == 500 and sorted(r.n for r in found) == list(range(500))


@pytest.fixture(scope="module")
def fitted(spark):
    """A model of a made-up shop with 60 users and 400 items, of which the first are seen far more often, and what was bought."""
    checkpoint_root(spark)
    rng = random.Random(5)
    seen = {(user, int(400 * rng.random() ** 4)): rng.random() < 0.2 for user in range(60) for _ in range(40)}
    seen |= {(7, item): item % 10 > 0 for item in range(400)}
    rows = spark.createDataFrame([(u, i, 1.0, b) for (u, i), b in seen.items()], "user int, item int, weight float, bought boolean")
    model = ALS(userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=6, maxIter=3, seed=1).fit(rows)
    return model, {pair for pair, bought in seen.items() if bought}


@pytest.mark.parametrize("heads", [(2, 4), (16, 64), (16, 512), recommendations.HEADS])
def test_best_items_are_those_of_scoring_every_item(spark, fitted, monkeypatch, heads):
    model, bought = fitted
    monkeypatch.setattr(recommendations, "HEADS", heads)
    every = model.recommendForAllUsers(400).select("user", F.inline("recommendations")).collect()
    expected = {}
    for user, item, score in sorted(every, key=lambda r: (r.user, -r.rating, r.item)):
        if (user, item) not in bought and len(expected.setdefault(user, [])) < 10:
            expected[user].append((item, pytest.approx(score, rel=1e-5)))
    found = best_new_items(model, spark.createDataFrame(sorted(bought), "user int, item int"), 10).orderBy("user", "rank").collect()
    assert {u: [(r.item, r.score) for r in found if r.user == u] for u in range(60)} == expected


def test_most_users_are_done_without_scoring_every_item(fitted, monkeypatch):
    model, _ = fitted
    monkeypatch.setattr(recommendations, "HEADS", (16, 128))
    users = model.userFactors.select(F.col("id").alias("user"), "features", F.lit(5).alias("wanted"))
    found = Counter(r.user for r in best_of_longest(model, users).collect() if r.item >= 0)
    assert len(found) > 50 and set(found.values()) == {5}
