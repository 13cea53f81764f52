"""Items viewed together against counting every pair, with users who viewed almost everything."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from eventide.plans import affinity

SCHEMA = "user_id long, item_id long, category_id int, behavior string, ts timestamp"
START = dt.datetime(2026, 3, 2, 12)


def best_partners(rows, n=3):
    baskets = defaultdict(set)
    for user, item, _, behavior, ts in rows:
        if behavior == "pv":
            baskets[user, ts.date()].add(item)
    together = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    ranked = defaultdict(list)
    for (item, other), count in sorted(together.items(), key=lambda x: (x[0][0], -x[1], x[0][1])):
        ranked[item].append((other, count))
    return {(item, rank, other, count) for item, found in ranked.items() for rank, (other, count) in enumerate(found[:n], 1)}


@pytest.mark.parametrize("common, large, largest", [(200, 1000, 10), (3, 12, 10), (3, 12, 2), (0, 1, 0)])
def test_partners_match_counting_every_pair(spark, monkeypatch, common, large, largest):
    monkeypatch.setattr(affinity, "COMMON_ITEMS", common)
    monkeypatch.setattr(affinity, "LARGE_BASKET", large)
    monkeypatch.setattr(affinity, "LARGEST_BASKETS", largest)
    rng = random.Random(3)
    view = lambda user, item, day: (user, item, 1, "pv", START + dt.timedelta(days=day))
    rows = [view(rng.randrange(40), int(rng.paretovariate(0.7)) % 60, rng.randrange(2)) for _ in range(500)]
    rows += [view(100, item, 0) for item in range(80)]  # viewed everything
    rows += [view(101 + i % 3, item, 1) for i in range(3) for item in range(i, 90, 2)]
    rows += [view(200, 999, 0), *rows[:50], (1, 5, 1, "buy", START)]  # an item viewed alone, repeated lines, no view
    found = affinity.items_viewed_together(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == best_partners(rows)


def test_no_views(spark):
    assert affinity.items_viewed_together(spark.createDataFrame([], SCHEMA)).count() == 0
