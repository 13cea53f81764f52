"""The table of order statuses does not depend on how its events are split into runs."""

from __future__ import annotations

import random
from itertools import groupby

from eventide.plans.history import merge_status_history, status_history

SCHEMA = "order_id long, event_type string, event_time long, seq long"
DAY = 86_400


def made_up_events(rng: random.Random) -> list[tuple]:
    """Events over five days: equal times, equal neighbours, one order with a third of all events."""
    events = [(rng.choice([1, 1, 1, *range(2, 9)]), rng.choice(["create", "create", "pay", "modify", "PAY", None]),
               rng.choice([0, DAY - 1, DAY, rng.randrange(5 * DAY)]), seq) for seq in range(160)]
    rng.shuffle(events)
    return events


def periods(events: list[tuple]) -> set[tuple]:
    """The definition: per order, one period for each change of status."""
    out = set()
    known = sorted({(o, t, seq, s) for o, s, t, seq in events if s is not None})
    for order, rows in groupby(known, key=lambda e: e[0]):
        starts = [next(same) for _, same in groupby(rows, key=lambda e: e[3])]
        for this, after in zip(starts, [*starts[1:], None], strict=True):
            out.add((order, this[2], this[3], this[1], after and after[1], after is None))
    return out


def test_any_split_and_order_of_runs_gives_the_same_table(spark, tmp_path):
    rng = random.Random(5)
    events = made_up_events(rng)
    for number, cuts in enumerate(([], [40], [5, 90, 150])):
        table = str(tmp_path / f"periods-{number}")
        runs = [events[a:b] for a, b in zip([0, *cuts], [*cuts, len(events)], strict=True)]
        for run in [*runs, rng.choice(runs)]:  # one run comes twice, with repeated rows
            merge_status_history(spark.createDataFrame(run + run[:3], SCHEMA), table)
        found = [tuple(r) for r in status_history(spark, table).collect()]
        assert len(found) == len(set(found)) and set(found) == periods(events)


def test_a_late_event_cuts_a_period_and_makes_a_hidden_event_start_one(spark, tmp_path):
    table = str(tmp_path / "periods")
    merge_status_history(spark.createDataFrame([(7, "create", 10, 1), (7, "create", 3 * DAY, 3)], SCHEMA), table)
    assert [tuple(r) for r in status_history(spark, table).collect()] == [(7, 1, "create", 10, None, True)]
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "periods").rglob("*.parquet")}
    merge_status_history(spark.createDataFrame([(7, "create", 10, 1)], SCHEMA), table)
    assert before == {p: p.stat().st_mtime_ns for p in (tmp_path / "periods").rglob("*.parquet")}
    merge_status_history(spark.createDataFrame([(7, "pay", DAY, 2)], SCHEMA), table)
    assert sorted(tuple(r) for r in status_history(spark, table).collect()) == [
        (7, 1, "create", 10, DAY, False), (7, 2, "pay", DAY, 3 * DAY, False), (7, 3, "create", 3 * DAY, None, True)]


def test_a_run_without_usable_events(spark, tmp_path):
    table = str(tmp_path / "periods")
    merge_status_history(spark.createDataFrame([(7, None, 10, 1)], SCHEMA), table)
    assert status_history(spark, table).count() == 0
    merge_status_history(spark.createDataFrame([(7, "pay", 10, 1)], SCHEMA), table)
    assert status_history(spark, table).count() == 1
