"""Each address that is new to an account gives one notice, however the sign-ins are cut into runs."""

from __future__ import annotations

import random

from eventide.plans.sign_ins import note_sign_ins, sign_in_notices

SCHEMA = "user_id long, ip string, event_type string, event_time long, seq long"


def notices(logins: list[tuple]) -> list[tuple]:
    """The definition, sign-in by sign-in."""
    known, out = {}, []
    for seq, user, ip, time in sorted({(s, u, ip, t) for u, ip, kind, t, s in logins if kind == "success" and ip is not None}):
        if known.get(user) and ip not in known[user]:
            out.append((user, ip, time, seq))
        known.setdefault(user, set()).add(ip)
    return sorted(out)


def test_cuts_and_repeated_runs_change_nothing(spark, tmp_path):
    rng = random.Random(3)
    logins = [(rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["a", "b", "c", "A", "", None, f"ip{rng.randrange(30)}"]),
               rng.choice(["success", "success", "fail", "Success", None]), rng.randrange(1000), seq) for seq in range(200)]
    expected = notices(logins)
    assert len(expected) > 20
    for number, cuts in enumerate(([], [1, 60, 61, 150])):
        table = str(tmp_path / f"addresses-{number}")
        for a, b in zip([0, *cuts], [*cuts, len(logins)], strict=True):
            run = spark.createDataFrame(logins[a:b] + logins[a:b][:2], SCHEMA)
            note_sign_ins(run, table)
            note_sign_ins(run, table)
        assert sorted(map(tuple, sign_in_notices(spark, table).collect())) == expected


def test_a_run_that_was_cut_off_is_finished_by_running_it_again(spark, tmp_path):
    """Part of a run's addresses reached the table, but not the account's first one."""
    table = str(tmp_path / "addresses")
    spark.createDataFrame([(1, "b", 2, 20, True)], "user_id long, ip string, seq long, event_time long, notice boolean").write.parquet(table)
    note_sign_ins(spark.createDataFrame([(1, "a", "success", 10, 1), (1, "b", "success", 20, 2), (1, "c", "success", 30, 3)], SCHEMA), table)
    assert sorted(map(tuple, sign_in_notices(spark, table).collect())) == [(1, "b", 20, 2), (1, "c", 30, 3)]


def test_a_run_without_sign_ins(spark, tmp_path):
    table = str(tmp_path / "addresses")
    note_sign_ins(spark.createDataFrame([(1, "a", "fail", 10, 1)], SCHEMA), table)
    assert sign_in_notices(spark, table).count() == 0
