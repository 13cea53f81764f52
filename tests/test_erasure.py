"""Erased users leave the table and the quarantine, and stay out of later loads."""

from __future__ import annotations

from eventide.plans.erasure import erase_users, land_behavior_lines

DAY = 86_400
# Made up for the test; user 7 is alone on the second day.
LINES = ["7,1,1,pv,0", "8,1,1,pv,0", "8,1,1,pv,0", " 7 ,2,1,buy,5", f"7,1,1,pv,{DAY}", f"8,3,1,cart,{2 * DAY}", f"9,3,1,cart,{2 * DAY}",
         "7,broken", "user 7: broken", "77,broken", "8,7,broken", "no digits", "99999999999999999999,1", ""]


def test_erased_users_are_gone_and_stay_gone(spark, tmp_path):
    table, quarantine, listed = (str(tmp_path / name) for name in ("table", "quarantine", "erased"))
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")

    def stored():
        rows = spark.read.parquet(table).select("user_id", "item_id", "behavior").collect()
        return sorted(map(tuple, rows)), sorted(r.line for r in spark.read.parquet(quarantine).collect())

    land_behavior_lines(lines, table, quarantine, listed)
    rows, rejects = stored()
    assert len(rows) == 7 and len(rejects) == 7
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "table" / "event_date=1970-01-03").iterdir()}

    erased = spark.createDataFrame([(7,), (7,), (1234,), (None,)], "user_id long")
    left = ([r for r in rows if r[0] != 7], [x for x in rejects if x not in ("7,broken", "user 7: broken")])
    erase_users(erased, table, quarantine, listed)
    assert stored() == left
    assert untouched == {p: p.stat().st_mtime_ns for p in (tmp_path / "table" / "event_date=1970-01-03").iterdir()}

    erase_users(erased, table, quarantine, listed)
    assert stored() == left
    land_behavior_lines(lines, table, quarantine, listed)
    assert stored() == left

    erase_users(spark.createDataFrame([(9,)], "user_id long"), table, quarantine, listed)
    assert stored() == ([r for r in left[0] if r[0] != 9], left[1])
