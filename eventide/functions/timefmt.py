"""Time arithmetic and formatting that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000, "week": 604_800_000_000,
}


def duration_us(text: str | int) -> int:
    """Microseconds in a duration such as ``"1 hour"``, ``"5 minutes"`` or ``"2 seconds"``.

    An integer is taken as microseconds already.
    """
    if isinstance(text, int):
        return text
    total = 0
    for num, unit in re.findall(r"(\d+)\s*([a-z]+)", text.lower()):
        unit = unit.rstrip("s") if unit not in ("s", "ms") else unit
        unit = {"s": "second", "ms": "millisecond", "sec": "second", "min": "minute",
                "h": "hour", "d": "day"}.get(unit, unit)
        if unit not in _UNITS_US:
            raise ValueError(f"unknown time unit in {text!r}")
        total += int(num) * _UNITS_US[unit]
    if total < 0 or not re.search(r"\d", text):
        raise ValueError(f"not a duration: {text!r}")
    return total


def duration_ms(text: str | int) -> int:
    us = duration_us(text)
    if us % 1000:
        raise ValueError(f"{text!r} is not a whole number of milliseconds")
    return us // 1000


def floor_to(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (exact integer arithmetic)."""
    return us - F.pmod(us, F.lit(step_us))


def utc_timestamp_text(ts: Column) -> Column:
    """A TIMESTAMP as UTC text ``yyyy-MM-dd HH:mm:ss.S``, whatever the session time zone.

    Built from the epoch value with integer arithmetic, so daylight-saving gaps of the
    session zone cannot shift it. The last digit is the tenth of a second.
    """
    us = F.unix_micros(ts)
    secs = F.floor(us / 1_000_000).cast("long")
    day_secs = F.pmod(secs, F.lit(86400))
    date = F.date_from_unix_date(F.floor(secs / 86400).cast("int")).cast("string")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(date, F.lit(" "), two(F.floor(day_secs / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(day_secs, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(day_secs, F.lit(60))),
                    F.lit("."), F.floor(F.pmod(us, F.lit(1_000_000)) / 100_000).cast("string"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
