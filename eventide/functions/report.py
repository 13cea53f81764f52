"""Text of the printed ranking reports.

A report is one text block per window: a header of ``=`` signs, a time line with the
window end, one line per rank, and a footer. The labels are the shop's own Chinese
wording and must stay as they are: 时间 (time), 商品ID (item ID), 浏览量 (views),
流量 (traffic).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.timefmt import utc_timestamp_text


@dataclass(frozen=True)
class ReportStyle:
    header: str
    time_label: str
    rank_line: str  # printf pattern over (rank, key, cnt)
    footer: str


# Hot items from a file: 36 '=' and a newline above, 36 '=' and a blank line below.
ITEMS = ReportStyle("=" * 36 + "\n", "时间：", "No%d:  商品ID=%d  浏览量=%d\n", "=" * 36 + "\n\n")
# Hot items from the message topic: 41 '=' with no newline after them.
ITEMS_FROM_TOPIC = ReportStyle("=" * 41, "时间：", "No%d:  商品ID=%d  浏览量=%d\n", "=" * 36 + "\n\n")
# Hot URLs: 45 '=' lines and a space after the time label.
URLS = ReportStyle("=" * 45 + "\n", "时间： ", "No%d:  URL=%s  流量=%d\n", "=" * 45 + "\n\n")


def report_text(window_end: Column, ranked: Column, key_field: str, style: ReportStyle) -> Column:
    """Fold a sorted array of ``struct(rank, <key_field>, cnt)`` into one report string.

    The time line shows the window end in UTC, for example ``2026-03-02 01:05:00.0``.
    """
    lines = F.transform(ranked, lambda r: F.format_string(style.rank_line, r["rank"], r[key_field], r["cnt"]))
    return F.concat(F.lit(style.header), F.lit(style.time_label), utc_timestamp_text(window_end),
                    F.lit("\n"), F.array_join(lines, ""), F.lit(style.footer))
