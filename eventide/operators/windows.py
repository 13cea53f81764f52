"""Sliding-window counts, top-N per group and the ranking report.

Windows are half-open ``[start, end)``, aligned to the epoch, and labelled by their
exclusive end, like Spark's ``window`` function.

Batch counts use *panes* (Li et al., "No pane, no gain", 2005): when the size is a
multiple of the slide, rows are first counted per key and slide-long pane, with a
map-side partial aggregate, and only those pane counts are fanned out to the
``size / slide`` windows that contain them. The per-row work is one hash-aggregate update
instead of one per window, and a hot key collapses to one row per pane before any
shuffle. Where only the most frequent keys of each window are wanted, panes of keys that cannot
be among them are left out before that (:func:`contenders`). Streams keep pane counts too (see :mod:`eventide.streaming.panes`);
:func:`streaming_window_counts` leaves the counts to Spark's state instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.report import ReportStyle, report_text
from eventide.functions.timefmt import duration_us, floor_to


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def sliding_counts(df: DataFrame, keys: str | Sequence[str], ts: str = "ts",
                   size: str = "1 hour", slide: str = "5 minutes", where: Column | None = None,
                   method: str = "panes", best: int | None = None) -> DataFrame:
    """Rows per key and sliding window: ``window_end, <keys>, cnt`` (batch frames).

    ``where`` selects the rows that count. ``method="window"`` uses Spark's ``window``
    fan-out instead of panes; both give the same rows. With ``best``, only the counts of the
    ``best`` keys that :func:`top_n` ranks in each window are sure to be there and whole.
    """
    keys = _as_list(keys)
    size_us, slide_us = duration_us(size), duration_us(slide)
    src = df.where(where) if where is not None else df
    if method == "window" or size_us % slide_us:
        w = F.window(F.col(ts), f"{size_us} microseconds", f"{slide_us} microseconds")
        return (src.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
                .select(F.col("w.end").alias("window_end"), *keys, "cnt"))
    pane = floor_to(F.unix_micros(F.col(ts)), slide_us)
    panes = src.groupBy(*keys, pane.alias("pane_us")).agg(F.count(F.lit(1)).alias("n"))
    if best is not None:
        panes = contenders(panes, keys, size_us, slide_us, best)
    return windows_of_panes(panes, keys, size_us, slide_us)


def contenders(panes: DataFrame, keys: Sequence[str], size_us: int, slide_us: int, n: int) -> DataFrame:
    """The pane counts without those of keys that cannot be among the ``n`` that :func:`top_n` ranks in a window.

    Every window holds a whole *block* of about half its length, and the block's ``n`` first keys count
    at least as much in the window. A key whose panes within a window's length come to less than the
    last of them, or to as much with a key that sorts after it, cannot rank there. So quiet times, when most keys
    come once, leave few keys too. Ranks found from what is left are exact, ties included.
    """
    length = gcd(size_us, slide_us)
    if size_us == length:
        return panes
    width = size_us // length
    block_us = (width + 1) // 2 * length
    block = floor_to(F.col("pane_us"), block_us)
    before = (size_us - length) // block_us  # a pane's windows hold a block from so many before its own to one after it
    counts = panes.groupBy(block.alias("block"), *keys).agg(F.sum("n").alias("cnt"))
    reached = top_n(counts, "block", keys, n).where(F.col("rank") == n)
    near = F.sequence(F.col("block") - block_us, F.col("block") + before * block_us, F.lit(block_us))
    last = F.struct((-F.col("cnt")).alias("less"), *keys)  # ascending in the order of ranks
    needed = (reached.select(F.explode(near).alias("block"), last.alias("last")).groupBy("block")
              .agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("blocks")).where(F.col("blocks") == before + 2))
    ahead = F.struct((-F.col("around")).alias("less"), *keys) <= F.col("last")
    around = Window.partitionBy(*keys).orderBy("pane_us").rangeBetween(length - size_us, size_us - length)
    return (panes.withColumn("around", F.sum("n").over(around)).withColumn("block", block)
            .join(needed, "block", "left").where(F.coalesce(ahead, F.lit(True))).select(panes.columns))


def window_ends(us: Column, size_us: int, slide_us: int) -> tuple[Column, Column]:
    """The ends of the first and of the last window that hold a time."""
    last = floor_to(us, slide_us) + F.lit(size_us)
    return last - floor_to(last - us - 1, slide_us), last


def windows_of_panes(panes: DataFrame, keys: Sequence[str], size_us: int, slide_us: int,
                     after: int | None = None, until: int | None = None) -> DataFrame:
    """Counts per window, ``window_end, <keys>, cnt``, from pane counts, which may name a pane several times.

    With ``after`` and ``until``, only windows that end after the one and not after the other.
    """
    first, last = window_ends(F.col("pane_us"), size_us, slide_us)
    fanned = panes.select(*keys, F.explode(F.sequence(first, last, F.lit(slide_us))).alias("end_us"), "n")
    if after is not None:
        fanned = fanned.where(F.col("end_us") > after)
    if until is not None:
        fanned = fanned.where(F.col("end_us") <= until)
    return (fanned.groupBy("end_us", *keys).agg(F.sum("n").alias("cnt"))
            .select(F.timestamp_micros("end_us").alias("window_end"), *keys, "cnt"))


def streaming_window_counts(df: DataFrame, keys: str | Sequence[str], ts: str = "ts",
                            size: str = "1 hour", slide: str = "5 minutes",
                            where: Column | None = None, delay: str = "0 seconds") -> DataFrame:
    """Rows per key and window on a stream; each window is emitted once, when it closes.

    Every row advances event time, including rows that ``where`` rejects: the predicate
    mentions the event-time column, which keeps the optimizer from moving it below the
    watermark.
    """
    keys = _as_list(keys)
    src = df.withWatermark(ts, delay)
    if where is not None:
        src = src.where(F.when(where, F.col(ts)).isNotNull())
    w = F.window(F.col(ts), size, slide)
    return (src.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.end").alias("window_end"), *keys, "cnt"))


def tumbling_counts(df: DataFrame, keys: str | Sequence[str], bucket: Column, bucket_name: str,
                    where: Column | None = None) -> DataFrame:
    """Rows per key and non-overlapping bucket (for example a UTC day)."""
    keys = _as_list(keys)
    src = df.where(where) if where is not None else df
    return src.groupBy(bucket.alias(bucket_name), *keys).agg(F.count(F.lit(1)).alias("cnt"))


def top_n(counts: DataFrame, group_cols: str | Sequence[str], key_cols: str | Sequence[str],
          n: int, count_col: str = "cnt") -> DataFrame:
    """The ``n`` largest counts per group, ranked from 1 by count then key ascending.

    ``row_number() <= n`` lets Spark plan a ``WindowGroupLimit`` on both sides of the
    shuffle, so only ``n`` rows per group and map partition cross the network.
    """
    group_cols, key_cols = _as_list(group_cols), _as_list(key_cols)
    order = [F.col(count_col).desc()] + [F.col(k).asc() for k in key_cols]
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def ranking_report(ranked: DataFrame, key_col: str, style: ReportStyle,
                   group_col: str = "window_end") -> DataFrame:
    """One report row per window from top-N rows: ``window_end, report``.

    A window holds at most ``n`` ranked rows, so collecting them is bounded.
    """
    rows = F.sort_array(F.collect_list(F.struct("rank", key_col, "cnt")))
    return (ranked.groupBy(group_col).agg(rows.alias("ranked"))
            .select(group_col, report_text(F.col(group_col), F.col("ranked"), key_col, style).alias("report")))
