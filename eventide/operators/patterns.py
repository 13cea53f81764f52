"""Event patterns over one key's time line: bursts, repeated-event sequences and
followed-by matches, as batch DataFrame operators.

All operators order a key's events by ``(time, seq)``: ``time`` is an integer event time
(any unit, bounds are given in the same unit) and ``seq`` breaks ties. Repeated rows are
separate events.

Scale. A per-key window would send all of one key's rows to one task, and a single key
(a brute-force account, a test order) can hold a large share of the data. The operators
therefore cut each key's time line into *buckets* of fixed length and partition by
``(key, bucket)``:

* bounded patterns (bursts, sequences) copy the few rows within one bound of a bucket
  edge into the neighbouring bucket as read-only context, so every row still sees all
  the rows its bound reaches;
* unbounded look-ups (the first pay after a create, the last create before a pay) are
  solved inside the bucket first, and the rest through a small per-(key, bucket)
  summary whose size does not grow with the rows of a key.

Everything else is hash aggregation with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import floor_to

HOUR_MS = 3_600_000


def _bucket_len(bound: int, unit_per_hour: int, factor: int = 4) -> int:
    return max(factor * bound, unit_per_hour)


def bursts(events: DataFrame, key: str, is_hit: Column, gap: int | None, time: str = "event_time",
           seq: str = "seq", min_count: int = 2, bucket: int | None = None,
           unit_per_hour: int = HOUR_MS) -> DataFrame:
    """Groups of hits flushed together by a timer rule; one row per group, its first hit.

    Rule: a hit at ``t`` is flushed at ``gap`` plus the key's earliest hit time in
    ``[t - gap, t]``; hits with equal flush time form a group. Groups with at least
    ``min_count`` rows are returned as their first row by ``(time, seq)``, with all input
    columns plus ``hits`` and ``flush_time``. ``gap=None`` makes one group of all of a key's
    hits, which no timer flushes.
    """
    cols = events.columns
    hits = events.where(is_hit)
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col(time), F.col(seq))
    if gap is None:
        grouped = hits.groupBy(key, F.lit(None).cast("long").alias("_flush"))
    else:
        blen = bucket or _bucket_len(gap, unit_per_hour)
        start = floor_to(F.col(time), blen)
        near_end = F.col(time) - start >= blen - gap
        copies = F.when(near_end, F.array(F.struct(start.alias("b"), F.lit(False).alias("ctx")),
                                          F.struct((start + blen).alias("b"), F.lit(True).alias("ctx"))))
        copies = copies.otherwise(F.array(F.struct(start.alias("b"), F.lit(False).alias("ctx"))))
        spread = (hits.select(*cols, F.explode(copies).alias("_c"))
                  .select(*cols, F.col("_c.b").alias("_b"), F.col("_c.ctx").alias("_ctx")))
        # A hit's earliest neighbour is the first hit at or after ``t - gap``. Each hit marks its
        # own time and asks at ``t - gap``; going back in time, the answer is the last mark
        # passed, so one sorted scan serves a key however many hits its gap holds.
        sides = F.array(F.struct(F.col(time).alias("at"), F.lit(False).alias("asks")),
                        F.struct((F.col(time) - gap).alias("at"), F.lit(True).alias("asks")))
        scan = (Window.partitionBy(key, "_b").orderBy(F.col("_s.at").desc(), F.col("_s.asks"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        mark = F.when(~F.col("_s.asks"), F.col(time))
        flushed = (spread.withColumn("_s", F.explode(sides)).where(~(F.col("_ctx") & F.col("_s.asks")))
                   .withColumn("_flush", F.last(mark, ignorenulls=True).over(scan) + gap)
                   .where(F.col("_s.asks")))
        grouped = flushed.groupBy(key, "_flush")
    agg = grouped.agg(F.count(F.lit(1)).alias("hits"), F.min_by(row, order).alias("_first"))
    return agg.where(F.col("hits") >= min_count).select(
        *[F.col(f"_first.{c}").alias(c) for c in cols], "hits", F.col("_flush").alias("flush_time"))


def repeated_sequence(events: DataFrame, key: str, is_hit: Column, within: int,
                      time: str = "event_time", seq: str = "seq", bucket: int | None = None,
                      unit_per_hour: int = HOUR_MS) -> DataFrame:
    """Matches of hit, next-event hit, then the next hit after that, spanning under ``within``.

    For a key's events in ``(time, seq)`` order, a match ``(a, b, c)`` has ``a`` a hit,
    ``b`` the very next event and a hit, and ``c`` the first hit after ``b`` (other
    events may lie between), with ``c.time - a.time < within``. Every hit starts at most
    one match, so matches overlap. Returns ``a`` and ``b`` as structs ``first`` and
    ``second`` holding all input columns, plus ``third_time``.
    """
    cols = events.columns
    blen = bucket or _bucket_len(within, unit_per_hour)
    start = floor_to(F.col(time), blen)
    near_start = F.col(time) - start < within
    copies = F.when(near_start, F.array(F.struct(start.alias("b"), F.lit(False).alias("ctx")),
                                        F.struct((start - blen).alias("b"), F.lit(True).alias("ctx"))))
    copies = copies.otherwise(F.array(F.struct(start.alias("b"), F.lit(False).alias("ctx"))))
    spread = (events.select(*cols, F.coalesce(is_hit, F.lit(False)).alias("_hit"), F.explode(copies).alias("_c"))
              .select(*cols, "_hit", F.col("_c.b").alias("_b"), F.col("_c.ctx").alias("_ctx")))
    # Both windows share one partitioning and order, so the second needs no new shuffle or sort.
    w = Window.partitionBy(key, "_b").orderBy(F.col(time), F.col(seq))
    row = F.struct(*[F.col(c) for c in cols])
    marked = spread.withColumn("_next_hit", F.lead("_hit", 1).over(w))
    hits = marked.where(F.col("_hit")).select(
        "*", F.lead(row, 1).over(w).alias("second"), F.lead(F.col(time), 2).over(w).alias("third_time"))
    found = hits.where(~F.col("_ctx") & F.col("_next_hit") & F.col("third_time").isNotNull()
                       & (F.col("third_time") - F.col(time) < within))
    return found.select(row.alias("first"), "second", "third_time")


def nearest_target(events: DataFrame, key: str, is_anchor: Column, is_target: Column,
                   direction: str = "after", time: str = "event_time", seq: str = "seq",
                   bucket: int = HOUR_MS) -> DataFrame:
    """For every anchor row, the nearest target row of its key after (or before) it.

    Returns the anchor rows with all input columns plus ``target_time`` and
    ``target_seq`` (null when no target exists in that direction). Order is
    ``(time, seq)``, strictly: a target at the same time with a smaller ``seq`` is before.
    """
    if direction not in ("after", "before"):
        raise ValueError("direction must be 'after' or 'before'")
    cols = events.columns
    # The target position is computed once, below the shuffle, and both branches below use
    # only it, so they share one scan and one exchange.
    pos = F.struct(F.col(time).alias("t"), F.col(seq).alias("s"))
    rel = (events.where(F.col(key).isNotNull())
           .select(*cols, F.coalesce(is_anchor, F.lit(False)).alias("_a"),
                   F.when(F.coalesce(is_target, F.lit(False)), pos).alias("_tp"))
           .where(F.col("_a") | F.col("_tp").isNotNull())
           .withColumn("_b", floor_to(F.col(time), bucket)))
    if direction == "after":
        order, bucket_order, pick = [F.col(time).desc(), F.col(seq).desc()], F.col("_b").desc(), F.min
    else:
        order, bucket_order, pick = [F.col(time).asc(), F.col(seq).asc()], F.col("_b").asc(), F.max
    w = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rel.withColumn("_near", F.last("_tp", ignorenulls=True).over(w))
    anchors = local.where(F.col("_a"))

    # Anchors whose bucket holds no target on their side look at the nearest bucket that
    # has one, through one summary row per (key, bucket), taken from the same partitioned rows.
    unsolved = (F.col("_a") & F.col("_near").isNull()).cast("int")
    marks = (local.groupBy(key, "_b")
             .agg(pick("_tp").alias("_edge"), F.max(unsolved).alias("_unsolved")))
    wb = Window.partitionBy(key).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    lookup = (marks.withColumn("_beyond", F.last("_edge", ignorenulls=True).over(wb))
              .where((F.col("_unsolved") == 1) & F.col("_beyond").isNotNull())
              .select(key, "_b", "_beyond"))
    joined = anchors.join(lookup, [key, "_b"], "left")
    near = F.coalesce(F.col("_near"), F.col("_beyond"))
    return joined.select(*cols, near["t"].alias("target_time"), near["s"].alias("target_seq"))


def sessions(events: DataFrame, key: str, time: str, tie: str, gap: int, bucket: int) -> DataFrame:
    """Number each key's events into sessions split by ``gap`` of inactivity.

    Events are ordered by ``(time, tie)``; an event starts a new session when the key's
    previous event is ``gap`` or more before it (or there is none). Returns the input rows
    plus ``session_no`` (1, 2, ... per key in time order).

    A key's time line is cut into buckets of length ``bucket`` (at least ``gap``): the
    previous event is found inside the bucket, with the events of the last ``gap`` before
    the bucket copied in as context, and session numbers are carried across buckets by a
    running sum over one summary row per (key, bucket).
    """
    if bucket < gap:
        raise ValueError("bucket must be at least the gap")
    cols = events.columns
    start = floor_to(F.col(time), bucket)
    near_end = F.col(time) - start >= bucket - gap
    copies = F.when(near_end, F.array(F.struct(start.alias("b"), F.lit(False).alias("ctx")),
                                      F.struct((start + bucket).alias("b"), F.lit(True).alias("ctx"))))
    copies = copies.otherwise(F.array(F.struct(start.alias("b"), F.lit(False).alias("ctx"))))
    spread = (events.select(*cols, F.explode(copies).alias("_c"))
              .select(*cols, F.col("_c.b").alias("_b"), F.col("_c.ctx").alias("_ctx")))
    w = Window.partitionBy(key, "_b").orderBy(F.col(time), F.col(tie))
    prev = F.lag(F.col(time), 1).over(w)
    marked = (spread.withColumn("_start", (prev.isNull() | (F.col(time) - prev >= gap)).cast("int"))
              .where(~F.col("_ctx")))
    local = marked.withColumn("_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = local.groupBy(key, "_b").agg(F.sum("_start").alias("_n"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(key, "_b", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    return (local.join(before, [key, "_b"])
            .select(*cols, (F.col("_before") + F.col("_local")).cast("long").alias("session_no")))
