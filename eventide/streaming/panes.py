"""Window counts on streams, found by the batch operators once event time has passed a window.

Each micro-batch's rows are counted per key and *pane* (see :mod:`eventide.operators.windows`), and
these counts are written once to the job's folder. After each micro-batch the windows that event
time has passed are put together from the panes they cover. So a row is counted once, not once per
window, nothing is held in operator state, and what a micro-batch costs follows its own rows and the
panes of open windows.

A row that arrives after some of its windows closed still counts in the others. Rows can be given
time: with ``patience=1`` a window that event time passes in one micro-batch still takes the rows of
the next one.

A micro-batch that is replayed after a failure starts from the progress of the one before it and
rewrites the same panes, progress and results. Panes of closed windows are never read again; they may
be archived or deleted while the job runs.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import duration_us, floor_to
from eventide.operators.windows import contenders, window_ends, windows_of_panes
from eventide.streaming.sinks import batch_folder, write_batch

log = logging.getLogger(__name__)

PROGRESS = "latest long, closed long, late long, slices array<struct<folder: string, latest: long>>"
MERGED_AFTER = 8  # micro-batches
NONE_CLOSED = -(2 ** 63)


def closed_windows(spark: SparkSession, root: str, key: str, used: Column, size: str, slide: str, delay: str,
                   sink: Callable[[DataFrame, int], None], patience: int = 0, ts: str = "ts", late_rows: str | None = None,
                   best: int | None = None):
    """A ``foreachBatch`` function that passes each window's counts to ``sink`` once, when it closes.

    Every row moves event time, but only rows for which ``used`` holds count. A window closes once
    the largest time seen, less ``delay``, reaches its end. ``sink`` gets ``window_end, <key>, cnt``.
    With ``best``, counts may leave out keys that are not among a window's ``best`` most frequent
    (see :func:`eventide.operators.windows.sliding_counts`). Late rows, with ``lost_windows`` (how many had closed) and ``batch``, go to the folder
    ``late_rows`` if one is given.
    """
    if patience not in (0, 1):
        raise ValueError("patience must be 0 or 1")
    size_us, slide_us, delay_us = duration_us(size), duration_us(slide), duration_us(delay)
    length = gcd(size_us, slide_us)
    time = F.unix_micros(F.col(ts))

    def step(batch: DataFrame, batch_id: int) -> None:
        reached, closed, slices = None, None, []
        if batch_id > 0:
            before = spark.read.schema(PROGRESS).parquet(batch_folder(os.path.join(root, "progress"), batch_id - 1)).first()
            reached, closed, slices = before.latest, before.closed, [tuple(s) for s in before.slices]

        first, last = window_ends(F.when(used, time), size_us, slide_us)
        limit = F.lit(closed).cast("long")
        lost = F.when(first <= limit, F.floor((F.least(last, limit) - first) / slide_us).cast("long") + 1)
        # Rows that do not count share one group without a pane, which tells the time that they move.
        pane = floor_to(F.when(used, time), length)
        counts = (batch.select(F.when(used, F.col(key)).alias(key), pane.alias("pane_us"), time.alias("us"), lost.alias("lost"))
                  .groupBy(key, "pane_us").agg(F.count(F.lit(1)).alias("n"), F.max("us").alias("latest"), F.count("lost").alias("late")))
        write_batch(counts, os.path.join(root, "panes"), batch_id)
        written = spark.read.schema(counts.schema).parquet(batch_folder(os.path.join(root, "panes"), batch_id))
        ends = window_ends(F.col("pane_us"), size_us, slide_us)[1]
        latest, last_end, late = written.agg(F.max("latest"), F.max(ends), F.coalesce(F.sum("late"), F.lit(0))).first()
        if late:
            log.warning("rows dropped from closed windows in micro-batch %d: %d", batch_id, late)
        if late_rows and late:
            lost_some = batch.withColumn("lost_windows", lost).where("lost_windows > 0")
            write_batch(lost_some.withColumn("batch", F.lit(batch_id).cast("long")), late_rows, batch_id)

        latest = max((t for t in (reached, latest) if t is not None), default=None)
        passed = reached if patience else latest
        closing = max((t for t in (closed, None if passed is None else passed - delay_us) if t is not None), default=NONE_CLOSED)
        slices.append((batch_folder("panes", batch_id), NONE_CLOSED if last_end is None else last_end))
        panes = (spark.read.schema(counts.schema).parquet(*[os.path.join(root, folder) for folder, _ in slices])
                 .select(key, "pane_us", "n").where(F.col("pane_us").isNotNull()))
        if closing in (closed, NONE_CLOSED):
            due = panes.limit(0)
        else:
            due = panes if closed is None else panes.where(ends > closed)
            due = due if best is None else contenders(due, [key], size_us, slide_us, best)
        sink(windows_of_panes(due, [key], size_us, slide_us, after=closed, until=closing), batch_id)

        slices = [(folder, end) for folder, end in slices if end > closing]
        if len(slices) > MERGED_AFTER:
            waiting = panes.where(ends > closing)
            write_batch(waiting.groupBy(key, "pane_us").agg(F.sum("n").alias("n")), os.path.join(root, "merged"), batch_id)
            slices = [(batch_folder("merged", batch_id), max(end for _, end in slices))]
        write_batch(spark.createDataFrame([(latest, closing, late, slices)], PROGRESS).coalesce(1),
                    os.path.join(root, "progress"), batch_id)

    return step
