"""Event patterns on streams, found by the batch operators once event time has passed them.

The watermark is the largest event time seen minus 1 ms. A row behind it on arrival is dropped.
Each micro-batch's rows are written once to the job's folder, as a *slice*, and never changed.
After each micro-batch the results that became final are computed from the few slices that they
can reach back to. Cost follows the new rows and that reach, however many keys are idle, and a busy
key is spread over tasks as in the batch jobs.

After some micro-batches their slices are merged into one that holds only rows which later results
may still depend on. So a job that waits long, as for the pay of an order, reads what is open and
the rows of a few micro-batches, not everything that came since.

A micro-batch that is replayed after a failure starts from the progress of the one before it
and rewrites the same slice, progress and results. Slices out of reach are never read again;
they may be archived or deleted while the job runs.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.bounded import END_OF_INPUT_MS
from eventide.streaming.sinks import batch_folder, write_batch

log = logging.getLogger(__name__)

NO_WATERMARK = -(2 ** 62)
PROGRESS = "watermark long, late long, slices array<struct<folder: string, latest: long>>"
MERGED_AFTER = 8  # slices


def settled_results(spark: SparkSession, root: str, time_ms: Column, used: Column, reach_ms: int,
                    detect: Callable[[DataFrame], DataFrame], sink: Callable[[DataFrame, int], None],
                    still_open: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function that passes each result to ``sink`` once, when it is final.

    ``detect`` is a batch job on the rows for which ``used`` holds. It returns ``final_ms``
    beside its results: the event time after which no further row can change the result. A
    result may depend only on rows less than ``reach_ms`` before ``final_ms``.

    ``still_open`` takes all rows in reach and a watermark, and returns those that results not
    yet final may depend on; without it, all rows in reach are kept.
    """
    slices, merged, progress = (os.path.join(root, name) for name in ("slices", "merged", "progress"))

    def step(batch: DataFrame, batch_id: int) -> None:
        settled, known = NO_WATERMARK, []
        if batch_id > 0:
            before = spark.read.schema(PROGRESS).parquet(batch_folder(progress, batch_id - 1)).first()
            settled, known = before.watermark, [tuple(s) for s in before.slices]
        seen = Observation()
        rows = batch.observe(seen, F.max(time_ms).alias("latest"), F.count_if(time_ms < settled).alias("late"))
        write_batch(rows.where((time_ms >= settled) & (time_ms < END_OF_INPUT_MS) & used), slices, batch_id)
        latest, late = seen.get["latest"], seen.get["late"]
        watermark = settled if latest is None else max(settled, latest - 1)
        if late:
            log.warning("rows dropped as late in micro-batch %d: %d", batch_id, late)

        # A row at the watermark may still come, so a result that becomes final there waits.
        known.append((batch_folder("slices", batch_id), watermark + 1))
        reached = spark.read.schema(batch.schema).parquet(*[os.path.join(root, folder) for folder, _ in known])
        final = (F.col("final_ms") >= settled) & (F.col("final_ms") < watermark)
        sink(detect(reached.where(time_ms > settled - reach_ms)).where(final).drop("final_ms"), batch_id)

        known = [(folder, end) for folder, end in known if end > watermark - reach_ms]
        if len(known) > MERGED_AFTER:
            waiting = reached.where(time_ms > watermark - reach_ms)
            write_batch(still_open(waiting, watermark) if still_open else waiting, merged, batch_id)
            known = [(batch_folder("merged", batch_id), max(end for _, end in known))]
        write_batch(spark.createDataFrame([(watermark, late, known)], PROGRESS).coalesce(1), progress, batch_id)

    return step


def rows_dropped_as_late(spark: SparkSession, root: str) -> int:
    """Rows that the job in ``root`` has dropped as late so far, over all its runs."""
    return spark.read.schema(PROGRESS).parquet(os.path.join(root, "progress")).agg(F.sum("late")).first()[0] or 0
