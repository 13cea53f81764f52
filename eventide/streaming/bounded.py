"""Streaming jobs that live in a folder: started, stopped, gone on with and, if wanted, ended.

All of a job is in its folder: checkpoint, outputs and a small *control folder*. A job
started again on the same folder, by the same or by a later process, goes on from the
offsets and state that it committed last, so a job can run continuously or once a day.

A stream never learns on its own that bounded input has ended, so the last windows and
timers would stay open. :meth:`StreamJob.end_input` drops one row with a far-future event
time into the control folder, which the job reads beside its source. The row advances the
watermark past every real window and timer, so they all close, while the row itself never
reaches any output. Only input that nothing follows may be ended: whatever comes after the
end is late.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

# The end-of-input time in epoch seconds and milliseconds: in the last centuries that a
# TIMESTAMP holds (about the year 293,500), with room for windows and timers after it.
END_OF_INPUT_S = 9_200_000_000_000
END_OF_INPUT_MS = END_OF_INPUT_S * 1000


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def ensure_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


STOPPED_PART_WAY = "stopped part way, as asked"


def _stopping(sink: Callable, batches: int) -> Callable:
    """``sink`` for ``batches`` micro-batches; the next one fails before it writes anything."""
    done = []

    def step(batch: DataFrame, batch_id: int) -> None:
        if len(done) == batches:
            raise RuntimeError(STOPPED_PART_WAY)
        sink(batch, batch_id)
        done.append(batch_id)
    return step


@dataclass
class StreamJob:
    """One streaming job and its folder."""

    spark: SparkSession
    root: str

    @property
    def control(self) -> str:
        return os.path.join(self.root, "control")

    def output(self, name: str) -> str:
        return os.path.join(self.root, "out", name)

    def part(self, name: str) -> StreamJob:
        """A further job over the same source, with a checkpoint of its own."""
        return StreamJob(self.spark, os.path.join(self.root, name))

    def with_control(self, source: DataFrame) -> DataFrame:
        """``source`` plus the rows of the control folder, as one stream."""
        ensure_folder(self.spark, self.control)
        return source.unionByName(self.spark.readStream.schema(source.schema).parquet(self.control))

    def end_input(self, source: DataFrame, row: dict) -> None:
        """Signal that the input has ended: one far-future row in the layout of ``source``."""
        layout = T.StructType([T.StructField(f.name, f.dataType) for f in source.schema.fields])
        values = tuple(row.get(name) for name in layout.fieldNames())
        self.spark.createDataFrame([values], layout).coalesce(1).write.mode("append").parquet(self.control)

    def start(self, stream: DataFrame, sink: Callable, mode: str = "append", trigger: dict | None = None,
              stop_after: int | None = None) -> StreamingQuery:
        """Start the job, or go on with it, writing every micro-batch with ``sink``.

        By default the job reads all input that is there and stops, and this waits for it.
        With a ``trigger`` (such as ``{"processingTime": "1 minute"}``) it runs until stopped,
        and the running query is returned. ``stop_after`` stops it after that many
        micro-batches, whatever input is unread.
        """
        if trigger is None:
            # Progress is kept for every micro-batch, as rows dropped as late are summed from it.
            self.spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 1_000_000)
        query = (stream.writeStream.foreachBatch(sink if stop_after is None else _stopping(sink, stop_after))
                 .outputMode(mode).option("checkpointLocation", os.path.join(self.root, "checkpoint"))
                 .trigger(**(trigger or {"availableNow": True})).start())
        if trigger is None:
            try:
                query.awaitTermination()
            except StreamingQueryException as stopped:
                if stop_after is None or STOPPED_PART_WAY not in str(stopped):
                    raise
            late = dropped_as_late(query)
            if late:
                log.warning("rows dropped as late: %d", late)
                self.spark.createDataFrame([(late,)], "rows_dropped_as_late long").write.mode("append").json(
                    os.path.join(self.root, "late_rows"))
        return query


def run_to_end(start: Callable[..., StreamJob], source: DataFrame, end_row: dict, restart: bool = False) -> StreamJob:
    """Run a job over input that ends, closing its last windows and timers.

    ``start`` starts the job or goes on with it. With ``restart`` the job is stopped after its
    first micro-batch and resumed from its checkpoint.
    """
    if restart:
        start(stop_after=1)
    start().end_input(source, end_row)
    return start()


def dropped_as_late(query: StreamingQuery) -> int:
    """Rows the stateful operators dropped as late, over all micro-batches of ``query``."""
    return sum(int(op.get("numRowsDroppedByWatermark", 0) or 0)
               for p in query.recentProgress for op in p.get("stateOperators", []))
