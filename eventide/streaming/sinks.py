"""Exactly-once micro-batch sinks built on ``foreachBatch``.

Every micro-batch writes to a folder named after its batch id, overwriting it. A batch
that is replayed after a failure (Spark replays the last uncommitted batch on restart)
rewrites the same folder, so each result lands exactly once. Readers read the parent
folder and drop ``batch_id``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def per_batch(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``root/batch_id=<id>``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, root, batch_id)
    return sink


def split_per_batch(routes: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """A ``foreachBatch`` function writing several filtered views of each batch.

    ``routes`` maps a name to ``(folder, transform)``; the batch is persisted once and
    every route reads it, so a side output costs no second pass over the input.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for folder, transform in routes.values():
                write_batch(transform(batch), folder, batch_id)
        finally:
            batch.unpersist()
    return sink


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str, with_id: bool = False) -> DataFrame:
    """All rows written by a per-batch sink (an empty frame if nothing was written)."""
    if not _children(spark, root):
        rows = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    else:
        rows = spark.read.schema(schema).parquet(root)
    return rows if with_id else rows.drop("batch_id")


def changes_per_batch(spark: SparkSession, root: str, keys: list[str], schema: str, summed: str | None = None):
    """A ``foreachBatch`` function that upserts rows by key: each micro-batch adds its changed rows.

    With ``summed``, rows hold what a micro-batch adds to that column, not its new value. Known rows are not rewritten. After 16, 32, 64, ... micro-batches the newest row of every
    key is also written as a *base*, so readers need only the last base and what came after it,
    and all bases together cost about as much as the changes themselves.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(root, "changes"), batch_id)
        batches = batch_id + 1
        if batches >= 16 and batches & (batches - 1) == 0:
            write_batch(read_newest(spark, root, keys, schema, batch_id, summed), os.path.join(root, "base"), batch_id)
    return sink


def read_newest(spark: SparkSession, root: str, keys: list[str], schema: str, new_base: int | None = None,
                summed: str | None = None) -> DataFrame:
    """The newest row, or the sum of ``summed``, of every key that :func:`changes_per_batch` has written.

    ``new_base`` is the micro-batch for which a base is being made; it is not read itself.
    """
    bases = [int(name.split("=")[1]) for name in _children(spark, os.path.join(root, "base")) if "=" in name]
    bases = [b for b in bases if b != new_base and "_SUCCESS" in _children(spark, batch_folder(os.path.join(root, "base"), b))]
    last = max(bases, default=-1)
    rows = read_batches(spark, os.path.join(root, "changes"), schema, with_id=True).where(F.col("batch_id") > last)
    if bases:
        base = spark.read.schema(schema).parquet(batch_folder(os.path.join(root, "base"), last))
        rows = rows.unionByName(base.withColumn("batch_id", F.lit(last).cast("long")))
    if summed:
        return rows.groupBy(*keys).agg(F.sum(summed).alias(summed))
    columns = [c for c in rows.columns if c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
    return newest.select("row.*")
