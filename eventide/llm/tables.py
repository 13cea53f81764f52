"""Shared steps of the corpus jobs: reading a table, naming its columns, intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir

# The folders that an ``interim_tables`` block has made so far, if one is open.
_interim: ContextVar[list[str] | None] = ContextVar("interim", default=None)
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder, on any file system that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names, so that other columns cannot clash.

    A null text becomes an empty one.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """The rows of ``df``, written once to the shared working folder and read back.

    Later steps reread the files instead of computing the rows again, and a lost executor
    costs only its own tasks. Shuffle files of the write are freed at its end. Inside an
    ``interim_tables`` block, ``keep`` lets the table outlive the block.
    """
    spark = df.sparkSession
    folder = work_dir(spark, name)
    if not keep and _interim.get() is not None:
        _interim.get().append(folder)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(f"{folder}/rows")
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end the tables that ``written`` made inside, but for those it was told to keep.

    What is used after the block must not read the others any more.
    """
    made: list[str] = []
    token = _interim.set(made)
    try:
        yield
    finally:
        _interim.reset(token)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def marked_known(rows: DataFrame, known: DataFrame, key: str, bits: int = 26) -> DataFrame:
    """``rows`` with ``may_be_known``: false only where ``key`` is not in ``known``.

    A join then has to shuffle only the marked rows. Every task gets a bitmap of the hashes of known
    keys, at most ``2 ** bits`` bits (8 MB), however many there are; a few rows too many may be marked.
    """
    place = F.xxhash64(key).bitwiseAND(F.lit((1 << bits) - 1))
    bucket, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit((1 << 15) - 1))
    marks = known.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.expr(f"substring(_marks, CAST(shiftright(_place & {(1 << 15) - 1}, 3) AS INT) + 1, 1)")), 16, 10).cast("int")
    marked = F.coalesce(F.expr("shiftright(_byte, CAST(_place & 7 AS INT)) & 1 = 1"), F.lit(False))
    return (rows.withColumn("_place", place).withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket", "left")
            .withColumn("_byte", byte).select(*rows.columns, marked.alias("may_be_known")))


def only_known(rows: DataFrame, known: DataFrame, key: str, bits: int = 26) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``known`` (see ``marked_known``)."""
    return marked_known(rows, known, key, bits).where("may_be_known").drop("may_be_known")


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str, size_col: str, broadcast: int = 10_000) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``; null where there is none.

    ``groups`` has each ``key`` once, with its number of rows in ``size_col``. Fewer than twice
    ``broadcast`` groups can hold more than one row in ``broadcast`` each: these reach every task,
    so their rows stay where they are. The rest is shuffled by key, and no key has many rows.
    """
    total = groups.agg(F.sum(size_col)).first()[0] or 0
    large = groups.where(F.col(size_col) > total // broadcast)
    small = groups.where(F.col(size_col) <= total // broadcast)
    if small.isEmpty():
        return rows.join(F.broadcast(large), key, "left")
    spread = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(small, key, "left")
    return rows.join(F.broadcast(large), key).unionByName(spread)


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a split that never depends on row order."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % F.lit(divisor)


def slices(batches: Iterator[pa.RecordBatch], column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Each batch in runs of rows whose ``column`` holds about ``most`` bytes of text at most.

    A row with a longer text stands alone. This bounds the memory of work on whole batches.
    """
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
