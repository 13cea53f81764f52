"""Exact deduplication with lasting state: arrivals are a stream, known texts its keyed state.

Texts are equal when they are identical after each run of ASCII white space is replaced by
one space. Every text's digest is written as a narrow row to a log folder; a stream reads
the log and keeps, per digest, the smallest document id seen, the file in which that row
stands, and a count. The state lives on disk (RocksDB, checkpointed to the shared folder) and
never expires, so a later run over new arrivals goes on from it. Where a digest was seen
before, the full normalised texts are compared, so that two texts with one digest stay apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import id_and_text, only_known, read_table, written
from eventide.session import work_dir

STATE = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE}.rocksdb.allowFAllocate": "false",  # else each partition's store reserves disk it does not need
}
LOG_SCHEMA = "doc_id long, text_sha256 string, key string, locator string"
Key = Callable[[Column], Column]


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def log_arrivals(docs: DataFrame, folder: str, key: Key) -> DataFrame:
    """Add one narrow row per document to the log that the stream reads; returns these rows."""
    path = f"{folder}/log/{uuid.uuid4().hex}"
    (docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
                 F.input_file_name().alias("locator"))
     .select("doc_id", "text_sha256", key(F.col("text_sha256")).alias("key"), "locator")
     .write.parquet(path))
    return docs.sparkSession.read.schema(LOG_SCHEMA).parquet(path)


def update_known(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Run the log's unread rows through the state; every known key with what is kept for it."""
    own = spark.newSession()
    for name, value in STATE_CONF.items():
        own.conf.set(name, value)
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    log = own.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/log/*")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator"))
    known = log.groupBy("key").agg(first.alias("kept"), F.count("*").alias("seen"))

    def put(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/known/batch={batch}")

    query = (known.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).foreachBatch(put).start())
    query.awaitTermination()
    # Of a key that several batches changed, the last state has the largest count.
    states = spark.read.schema("key string, kept struct<unnamed: boolean, doc_id: long, locator: string>, seen long")
    return (states.parquet(f"{folder}/known").groupBy("key").agg(F.max(F.struct("seen", "kept")).alias("state"))
            .select("key", F.col("state.seen").alias("group_size"), F.col("state.kept.doc_id").alias("keep_id"),
                    F.col("state.kept.locator").alias("keep_file")))


def exact_duplicates(docs: DataFrame, folder: str | None = None, earlier: DataFrame | None = None,
                     id_col: str = "doc_id", text_col: str = "text", key: Key = lambda digest: digest) -> DataFrame:
    """One row per document with the copy that stays: the one with the smallest id.

    Null texts count as empty ones. ``group_size`` counts the rows with an equal text, and
    ``kept`` marks the row that stays; rows that repeat the id that stays are all marked.
    Rows without an id stay only if no equal text has one. ``keep_file`` is the file in which
    the row that stays was read.

    ``folder`` may hold the log and state of earlier runs: their documents then count too, and
    ``earlier`` must give their rows, for the comparison of texts. ``key`` makes the state's
    key from the SHA-256 digest.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, id_col, text_col)
    folder = folder or work_dir(spark, "exact-dedup")
    rows = log_arrivals(docs, folder, key)
    found = rows.drop("locator").join(update_known(spark, folder), "key")

    texts = docs if earlier is None else docs.unionByName(id_and_text(earlier, id_col, text_col))
    hits = found.where("group_size > 1")
    named = written(hits.select("key", "doc_id").unionByName(hits.select("key", F.col("keep_id").alias("doc_id"))).distinct(), "equal-digests")
    text = normalised(F.col("text")).alias("text")
    collided = written(only_known(texts, named, "doc_id").select("doc_id", text).join(named, "doc_id")
                       .groupBy("key").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select("key"), "digest-collisions")
    if not collided.isEmpty():
        found = _apart(found, texts.select("doc_id", text).withColumn("key", key(F.sha2("text", 256))).join(collided, "key"))
    return found.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
                        "text_sha256", "keep_file")


def _apart(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``found`` with the rows of ``texts``, whose keys hold several texts, grouped by text."""
    groups = texts.groupBy("key", "text").agg(F.min("doc_id").alias("own_id"), F.count("*").alias("own_size"))
    own = texts.join(groups, ["key", "text"]).select("key", "doc_id", "own_id", "own_size").distinct()
    return found.join(own, ["key", "doc_id"], "left").select(
        "doc_id", "text_sha256", F.coalesce("own_id", "keep_id").alias("keep_id"),
        F.coalesce("own_size", "group_size").alias("group_size"),
        F.when(F.col("own_id").isNull() | (F.col("own_id") == F.col("keep_id")), F.col("keep_file")).alias("keep_file"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
