"""Preparation of a training corpus: documents in, packed sequences out.

Each stage takes the session, the documents that the stage before it kept, and the tables
folder; what it returns is written and read again as the next stage's documents. All stages
but the last return the columns of ``documents``, whatever further columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import exact_dedup, ngram_join, packing, quality, secrets
from eventide.llm.tables import interim_tables, marked_known, read_table, written


def as_one_column(docs: DataFrame) -> DataFrame:
    """Each row in one column ``row``, so that helper columns beside it cannot clash with the user's."""
    return docs.select(F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.good_documents(docs, quality.learn_from_tables(docs, spark, tables_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id.

    Each row is judged by its id and text, so different texts may share an id. Of rows that
    repeat both, one stays. Rows without an id stay only where no equal text has one, and then
    one of them does.
    """
    with interim_tables(spark):
        found = written(exact_dedup.exact_duplicates(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"))
                        .agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows")).where("NOT _kept OR _rows > 1"), "copies", keep=True)
    several = written(found.where("_kept"), "repeated-rows")
    rows = marked_known(as_one_column(docs).withColumn("id", F.col("row.doc_id").cast("long")), found.select(F.col("_id").alias("id")), "id")
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    judged = rows.where("may_be_known").withColumn("digest", F.sha2(exact_dedup.normalised(text), 256))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_sha256"))
    single = judged.join(found, same, "left_anti")
    repeated = judged.join(several, same, "left_semi").dropDuplicates(["id", "digest"])
    unique = rows.where("NOT may_be_known").select("row")
    return unique.unionByName(single.select("row")).unionByName(repeated.select("row")).select("row.*")


def keep_one_version(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates (5-word shingles, 80% alike), the document with the smallest id.

    Each row is judged by its id and text, as above; rows without an id come after all others.
    """
    ids = docs.groupBy(F.col("doc_id").cast("long").alias("id")).count()
    unclear = written(ids.where("count > 1 OR id IS NULL").select("id"), "unclear-ids")

    def keyed(rows: DataFrame) -> DataFrame:
        """``rows`` with ``row_key``: the id where only one row has it, which takes less room in shuffles than a hash."""
        rows = marked_known(rows.withColumn("id", F.col("row.doc_id").cast("long")), unclear, "id")
        hashed = F.xxhash64("id", F.col("row.text").cast("string"))
        return rows.select("row", F.when(F.col("may_be_known"), hashed).otherwise(F.col("id")).alias("row_key"))

    with interim_tables(spark):
        texts = keyed(docs.select(F.struct("doc_id", "text").alias("row"))).select("row_key", "row.doc_id", "row.text")
        groups = ngram_join.near_duplicates(texts, id_col="row_key")
        # Only rows of groups with several members can go.
        linked = groups.where("component_id <> doc_id").select("component_id", F.col("doc_id").alias("row_key")).distinct()
        linked = written(linked.unionByName(linked.select("component_id", F.col("component_id").alias("row_key")).distinct()), "versions")
        ids = texts.select("doc_id", "row_key").join(linked, "row_key")
        first = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key").alias("first"))
        others = written(linked.join(first, "component_id").where("row_key <> first").select("row_key"), "other-versions", keep=True)
    rows = marked_known(keyed(as_one_column(docs)), others, "row_key")
    kept = rows.where("may_be_known").join(others, "row_key", "left_anti").select("row")
    return rows.where("NOT may_be_known").select("row").unionByName(kept).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced in their texts."""
    return secrets.hide_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is a table of its own."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
