"""The whole preparation on a small table."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.chunks import Memory, forget
from eventide.llm.tables import interim_tables, written


def test_decisions_of_all_stages_take_effect(spark, make_docs, tmp_path):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeiourstln") for _ in range(5))
    base = [word() for _ in range(80)]
    rows = [(i, " ".join(word() for _ in range(50)).capitalize()) for i in range(10, 60)]
    rows += [(1, " ".join(base)), (2, "  ".join(base)), (3, " ".join(base[:-1] + ["other"]))]
    rows += [(i, " ".join(word().upper() + "!!" for _ in range(50))) for i in range(100, 130)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in placed.collect()} == {1, *range(10, 60)}


def test_copies_are_judged_by_id_and_text(spark, make_docs):
    rng = random.Random(9)
    a, b, c, d = (" ".join("".join(rng.choice("aeiourstln") for _ in range(5)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    kept = corpus_pipeline.keep_one_copy(spark, make_docs(rows), "")
    assert sorted(map(str, kept.select("doc_id", "text").toLocalIterator())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(1, a), (2, b), (3, c), (None, d)])
    near = [(1, a), (2, f"{a} more"), (2, b), (None, f"{b} more"), (None, d)]
    kept = corpus_pipeline.keep_one_version(spark, make_docs(near), "")
    assert sorted(map(str, kept.select("doc_id", "text").toLocalIterator())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(1, a), (2, b), (None, d)])


def test_stages_keep_clashing_columns_and_take_empty_tables(spark, make_docs, tmp_path):
    # The texts and credentials are made up for the test.
    names = ["_id", "_digest", "_other_key", "live_key", "live_id", "row_key", "spans", "row", "id", "digest", "blocks", "hidden"]
    docs = make_docs([(i, f"Text {i} has password = Zx81kQpW77a{i} in it") for i in range(6)]).withColumns({n: F.lit(f"own {n}") for n in names})
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() == 6
        assert kept.select(names).distinct().collect() == [tuple(f"own {n}" for n in names)]
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 6
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interim_tables_are_deleted_but_for_those_kept(spark):
    def files(table):
        return [os.path.exists(f.removeprefix("file://")) for f in table]

    with interim_tables(spark):
        passing = written(spark.range(9).repartition(3), "passing").inputFiles()
        lasting = written(spark.range(9), "lasting", keep=True)
        assert all(files(passing))
    outside = written(spark.range(4), "outside")
    assert passing and not any(files(passing)) and lasting.count() == 9 and outside.count() == 4


def test_workers_forget_on_request():
    memory = Memory(lambda x: x + 1, 2)
    assert [memory[i] for i in range(5)] == [1, 2, 3, 4, 5] and len(memory) and memory.older
    forget()
    assert not memory and not memory.older and memory[7] == 8
