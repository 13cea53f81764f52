"""Quality scores by the votes of the nearest labelled documents.

The terms of a document are its words in lower case, the shapes of its words (``Xx``, ``x,``,
``X!!``, ``9-9``) and marks for words repeated at a short distance. A truncated singular value decomposition of the labelled documents gives a
latent space; their vectors there, a bounded set, go to every task. Each document's cosine to
all labelled vectors is computed exactly, in blocks of matrix products, and the nearest ones
vote with their similarity as weight; all that are as near as the last of them vote too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunks import words_of
from eventide.llm.tables import id_and_text, id_remainder, read_table, slices, written

LABELLED = 6000  # labelled documents that are learned from, at most
TERMS = 800  # in the latent space, unless the caller sets another number
DIMENSIONS = 32
NEIGHBOURS = 15
REPEATS = 4  # a word equal to one of so many words before it is a repeat
BLOCK = 512  # documents compared at once
ROUNDING = 1e-6  # similarities that differ by less are equal


def term_counts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Term names, the term of every word and repeat, and the text that each is in."""
    words, ends = words_of(texts)
    coded = words.dictionary_encode()
    shapes = coded.dictionary
    for pattern, sign in ((r"[\p{Ll}\p{Lo}\p{Lm}]+", "x"), (r"\p{Lu}+", "X"), (r"\p{N}+", "9")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = shapes.dictionary_encode()
    which = coded.indices.to_numpy()
    terms = shapes.indices.to_numpy()[which].astype(np.int64)
    names = shapes.dictionary.to_pylist()
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    words = pc.utf8_lower(pc.utf8_trim(coded.dictionary, ".,;:!?\"'()")).dictionary_encode()
    all_terms, owners = [terms, words.indices.to_numpy()[which].astype(np.int64) + len(names)], [owner, owner]
    names += [f"word {w}" for w in words.dictionary.to_pylist()]
    for distance in range(1, REPEATS + 1):
        again = np.flatnonzero((which[distance:] == which[:-distance]) & (owner[distance:] == owner[:-distance]))
        all_terms.append(np.full(len(again), len(names)))
        owners.append(owner[again])
        names.append(f"again {distance}")
    return names, np.concatenate(all_terms), np.concatenate(owners)


@dataclass
class Model:
    """Terms with their projection, and the labelled vectors with their labels."""

    terms: dict[str, int]
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def weigh(self, texts: pa.Array) -> np.ndarray:
        """Rows of square-rooted term shares; terms that were not learned count as the last one."""
        names, terms, owners = term_counts(texts)
        columns = np.array([self.terms.get(n, len(self.terms)) for n in names], np.int64)
        return weighted(columns[terms], owners, len(texts), len(self.terms) + 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled documents."""
        usual = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(texts), usual)
        found = unit(self.weigh(texts) @ self.projection)
        scores, k = [], min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(found), BLOCK):
            alike = found[start:start + BLOCK] @ self.vectors.T
            least = np.partition(alike, -k, axis=1)[:, -k:-k + 1 or None]
            weights = np.where(alike >= least - ROUNDING, np.maximum(alike, 0), 0) ** 4
            total, votes = weights.sum(1), weights @ self.labels
            scores.append(np.where(total > 0, votes / np.where(total > 0, total, 1), usual))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def weighted(terms: np.ndarray, owners: np.ndarray, rows: int, columns: int) -> np.ndarray:
    counts = np.bincount(owners * columns + terms, minlength=rows * columns).reshape(rows, columns)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def unit(x: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return (x / np.where(norm > 0, norm, 1)).astype(np.float32)


def learn(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, most_terms: int = TERMS) -> Model:
    """A model from at most ``labelled`` documents with a quality label of 0 or 1.

    ``labels`` has the columns ``doc_id`` and ``quality``. Which labelled documents are taken
    depends on a hash of their ids only. The ``most_terms`` terms that most of them use are told apart.
    """
    chosen = (labels.select("doc_id", "quality").where("quality IN (0, 1) AND doc_id IS NOT NULL")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            names, terms, owners = term_counts(batch.column(1))
            keys, times = np.unique(owners * len(names) + terms, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(keys // len(names))), batch.column(0).take(pa.array(keys // len(names))),
                 pa.array(names, pa.string()).take(pa.array(keys % len(names))), pa.array(times)],
                ["quality", "doc_id", "term", "times"])

    # At most ``labelled`` rows are broadcast and learned from; of rows that share an id, one counts.
    rows = (docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").cast("int").alias("quality"))
            .select("doc_id", "text", "quality").mapInArrow(counts, "quality int, doc_id long, term string, times long"))
    rows = written(rows, "quality-terms")
    common = rows.groupBy("term").count().orderBy(F.desc("count"), "term").limit(most_terms).toArrow()["term"].to_pylist()
    terms = {t: i for i, t in enumerate(common)}
    places = docs.sparkSession.createDataFrame(list(terms.items()), "term string, place int")
    rows = (rows.join(F.broadcast(places), "term", "left").groupBy("doc_id", F.coalesce("place", F.lit(len(terms))).alias("place"))
            .agg(F.sum("times").alias("times"), F.first("quality").alias("quality")).toArrow())
    doc_ids, owners = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    counts_of = np.zeros((len(doc_ids), len(terms) + 1))
    counts_of[owners, rows["place"].to_numpy()] = rows["times"].to_numpy()
    quality = np.zeros(len(doc_ids), np.float32)
    quality[owners] = rows["quality"].to_numpy()
    shares = np.sqrt(counts_of / np.maximum(counts_of.sum(1, keepdims=True), 1))
    _, axes = np.linalg.eigh(shares.T @ shares)
    projection = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return Model(terms, projection, unit(shares @ projection), quality)


def quality_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) of every row's whole text.

    A null or empty text has no terms and gets the share of good documents among the labelled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            scores = model.score(batch.column(1)).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double, predicted int")


def good_documents(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is predicted to be good."""
    column = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            yield batch.filter(pa.array(model.score(pc.fill_null(batch.column(column), "")) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_from_tables(docs, spark, tables_dir)
    return quality_scores(docs, model).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def learn_from_tables(docs: DataFrame, spark: SparkSession, tables_dir: str) -> Model:
    """A model that leaves out the documents held out for evaluation."""
    labels = read_table(spark, tables_dir, "labels").where(id_remainder("doc_id", 3) != 1)
    return learn(id_and_text(docs), labels)
