"""Language identification with a string kernel.

Two texts are as alike as the sets of character n-grams they contain: the *blended-spectrum
presence kernel* counts the n-grams of one to four characters present in both, over the
geometric mean of both sets' sizes. A bounded set of landmark texts approximates the kernel's
feature space (Nyström), where one kernel ridge regression per language is fitted against the
rest. Scoring a batch of documents is then two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.chunks import Memory, spread, words_of
from eventide.llm.tables import id_and_text, id_remainder, read_table, slices, written

LEARNED = 3000  # documents that are learned from, about
LANDMARKS = 300
GRAMS = 4000  # n-grams in the kernel: those in most of each language's learned documents
# What each language has of these at least, however many languages there are.
LEAST_LEARNED, LEAST_LANDMARKS, LEAST_GRAMS = 30, 5, 250
LONGEST = 4
RIDGE = 1e-2
BLOCK = 1024
SLICE = 6 << 20  # bytes of text handled at once
UNKNOWN = "und"


def grams_of(word: str) -> set[str]:
    """The n-grams of a word with a space at both ends, in lower case."""
    padded = f" {word.lower()} "
    return {padded[i:i + n] for n in range(1, LONGEST + 1) for i in range(len(padded) - n + 1)} - {" "}


class Finder:
    """Finds which of a list of n-grams the words of texts contain.

    An n-gram is one 64-bit number, 16 bits for each of its characters. A character that is in
    none of the n-grams is 0, so a number with one inside or at its end matches nothing, and one
    at its front leaves a shorter n-gram, which the word contains as well.
    """

    def __init__(self, grams: list[str]):
        self.codes = np.zeros(0x110000, np.uint16)
        letters = np.unique(characters("".join(grams)))
        self.codes[letters] = np.arange(1, len(letters) + 1)
        packed = np.array([self.ending_at(gram)[-1] for gram in grams], np.uint64)
        self.order = np.argsort(packed)
        self.packed = packed[self.order]
        self.grams = len(grams)

    def ending_at(self, text: str) -> np.ndarray:
        """The longest n-gram that ends at each character."""
        codes = self.codes[characters(text)].astype(np.uint64)
        packed = codes.copy()
        for back in range(1, LONGEST):
            packed[back:] |= codes[:-back] << np.uint64(16 * back)
        return packed

    def presence(self, texts: pa.Array) -> np.ndarray:
        """For every text, which n-grams it contains."""
        present = np.zeros((len(texts), self.grams), bool)
        chunks, cuts = words_of(texts)
        coded = chunks.dictionary_encode()
        if not self.grams or not len(chunks):
            return present
        line = f" {' '.join(coded.dictionary.to_pylist())} ".lower()
        packed = self.ending_at(line)
        found = np.full((len(packed), LONGEST), -1, np.int32)
        for n in range(1, LONGEST + 1):
            wanted = packed & np.uint64(2 ** (16 * n) - 1)
            place = np.minimum(np.searchsorted(self.packed, wanted), self.grams - 1)
            found[:, n - 1] = np.where(self.packed[place] == wanted, self.order[place], -1)
        # The space after a word is its last character.
        space = characters(line) == ord(" ")
        word = np.cumsum(space) - space
        hits = found >= 0
        sizes = np.bincount(word, hits.sum(1), len(coded.dictionary) + 1)[1:].astype(np.int64)
        numbers, ends = spread(found[hits], sizes, coded.indices.to_numpy(), cuts)
        present[np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)), numbers] = True
        return present


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float32), b.astype(np.float32)
    return (a @ b.T) / np.sqrt(np.maximum(a.sum(1)[:, None], 1) * np.maximum(b.sum(1)[None], 1))


@dataclass
class Model:
    languages: list[str]
    grams: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array, finder: Finder) -> tuple[np.ndarray, np.ndarray]:
        """The best language's number and its score for every text."""
        present = finder.presence(texts)
        values = np.concatenate([kernel(present[i:i + BLOCK], self.landmarks) @ self.weights
                                 for i in range(0, max(len(present), 1), BLOCK)])
        best = values.argmax(1)
        # One-versus-rest targets are 1 and -1.
        return best, np.clip((values[np.arange(len(best)), best] + 1) / 2, 0, 1).astype(np.float64)


def even_share(sizes: list[int], total: int) -> float:
    """How many each group may give so that all give ``total``, where small ones give all they have."""
    for i, size in enumerate(sorted(sizes)):
        share = total / (len(sizes) - i)
        if size > share:
            return share
        total -= size
    return max(sizes, default=0)


def examples(docs: DataFrame, learned: int) -> DataFrame:
    """About ``learned`` rows of ``docs``, as evenly from all languages as their sizes allow.

    Which rows are taken depends on a hash of their ids only; a language with few has all taken.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.select("lang", "doc_id").distinct().groupBy("lang").count().collect()}
    share = max(even_share(list(sizes.values()), learned), LEAST_LEARNED)
    last = [(lang, min(int(share / size * 2**64), 2**64 - 1) - 2**63) for lang, size in sizes.items()]
    bounds = docs.sparkSession.createDataFrame(last, "lang string, last_hash long")
    return (known.where("text IS NOT NULL").join(F.broadcast(bounds), "lang")
            .where(F.xxhash64("doc_id") <= F.col("last_hash")).select("doc_id", "text", "lang"))


def learn(docs: DataFrame, learned: int = LEARNED, most_grams: int = GRAMS) -> Model:
    """A model from about ``learned`` rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows without a language or text teach nothing. Examples, n-grams and landmarks are spread
    evenly over the languages, so that a rare one is told apart as well as a common one.
    """
    chosen = written(examples(docs, learned), "language-examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Memory(grams_of)
        for batch in slices(batches, 1):
            totals: dict[str, dict[str, int]] = {}
            for text, lang in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                own = totals.setdefault(lang, {})
                for gram in set().union(*map(grams.__getitem__, set(text.split()))):
                    own[gram] = own.get(gram, 0) + 1
            for lang, own in totals.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.string()),
                                                  pa.array(own.values(), pa.int64())], ["lang", "gram", "docs"])

    counted = chosen.mapInArrow(count, "lang string, gram string, docs long").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    each = max(most_grams // max(chosen.select("lang").distinct().count(), 1), LEAST_GRAMS)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("docs"), "gram"))
    grams = sorted(counted.withColumn("place", place).where(F.col("place") <= each).select("gram").distinct().toPandas()["gram"])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(grams)
        for batch in slices(batches, 1, SLICE):
            packed = np.packbits(finder.presence(batch.column(1)), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([r.tobytes() for r in packed])],
                                             ["doc_id", "lang", "bits"])

    rows = chosen.mapInArrow(bits, "doc_id long, lang string, bits binary").toPandas().sort_values(["doc_id", "lang"])
    if rows.empty:
        return Model([UNKNOWN], grams, np.zeros((1, len(grams)), bool), np.zeros((1, 1), np.float32))
    present = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1), axis=1,
                            count=len(grams)).astype(bool)
    which, languages = pd.factorize(rows["lang"], sort=True)
    turn = rows.groupby("lang").cumcount().to_numpy()
    landmarks = present[np.lexsort((which, turn))[:max(LANDMARKS, LEAST_LANDMARKS * len(languages))]]
    values, axes = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    mapping = axes[:, keep] / np.sqrt(values[keep])
    features = kernel(present, landmarks) @ mapping
    targets = np.where(which[:, None] == np.arange(len(languages)), 1.0, -1.0)
    fitted = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ targets)
    return Model(list(languages), grams, landmarks, (mapping @ fitted).astype(np.float32))


def languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every row's whole text.

    A text that is null, empty or without any letter is ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(model.grams)
        names = np.array(model.languages, object)
        for batch in slices(batches, 1, SLICE):
            best, scores = model.predict(batch.column(1), finder)
            lettered = pc.match_substring_regex(batch.column(1), r"\p{L}").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()),
                 pa.array(np.where(lettered, scores, 0.0))], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, lang_pred string, score double")


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from four fifths of those with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.select("doc_id", "text", "lang").where(id_remainder("doc_id", 5) != 0))
    return languages(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
