"""Packing of tokenized documents into fixed-length training sequences.

Documents become pieces of at most ``capacity`` tokens. How pieces are combined depends only
on how many there are of each length, so the plan is made on that table of counts, which has
at most ``capacity`` rows whatever the size of the corpus:

* *Exact complements.* Single lengths, pairs and triples are indexed by their sum. For each length,
  longest first, those that fill the gap exactly are looked up and used as often as the counts allow.
* *Best fit.* What remains is filled with the longest pieces that still fit.

Each piece then finds its place from its rank among the pieces of its length. Ranks are
counted per length and salt, so that a length which a third of all pieces share is spread
over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.bpe import default_model, load
from eventide.llm.tables import id_and_text, read_table, slices, written

SEPARATOR = 0  # the id that ends every document
RANKED_AT_ONCE = 200_000  # pieces of one length that one task ranks


def pieces(docs: DataFrame, capacity: int, model: str) -> DataFrame:
    """One row per piece of a document: where it starts, its length and its ids' CRC-32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(model)
        for batch in slices(batches, 1):
            ids, ends = bpe.encode(batch.column(1))
            rows = []
            start = 0
            for doc_id, end in zip(batch.column(0).to_pylist(), ends.tolist(), strict=True):
                data = ids[start:end].tobytes() + SEPARATOR.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Complements:
    """Available lengths by the sums they make: alone, as pairs and as triples.

    The index holds, for each sum, where its next pair may begin. Lengths are only ever used up, so a
    pair that is gone never comes back, and each place is passed once.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        self.low = np.ones(len(left), np.int64)  # the smaller length of each sum's first pair that may be left
        for total in range(len(left)):
            self._next_pair(total)

    def _next_pair(self, total: int) -> None:
        low = np.arange(self.low[total], total // 2 + 1)
        both = np.flatnonzero((self.left[low] > 0) & (self.left[total - low] > 0))
        self.low[total] = low[both[0]] if len(both) else total

    def pair(self, total: int, taken: list[int]) -> list[int] | None:
        """Two lengths with this sum, the longer one as long as possible, available beside those taken."""
        low = int(self.low[total])
        if low < total and not (self.left[low] and self.left[total - low]):
            self._next_pair(total)
        for low in range(int(self.low[total]), total // 2 + 1):
            if self.left[low] and self.left[total - low] and self._enough([low, total - low, *taken]):
                return [total - low, low]
        return None

    def filling(self, length: int) -> list[int] | None:
        """One, two or three lengths that fill a sequence which begins with ``length``; none for a full one."""
        gap = len(self.left) - 1 - length
        if not gap:
            return []
        if self._enough([length, gap]):
            return [gap]
        if pair := self.pair(gap, [length]):
            return pair
        firsts = np.flatnonzero(self.left[:gap])[::-1]
        for first in firsts[self.low[gap - firsts] < gap - firsts].tolist():
            if pair := self.pair(gap - first, [length, first]):
                return [first, *pair]
        return None

    def _enough(self, lengths: list[int]) -> bool:
        return all(self.left[x] >= lengths.count(x) for x in lengths)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Kinds of sequences: how many of each kind, and how many pieces of each length it holds.

    Each kind uses up at least one length, so there are at most about twice as many kinds as
    lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    kinds = []

    def use(lengths: list[int]) -> None:
        values, times = np.unique(lengths, return_counts=True)
        count = int((left[values] // times).min())
        left[values] -= count * times
        kinds.append((count, dict(zip(values.tolist(), times.tolist(), strict=True))))

    sums = Complements(left)
    for length in range(capacity, 0, -1):
        while left[length] and (filling := sums.filling(length)) is not None:
            use([length, *filling])
    for length in range(capacity, 0, -1):
        while left[length]:
            lengths, gap, free = [length], capacity - length, left.copy()
            free[length] -= 1
            while gap and len(fitting := np.flatnonzero(free[1:gap + 1])):
                best = int(fitting[-1]) + 1
                times = int(min(free[best], gap // best))
                lengths += [best] * times
                free[best] -= times
                gap -= best * times
            use(lengths)
    return kinds


def slots(kinds: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Where pieces go: rows of (length, first rank, sequences, first sequence, offset)."""
    rows, used, sequence = [], {}, 0
    for count, lengths in kinds:
        offset = 0
        for length in sorted(lengths, reverse=True):
            rows.append((length, used.get(length, 0), count, sequence, offset))
            used[length] = used.get(length, 0) + count * lengths[length]
            offset += length * lengths[length]
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, capacity: int = 2048, model: str | None = None, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``, one row per piece.

    A document is its ids followed by id 0; a null or empty text is that one id. Only longer
    documents are cut. ``sequence_id`` numbers the sequences, ``offset`` is the place in one,
    without gaps. Repeated rows are separate documents; which of several equal pieces takes
    which of their places is arbitrary.
    """
    cut = written(pieces(id_and_text(docs, id_col, text_col), capacity, model or default_model()), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    table = slots(plan(counts, capacity))
    salts = 1 + max(counts.values(), default=0) // RANKED_AT_ONCE

    salted = cut.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    before = salted.groupBy("length", "salt").count().select(
        "length", "salt", (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(own) - 1).join(before, ["length", "salt"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] << 40) + table[:, 1]
        for batch in batches:
            if not len(batch):
                continue
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            slot = table[np.searchsorted(keys, (length << 40) + rank, "right") - 1]
            copy, sequence = np.divmod(rank - slot[:, 1], slot[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 3] + sequence), pa.array(slot[:, 4] + copy * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"))
