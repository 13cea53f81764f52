"""Hard negatives for contrastive training, found by a vertical scan (BOND).

For an anchor, a hard negative is a row of another label that is nearly as similar as one of the
anchor's nearest rows of its own label. Similarity is the inner product of whole-number vectors.

Vectors are dealt into blocks, and every anchor visits every block. A block is held by columns.
For each anchor its dimensions are read in order of the anchor's falling magnitude; after some,
what the dimensions still unread can add at least and at most bounds every row's score. Rows
that can no longer stand in a wanted range of scores, or among its first ones, leave the
candidates. The blocks' results are merged by Spark, at most a few rows per anchor and block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.tables import written
from eventide.llm.vectors import matrix, whole_vectors

LARGEST_BLOCK = 65_536  # rows; more data makes more blocks, not larger ones
SMALLEST_BLOCK = 4_096
READ_AT_ONCE = 8  # dimensions between two looks at the bounds
EXACT = 2 ** 53  # whole numbers below are exact as floats


class Block:
    """Some rows by columns, sorted by label, with each column's extremes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        order = np.lexsort((ids, labels))
        self.ids, self.labels, x = ids[order], labels[order], x[order]
        self.largest = int(np.abs(x).max(initial=0))
        self.exact = np.ascontiguousarray(x.T)
        self.columns = self.exact.astype(np.float64)
        self.least, self.most = x.min(0), x.max(0)

    def own_label(self, label: int) -> tuple[int, int]:
        return int(np.searchsorted(self.labels, label)), int(np.searchsorted(self.labels, label, "right"))

    def first_rows(self, anchor: np.ndarray, start: int, stop: int, leave: np.ndarray | None,
                   ranges: list[tuple[int, int]], most: int) -> Iterator[tuple[int, list[int], list[int]]]:
        """For each range of scores the ids and scores of its first ``most`` rows, by score, then id.

        Rows from ``start`` to before ``stop`` take part, but for those marked in ``leave``.
        """
        size = len(anchor)
        fits = size * self.largest * int(np.abs(anchor).max(initial=0)) < EXACT
        columns = (self.columns if fits else self.exact.astype(object))[:, start:stop]
        anchor = anchor.astype(columns.dtype)
        ends = np.sort(np.stack([anchor * self.least, anchor * self.most]), axis=0)
        order = np.argsort(-np.abs(anchor), kind="stable")
        bottom, top = min(low for low, _ in ranges), max(high for _, high in ranges)
        widest = max(high - low for low, high in ranges)
        ids, score = self.ids[start:stop], np.zeros(stop - start, columns.dtype)
        live = np.ones(stop - start, bool) if leave is None else ~leave[start:stop]
        for at in range(0, size, READ_AT_ONCE):
            read, unread = order[at:at + READ_AT_ONCE], order[at + READ_AT_ONCE:]
            score = score + anchor[read] @ columns[read]
            less, more = ends[0][unread].sum(), ends[1][unread].sum()
            live &= (score + more >= bottom) & (score + less <= top)
            if more - less <= widest:  # rows may be known to lie in a range
                live &= self._may_be_first(score, live, less, more, ranges, most)
            if live.sum() < len(live) / 4:
                ids, score, columns, live = ids[live], score[live], columns[:, live], np.ones(live.sum(), bool)
            if not len(ids):
                return
        for number, (low, high) in enumerate(ranges):
            inside = np.flatnonzero(live & (score >= low) & (score <= high))
            chosen = inside[np.lexsort((ids[inside], -score[inside]))[:most]]
            if len(chosen):
                yield number, ids[chosen].tolist(), [int(s) for s in score[chosen]]

    @staticmethod
    def _may_be_first(score: np.ndarray, live: np.ndarray, less: float, more: float,
                      ranges: list[tuple[int, int]], most: int) -> np.ndarray:
        """Rows that some range may still take, given those that surely lie in it."""
        out = np.zeros(len(score), bool)
        for low, high in ranges:
            surely = score[live & (score + less >= low) & (score + more <= high)]
            if len(surely) >= most:
                low = max(low, np.partition(surely, len(surely) - most)[len(surely) - most] + less)
            out |= (score + more >= low) & (score + less <= high)
        return out


def visit(rows: DataFrame, asked: DataFrame, blocks: int, dimensions: int, most: int, same_label: bool) -> DataFrame:
    """The first ``most`` rows of each wanted range of scores: anchor, range, rank over all blocks, row, score.

    ``asked`` has ``vec_id``, ``label``, ``x`` and ``ranges``, an array of lowest and highest scores.
    """
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("side"),
                         "vec_id", "label", "x", F.lit(None).cast(asked.schema["ranges"].dataType).alias("ranges"))
    visitors = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("side"),
                            "vec_id", "label", "x", "ranges")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            numbers, sides = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (sides[1:] != sides[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(numbers)], strict=True):
                if stop == start:
                    continue
                if numbers[start] != number:
                    number, parts, block = numbers[start], [], None
                part = batch.slice(start, stop - start)
                ids, labels, x = part.column(2).to_numpy(), part.column(3).to_numpy(), matrix(part.column(4), dimensions)
                if not sides[start]:
                    parts.append((ids.copy(), labels.copy(), x.copy()))
                elif parts:
                    block = block or Block(*map(np.concatenate, zip(*parts, strict=True)))
                    yield answers(block, ids, labels, x, part.column(5).to_pylist())

    def answers(block: Block, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, ranges: list[list[dict]]) -> pa.RecordBatch:
        out = []
        for anchor_id, label, anchor, wanted in zip(ids.tolist(), labels.tolist(), x, ranges, strict=True):
            start, stop = block.own_label(label)
            if same_label:
                leave = block.ids == anchor_id
            else:
                leave = np.zeros(len(block.ids), bool)
                leave[start:stop] = True
                start, stop = 0, len(leave)
            found = block.first_rows(anchor, start, stop, leave, [(r["low"], r["high"]) for r in wanted], most)
            for number, rows_found, scores in found:
                out += [(anchor_id, number, row, score) for row, score in zip(rows_found, scores, strict=True)]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "range", "vec_id", "score"])

    found = (stored.unionByName(visitors).repartition(2 * blocks, "block").sortWithinPartitions("block", "side")
             .mapInArrow(scan, "anchor_id long, range long, vec_id long, score long"))
    first = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the first rows of other labels that score nearly as high.

    ``is_anchor`` is a condition on ``vectors``. Rows are ranked by inner product with the anchor,
    ties by id. A negative's score lies between ``least_percent`` and ``most_percent`` of the
    positive's; no score does where that is negative. Rows without an id, a label or a usable
    vector take no part. An anchor is no candidate for itself; an id that occurs several times is
    one anchor, the one with the smallest vector, but each of its rows is a candidate. Shorter
    vectors are filled up with zeros. Scores must fit in 64 bits.
    """
    rows = whole_vectors(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                                        F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor"))
                         .where("vec_id IS NOT NULL AND label IS NOT NULL"), "vector").drop("vector")
    count, dimensions = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-count // LARGEST_BLOCK), min(count // SMALLEST_BLOCK, 2 * parallel))
    anchors = written(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("x", "label")).alias("a"))
                      .select("vec_id", "a.label", "a.x"), "anchors")
    ranges = "array<struct<low: long, high: long>>"
    everything = F.array(F.struct(F.lit(-2 ** 62).alias("low"), F.lit(2 ** 62).alias("high"))).cast(ranges)
    near = written(visit(rows, anchors.withColumn("ranges", everything), blocks, dimensions or 0, positives, True)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Positives of equal score share one range; its number is its place among the anchor's ranges.
    wanted = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_set("positive_score")).alias("scores"))
    part = "CAST({0}(CAST(s AS DECIMAL(20,0)) * {1} / 100) AS LONG)"
    limits = f"named_struct('low', {part.format('ceil', int(least_percent))}, 'high', {part.format('floor', int(most_percent))})"
    asked = anchors.join(wanted, anchors.vec_id == wanted.anchor_id).select(
        "vec_id", "label", "x", F.expr(f"transform(scores, s -> {limits})").alias("ranges"))
    found = visit(rows, asked, blocks, dimensions or 0, negatives, False).select(
        "anchor_id", "range", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    numbered = near.join(wanted, "anchor_id").withColumn("range", F.array_position("scores", F.col("positive_score")) - 1)
    return numbered.join(found, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
