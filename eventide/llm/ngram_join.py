"""Near-duplicate groups: all pairs of texts whose word n-gram sets reach a Jaccard similarity.

The join is exact. It has two steps.

1. *Grouping.* Two sets that reach the threshold differ in at most D elements, D following
   from their sizes. Every set is split by hash into more than D parts, so at least one part
   is the same in both. Parts are shuffled as signatures; all sets that share a signature
   meet in the group of the smallest id among them. Sets that only share a passage rarely
   have a whole part in common.
2. *T-occurrence search.* Within a group, an inverted index maps n-grams to sets. A set's
   partners must occur in at least T of its lists. Following DivideSkip, the short lists are
   merged, candidates found there often enough are looked up in the few long lists by binary
   search, and those reaching the overlap are links. A linked set leaves the index at once,
   so a large group of copies takes about one search, not one per pair.

Groups too large for one task are split into blocks. The group's first set visits every block;
sets that link to it are tied already, so only the others have to meet all blocks, and each other.
Links then form connected components.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunks import forget, words_of
from eventide.llm.components import components
from eventide.llm.tables import id_and_text, only_known, read_table, slices, written

BLOCK_WEIGHT = 2_000_000  # n-grams of one block of a large group
LIGHT = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct word n-grams.

    Letters A-Z are lower-cased; words are runs of other than ASCII white space. A text of
    fewer than ``n`` words has its whole word sequence as one n-gram, one without words none.
    """
    words, ends = words_of(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    each = hashes[coded.indices.to_numpy()]
    grams = np.full(max(0, len(each) - n + 1), n, np.uint64)
    for k in range(n):
        grams = mixed(grams * LIGHT + each[k:len(each) - n + 1 + k])
    sets = []
    for start, end in pairwise([0, *ends.tolist()]):
        if end - start >= n:
            found = np.sort(grams[start:end - n + 1])
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > start:
            found = np.array([end - start], np.uint64)
            for h in each[start:end]:
                found = mixed(found * LIGHT + h)
        else:
            found = np.zeros(0, np.uint64)
        sets.append(found)
    return sets


class Parts:
    """How sets are split into parts for one threshold, given in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.family = functools.lru_cache(maxsize=None)(self._family)

    def size_class(self, size: int) -> int:
        """Sizes of a pair that reaches the threshold lie in the same or in adjacent classes."""
        return int(np.floor(np.log(size) / -np.log(self.percent / 100) + 1e-9))

    def _family(self, size_class: int) -> tuple[int, np.ndarray, np.ndarray]:
        """For pairs whose larger set is of this class: the most parts that can differ, the
        parts' borders in hash space, and a salt for each part."""
        largest = int(np.ceil((100 / self.percent) ** (size_class + 1) + 1e-6))
        differ = 2 * (100 - self.percent) * largest // (100 + self.percent)
        count = differ + 1 + (6 + differ // 6 if differ else 0)
        borders = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
        return differ, borders, mixed(np.arange(count, dtype=np.uint64) + np.uint64((size_class + 2) << 32))

    def signatures(self, found: np.ndarray) -> np.ndarray:
        """One number per part kept, for pairs in which this set is the larger or the smaller.

        At least ``len(salts) - differ`` parts of a pair are equal. Each set leaves out one
        fewer, its smallest parts: those often coincide by chance. Equal parts rank alike in
        both sets, so together the sets leave out no more equal parts than one of them does,
        and one that both keep remains.
        """
        if not len(found):
            return found
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found ^ LIGHT))])
        out = []
        own = self.size_class(len(found))
        for size_class in (own, own + 1):
            differ, borders, salts = self.family(size_class)
            cuts = np.concatenate([[0], np.searchsorted(found, borders), [len(found)]])
            names = mixed((sums[cuts[1:]] - sums[cuts[:-1]]) ^ salts)
            out.append(names[np.lexsort((names, np.diff(cuts)))[len(salts) - differ - 1:]])
        return np.concatenate(out)


def search_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the sets which chains of similar pairs connect."""
    sizes = np.array([len(s) for s in sets])
    waiting = np.ones(len(sets), bool)  # not yet reached
    index, indexed = None, 0
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = [first]
        while reached and waiting.any():
            if index is None or waiting.sum() < indexed / 2:
                members = np.flatnonzero(waiting)
                grams = np.concatenate([sets[m] for m in members])
                order = np.argsort(grams, kind="stable")
                grams, owners = grams[order], np.repeat(members, sizes[members])[order]
                index, indexed = (grams, owners), len(members)
            at = reached.pop()
            for found in _partners(sets[at], index, waiting, sizes, percent).tolist():
                waiting[found] = False
                reached.append(found)
                yield int(ids[first]), int(ids[found])


def _partners(query: np.ndarray, index: tuple[np.ndarray, np.ndarray], waiting: np.ndarray,
              sizes: np.ndarray, percent: int) -> np.ndarray:
    """The waiting sets whose overlap with ``query`` is large enough, by DivideSkip."""
    grams, owners = index
    starts, ends = np.searchsorted(grams, query), np.searchsorted(grams, query, "right")
    some = ends > starts
    starts, ends = starts[some], ends[some]
    least = -(-percent * len(query) // 100)  # any partner shares at least so many n-grams
    if len(starts) < least:
        return np.zeros(0, np.int64)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    long = min(least - 1, int(least / (0.1 * np.log2(lengths[-1] + 1) + 1)))
    short = len(starts) - long
    where = np.repeat(starts[:short] - np.cumsum(lengths[:short]) + lengths[:short], lengths[:short])
    merged = owners[where + np.arange(len(where))]
    candidates, counts = np.unique(merged[waiting[merged]], return_counts=True)
    needed = -(-percent * (len(query) + sizes[candidates]) // (100 + percent))
    for left in range(long, 0, -1):  # lists not yet looked at
        keep = counts + left >= needed
        candidates, counts, needed = candidates[keep], counts[keep], needed[keep]
        if not len(candidates):
            return candidates
        k = short + long - left
        run = owners[starts[k]:starts[k] + lengths[k]]
        at = np.minimum(np.searchsorted(run, candidates), len(run) - 1)
        counts = counts + (run[at] == candidates)
    return candidates[counts >= needed]


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Texts link when ``100 * intersection >= percent * union`` of their n-gram sets;
    ``component_id`` is the smallest id reachable by links, the own id for a text without
    links, ``n_shingles`` the size of the set. Null and empty texts have no n-grams and link
    with nothing. Repeated rows each give a row. A row without an id has no component.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, id_col, text_col)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in slices(batches, 1):
            found = ngram_sets(batch.column(1), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array(map(_set_key, found), pa.binary())],
                ["doc_id", "n_shingles", "set_key"])

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        parts = Parts(percent)
        seen = set()  # of equal sets in a partition, one gives the signatures
        for batch in slices(batches, 1):
            owners, names = [], [np.zeros(0, np.uint64)]
            for doc_id, found in zip(batch.column(0).to_pylist(), ngram_sets(batch.column(1), n), strict=True):
                key = _set_key(found)
                if len(found) and doc_id is not None and key not in seen:
                    seen.add(key)
                    names.append(parts.signatures(found))
                    owners.append(np.full(len(names[-1]), doc_id))
            if owners:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(owners)), pa.array(np.concatenate(names).view(np.int64))], ["doc_id", "signature"])

    # Signatures take about as much room as the texts, so they are only shuffled, never written to a table.
    sets = written(docs.mapInArrow(sizes, "doc_id long, n_shingles long, set_key binary"), "ngram-sets")
    shared = docs.mapInArrow(signatures, "doc_id long, signature long")
    shared.createOrReplaceTempView("shared_signatures")
    hubs = spark.sql("""
        SELECT doc_id, collect_set(hub) AS hubs FROM (
            SELECT doc_id, min(doc_id) OVER same AS hub, max(doc_id) OVER same AS other
            FROM shared_signatures WINDOW same AS (PARTITION BY signature))
        WHERE hub < other GROUP BY doc_id""")
    spark.catalog.dropTempView("shared_signatures")
    members = written(hubs.join(sets.select("doc_id", "n_shingles"), "doc_id"), "ngram-groups")
    grouped = members.select("doc_id", "n_shingles", F.explode("hubs").alias("hub"))
    weight = F.ceil(F.sum("n_shingles") / BLOCK_WEIGHT)
    blocks = grouped.groupBy("hub").agg(weight.alias("blocks")).where("blocks > 1")
    grouped = grouped.join(blocks, "hub", "left")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for ids, found in _runs(batches, n):
            links = list(search_links(ids, found, percent))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    def searched(placed: DataFrame) -> DataFrame:
        """Links between the texts that ``placed`` (``doc_id``, ``cells``) brings together in a cell."""
        places = written(placed.select("doc_id", F.explode("cells").alias("cell")).groupBy("doc_id").agg(F.collect_set("cell").alias("cells")), "ngram-cells")
        return (only_known(docs, places, "doc_id").join(places, "doc_id").select(F.explode("cells").alias("cell"), "doc_id", "text")
                .repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(search, "a long, b long"))

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    first = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).when(F.col("doc_id") == F.col("hub"), every("blocks")).otherwise(F.array(own))
    links = written(searched(grouped.select("doc_id", F.transform(first, lambda i: F.xxhash64("hub", i)).alias("cells"))), "ngram-links")

    large = grouped.where("blocks IS NOT NULL AND doc_id <> hub")
    tied = links.select(F.col("a").alias("hub"), F.col("b").alias("doc_id")).distinct()
    apart = written(large.join(tied, ["hub", "doc_id"], "left_anti").select("hub", "doc_id", "n_shingles"), "ngram-apart")
    if not apart.isEmpty():
        parts = apart.groupBy("hub").agg(weight.alias("parts"))
        met = large.join(parts, "hub").join(apart.select("hub", "doc_id", F.lit(True).alias("apart")).distinct(), ["hub", "doc_id"], "left")
        part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts"))
        with_tied = F.transform(every("blocks"), lambda i: F.xxhash64("hub", i, part))
        with_others = F.transform(every("parts"), lambda j: F.xxhash64("hub", F.lit(-1), F.least(j, part), F.greatest(j, part)))
        cells = F.when(F.col("apart"), F.concat(with_tied, with_others)).otherwise(F.transform(every("parts"), lambda j: F.xxhash64("hub", own, j)))
        links = links.unionByName(searched(met.select("doc_id", cells.alias("cells"))))

    # Copies of one set are one node: the smallest id among them.
    first = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    nodes = written(sets.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left")
                    .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("first_id")),
                    "ngram-nodes")
    name = nodes.select("doc_id", "first_id").distinct()
    links = (links.join(name.select(F.col("doc_id").alias("a"), F.col("first_id").alias("x")), "a")
             .join(name.select(F.col("doc_id").alias("b"), F.col("first_id").alias("y")), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    groups = components(links)
    return (nodes.join(groups, nodes.first_id == groups.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))


def _set_key(found: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    return np.array([found.sum(), mixed(found).sum()], np.uint64).tobytes()


def _runs(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and n-gram sets of each cell, from texts in order of cells."""
    cell, ids, sets = None, [], []
    for batch in slices(batches, 2, 4 << 20):
        own = ngram_sets(batch.column(2), n)
        for c, doc_id, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), own, strict=True):
            if c != cell:
                if len(ids) > 1:
                    yield np.array(ids), sets
                cell, ids, sets = c, [], []
            ids.append(doc_id)
            sets.append(found)
    if len(ids) > 1:
        yield np.array(ids), sets


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets are at least 85% alike."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), n=4, percent=85)
