"""Fingerprints of texts from locally consistent parsing.

A text is parsed into a hierarchy of phrases. On each level, deterministic coin tossing turns
every symbol into a small label that depends on its near neighbours only, and phrases start
at local maxima of the labels; a phrase's name is a hash of its symbols, and names are the
next level's symbols. Equal passages are therefore parsed alike away from their ends, wherever
they stand. The fingerprint keeps, for each of a fixed number of classes of phrase names, the
smallest hash, so the share of equal entries estimates how much of two texts is common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table

ENTRIES = 64
LEVELS = 5
FIRST_LEVEL = 2  # phrases of the first level are a few characters and say little,
SHORT = 60  # except in texts of fewer characters
SLICE_CHARACTERS = 1 << 20
BUCKET_ROWS = 1000  # documents that follow each other in one bucket
MOST_BUCKETS = 100_000  # beyond, buckets grow; they are read as a stream, so memory does not
ODD = np.uint64(0x9E3779B97F4A7C15)
LOWEST = -(1 << 63)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _tosses() -> np.ndarray:
    """The next label for a label below 128 and its left neighbour's: twice the position of
    the lowest bit in which they differ, plus the own bit there."""
    own, left = np.arange(128)[:, None], np.arange(128)[None]
    lowest = np.bitwise_count(((own ^ left) & -(own ^ left)) - 1)
    lowest[np.arange(128), np.arange(128)] = 0
    return (2 * lowest + ((own >> lowest) & 1)).astype(np.uint8)


TOSS = _tosses().ravel()


def phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each sequence, and where each sequence starts among them.

    ``symbols`` holds non-empty sequences one after another.
    """
    first = np.zeros(len(symbols), bool)
    first[starts] = True
    # A run of one symbol becomes a symbol of its own, so neighbours differ.
    new = first.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)
    if len(at) < len(symbols):
        runs = np.diff(at, append=len(symbols)).astype(np.uint64)
        symbols, first = symbols[at], first[at]
        symbols[runs > 1] = mixed(symbols[runs > 1] + runs[runs > 1] * ODD)
    left = np.empty_like(symbols)
    left[1:] = symbols[:-1]
    left[first] = ~symbols[first]
    differ = symbols ^ left
    lowest = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
    labels = 2 * lowest + ((symbols >> lowest.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    for _ in range(3):  # 128 labels become 14, then 8, then 6
        index = labels.astype(np.uint16) << np.uint16(7)
        index[1:] |= labels[:-1]
        index[first] = labels[first].astype(np.uint16) << np.uint16(7) | (labels[first] ^ 1)
        labels = TOSS[index]
    top = first.copy()
    top[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    begins = np.flatnonzero(top)
    place = np.arange(len(symbols)) - np.repeat(begins, np.diff(begins, append=len(symbols)))
    names = np.add.reduceat(mixed(symbols ^ ((place + 1).astype(np.uint64) * ODD)), begins)
    return mixed(names), np.flatnonzero(first[begins])


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``ENTRIES`` 16-bit entries per text; entries without a phrase are 0."""
    lengths = np.array([len(t) for t in texts], np.int64)
    some = np.flatnonzero(lengths)
    least = np.full(len(texts) * ENTRIES, 1 << 58, np.uint64)
    if len(some):
        symbols = mixed(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64) * ODD)
        starts = np.concatenate([[0], np.cumsum(lengths[some])[:-1]])
        for level in range(1, LEVELS + 1):
            symbols, starts = phrases(symbols, starts)
            owner = np.repeat(some, np.diff(starts, append=len(symbols)))
            used = slice(None) if level >= FIRST_LEVEL else lengths[owner] < SHORT
            if level >= FIRST_LEVEL or used.any():
                hashes, owner = mixed(symbols[used] ^ np.uint64(level)), owner[used]
                entry = owner * ENTRIES + (hashes & np.uint64(ENTRIES - 1)).astype(np.int64)
                np.minimum.at(least, entry, hashes >> np.uint64(6))
    found = (mixed(least) % np.uint64(65535)).astype(np.uint16) + np.uint16(1)
    return np.where(least == 1 << 58, np.uint16(0), found).reshape(len(texts), ENTRIES)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal entries among those that either row has; 1 for two empty texts."""
    used = ((a > 0) | (b > 0)).sum(1)
    return np.where(used > 0, ((a == b) & (a > 0)).sum(1) / np.maximum(used, 1), 1.0)


def in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in buckets of neighbouring ids; each bucket ends with a guest, the next bucket's first.

    The last bucket's guest is the first document of all. Borders between buckets are ids
    that occur, one for every ``BUCKET_ROWS`` documents.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST)).alias("place"), F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows, least = docs.agg(F.count("*"), F.min("place")).first()
    buckets = min(rows // BUCKET_ROWS + 1, MOST_BUCKETS)
    cuts = docs.agg(F.percentile_approx("place", [i / buckets for i in range(1, buckets)] or [0.0], 10 * buckets)).first()[0]
    borders = np.array(sorted({least, *(cuts or [])} - {None}), np.int64)

    @F.pandas_udf("array<int>")
    def buckets_of(place: pd.Series) -> pd.Series:
        own = np.searchsorted(borders, place.to_numpy(), "right") - 1
        is_border = borders[own] == place.to_numpy()
        return pd.Series([[b, -1 - (b - 1) % len(borders)] if g else [b] for b, g in zip(own.tolist(), is_border.tolist(), strict=True)])

    return (docs.select("doc_id", "place", "text", F.explode(buckets_of("place")).alias("to"))
            .select(F.when(F.col("to") < 0, -1 - F.col("to")).otherwise(F.col("to")).alias("bucket"), (F.col("to") < 0).alias("guest"),
                    "doc_id", "place", "text")
            .repartition("bucket").sortWithinPartitions("bucket", "guest", "place", "text")
            .select("bucket", "guest", "doc_id", "text"))


def neighbour_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, compared with each other and the next text.

    The edited copy has its last quarter replaced by as many first characters of the next
    document in order of ids (after the last: the first). Null texts are empty. Rows with one
    id follow each other in order of their texts; rows without an id come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, str]] = []
        bucket, held, closed = None, 0, False
        for batch in batches:
            for b, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if b != bucket:
                    bucket, rows, held, closed = b, [], 0, False
                if closed:  # another row with the border's id
                    continue
                rows.append((doc_id, text))
                held += len(text)
                closed = guest
                if guest or held > SLICE_CHARACTERS:
                    if len(rows) > 1:
                        yield compared(rows)
                    rows, held = rows[-1:], len(text)

    return in_order(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def compared(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    """Results for all rows but the last, which is only the neighbour of the one before."""
    texts = [t for _, t in rows]
    edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, texts[1:], strict=False)]
    own, changed = fingerprints(texts), fingerprints(edited)
    return pa.RecordBatch.from_arrays([
        pa.array([i for i, _ in rows[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array([r.tobytes().hex() for r in own[:-1]]), pa.array([r.tobytes().hex() for r in changed]),
        pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited copies."""
    return neighbour_fingerprints(read_table(spark, tables_dir, "documents"))
