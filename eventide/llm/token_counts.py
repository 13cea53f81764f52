"""Token counts of documents that are being edited.

Each document's text is held as segments under a tree of sums. An edit goes down the tree to
the segments that it touches, rewrites and re-encodes only these, widened to the white space
around them since no token reaches over it, and corrects the sums on the way up. The segments'
lengths and counts are kept in a table, from which a later round of edits goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.bpe import Bpe, default_model, load
from eventide.llm.tables import id_and_text, slices

SEGMENT = 400  # characters of a segment, about
SPACES = " \t\n\v\f\r"
COUNTED = "doc_id long, text string, sizes array<long>, tokens array<long>"


def segments_of(text: str) -> list[str]:
    """The text cut behind white space into parts of about ``SEGMENT`` characters."""
    parts, start = [], 0
    while len(text) - start > SEGMENT:
        end = start + SEGMENT
        while end < len(text) and text[end - 1] not in SPACES:
            end += 1
        parts.append(text[start:end])
        start = end
    parts.append(text[start:])
    return parts


class CountedText:
    """A text with its token count, kept right under edits.

    Node ``i`` of the tree has the children ``2i`` and ``2i + 1``; leaf ``k`` is a segment.
    An emptied segment stays as an empty leaf, and one that grows is kept whole until ``parts``.
    """

    def __init__(self, segments: list[str], counts: np.ndarray, bpe: Bpe):
        self.bpe = bpe
        self.segments = segments
        self.leaves = 1 << (len(segments) - 1).bit_length()
        self.tokens, self.characters = np.zeros((2, 2 * self.leaves), np.int64)
        self.tokens[self.leaves:self.leaves + len(segments)] = counts
        self.characters[self.leaves:self.leaves + len(segments)] = [len(s) for s in segments]
        for level in range(self.leaves.bit_length() - 2, -1, -1):
            nodes = np.arange(1 << level, 2 << level)
            for sums in (self.tokens, self.characters):
                sums[nodes] = sums[2 * nodes] + sums[2 * nodes + 1]
        self.encoded = 0  # characters encoded again by edits

    @property
    def count(self) -> int:
        return int(self.tokens[1])

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds a character's place, and the place in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if place >= self.characters[node] and self.characters[node + 1]:
                place -= int(self.characters[node])
                node += 1
        return node - self.leaves, place

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to before ``end``."""
        size = int(self.characters[1])
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, before = self.find(start)
        last, after = self.find(end)
        text = self.segments[first][:before] + new + self.segments[last][after:]
        # A chunk of text that now touches a neighbour's is encoded together with it.
        while first > 0 and not (text and text[0] in SPACES) and not self._ends_in_space(first - 1):
            first -= 1
            text = self.segments[first] + text
        while last + 1 < len(self.segments) and not (text and text[-1] in SPACES) and not self._starts_with_space(last + 1):
            last += 1
            text += self.segments[last]
        tokens = self.bpe.count(text)
        self.encoded += len(text)
        for segment in range(first, last + 1):
            own = text if segment == first else ""
            self.segments[segment] = own
            self._put(segment, tokens if segment == first else 0, len(own))

    def parts(self) -> tuple[list[str], list[int]]:
        """The segments and their token counts, without empty ones; those that grew are cut again."""
        segments, tokens = [], []
        for text, count in zip(self.segments, self.tokens[self.leaves:].tolist(), strict=False):
            cut = [part for part in segments_of(text) if part] if len(text) > 2 * SEGMENT else [text] * bool(text)
            segments += cut
            if len(cut) > 1:
                tokens += map(self.bpe.count, cut)
                self.encoded += len(text)
            else:
                tokens += [count] * len(cut)
        return (segments, tokens) if segments else ([""], [0])

    def _ends_in_space(self, segment: int) -> bool:
        return self.segments[segment][-1:] in tuple(SPACES)

    def _starts_with_space(self, segment: int) -> bool:
        return self.segments[segment][:1] in tuple(SPACES)

    def _put(self, segment: int, tokens: int, characters: int) -> None:
        node = self.leaves + segment
        more, longer = tokens - self.tokens[node], characters - self.characters[node]
        while node:
            self.tokens[node] += more
            self.characters[node] += longer
            node //= 2


def counted_texts(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's text with the length and the token count of each of its segments.

    Write this table and give it to ``edit_texts``. A null text is empty.
    """
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in slices(batches, 1):
            segments = [segments_of(text) for text in batch.column(1).to_pylist()]
            flat = list(chain.from_iterable(segments))
            _, ends = bpe.encode(pa.array(flat, pa.string()))
            cuts = pa.array(np.cumsum([0, *map(len, segments)]), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(values, pa.int64()))
                     for values in (list(map(len, flat)), np.diff(ends, prepend=0))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["doc_id", "text", "sizes", "tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, COUNTED)


def edit_texts(counted: DataFrame, edits: DataFrame, model: str | None = None) -> DataFrame:
    """The table of ``counted_texts`` after edits, with each document's token counts before and after.

    The result is such a table again, so a later round of edits goes on from it. Only documents
    with edits are encoded, and only where these touch them; ``n_encoded`` counts the characters.

    ``edits`` has ``doc_id``, ``edit_no``, ``start``, ``end`` (code points of the text as the
    edits before left it, ``end`` exclusive) and ``new_text``. They are applied in order of
    ``edit_no``, then start. Places outside the text are moved to its ends; a null place is
    0, a null new text empty. Repeated rows are edited alike.
    """
    path = model or default_model()
    listed = edits.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.array_sort(F.collect_list(F.struct(
        F.col("edit_no").cast("long"), F.coalesce(F.col("start").cast("long"), F.lit(0)).alias("start"),
        F.coalesce(F.col("end").cast("long"), F.lit(0)).alias("end"), F.coalesce("new_text", F.lit("")).alias("new_text")))).alias("edits"))
    schema = f"{COUNTED}, tokens_before long, tokens_after long, n_edits long, n_encoded long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in slices(batches, 1):
            rows = []
            for doc_id, text, sizes, tokens, changes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before, encoded = sum(tokens), 0
                if changes:
                    ends = list(accumulate(sizes))
                    edited = CountedText([text[end - size:end] for end, size in zip(ends, sizes, strict=True)], np.array(tokens), bpe)
                    for change in changes:
                        edited.edit(change["start"], change["end"], change["new_text"])
                    segments, tokens = edited.parts()
                    text, sizes, encoded = "".join(segments), list(map(len, segments)), edited.encoded
                rows.append((doc_id, text, sizes, tokens, before, sum(tokens), len(changes or []), encoded))
            numbers = pa.list_(pa.int64())
            kinds = [pa.int64(), pa.string(), numbers, numbers, *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", "text", "sizes", "tokens", "tokens_before", "tokens_after", "n_edits", "n_encoded"])

    return counted.join(listed, "doc_id", "left").select("doc_id", "text", "sizes", "tokens", "edits").mapInArrow(run, schema)


def edited_counts(docs: DataFrame, edits: DataFrame, model: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Token counts of every document before and after a first round of edits (see ``edit_texts``).

    The counted texts are used once and not kept. For further rounds, write what ``edit_texts`` returns.
    """
    return edit_texts(counted_texts(docs, model, id_col, text_col), edits, model).select("doc_id", "tokens_before", "tokens_after", "n_edits", "n_encoded")
