"""Fast per-word work on whole texts: each different chunk of a batch is handled once."""

from __future__ import annotations

import weakref

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_memories: weakref.WeakValueDictionary[int, Memory] = weakref.WeakValueDictionary()


class Memory(dict):
    """Results of ``compute`` by key, for about the last ``most`` keys or more, at most twice as many."""

    def __init__(self, compute, most: int = 250_000):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}
        _memories[id(self)] = self

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def forget() -> None:
    """Empty every ``Memory`` of this Python worker.

    Spark uses workers again for other jobs. One that needs no ``Memory`` but much room calls this first.
    """
    for memory in list(_memories.values()):
        memory.clear()
        memory.older = {}
    pa.default_memory_pool().release_unused()


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of other than ASCII white space of every text in turn, and each text's end in them."""
    trimmed = pc.ascii_trim(texts, " \t\n\v\f\r")
    words = pc.ascii_split_whitespace(trimmed)
    # An empty text is split into one empty word.
    counts = words.value_lengths().to_numpy() - (pc.binary_length(trimmed).to_numpy() == 0)
    words = words.flatten()
    if counts.sum() < len(words):
        words = words.filter(pc.greater(pc.binary_length(words), 0))
    return words, np.cumsum(counts, dtype=np.int64)


def chunk_numbers(texts: pa.Array, numbers: Memory) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of every text in turn, and each text's end in them.

    Texts are cut at ASCII white space; ``numbers`` gives a chunk's numbers as the bytes of
    unsigned 32-bit values.
    """
    chunks, cuts = words_of(texts)
    coded = chunks.dictionary_encode()
    known = list(map(numbers.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False).tolist()))
    return spread(np.frombuffer(b"".join(known), "<u4"), np.fromiter(map(len, known), np.int64, len(known)) // 4,
                  coded.indices.to_numpy(), cuts)


def spread(values: np.ndarray, sizes: np.ndarray, which: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of every text's chunks in turn, and each text's end in them.

    ``values`` holds ``sizes`` values for each different chunk, ``which`` names the chunks of all
    texts in turn, and ``cuts`` is each text's end in those.
    """
    starts = np.cumsum(sizes) - sizes
    each = sizes[which]
    ends = np.concatenate([[0], np.cumsum(each)])
    source = np.repeat(starts[which] - ends[:-1], each)
    source += np.arange(len(source))
    return values[source], ends[cuts]
