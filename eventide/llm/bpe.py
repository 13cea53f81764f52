"""Exact byte-pair encoding and decoding of whole texts.

The encoder never replays merges. An Aho-Corasick automaton finds the longest vocabulary
token at each position of a word; tokens are taken greedily, and a token is accepted only
if it is *compatible* with the one before it, that is, if merging their joint text by rank
would give exactly these two tokens. On a conflict the encoder tries the next shorter token
and, when none is left, goes one token back. Dead ends are remembered, so a word takes time
linear in its length. Decoding looks every id up in one text blob by an offset table.

The model file is a ``tokenizers`` JSON file with a BPE model whose words end in a suffix.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.chunks import Memory, chunk_numbers
from eventide.llm.tables import id_and_text, read_table, slices

MODEL_FILE = "word_bpe_49k.json"
CHUNK = regex.compile(r"[^\x20\x09-\x0D]+")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def byte_characters() -> list[str]:
    """The printable stand-in of each byte value in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Bpe:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        model = config["model"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

        # A word is a string of one symbol per byte; the last byte's symbol is shifted by 256,
        # which stands for the end-of-word suffix.
        values = {c: b for b, c in enumerate(byte_characters())}

        def symbols(token: str) -> str:
            ended = token.endswith(suffix) and token != suffix
            codes = [values[c] for c in (token[:-len(suffix)] if ended else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + 256 * ended)

        vocabulary = model["vocab"]
        ids = {symbols(t): i for t, i in vocabulary.items()}
        self.length = {i: len(s) for s, i in ids.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in merges}
        self.parts = {i: (i, i) for i in vocabulary.values()} | {i: pair for pair, i in self.merged.items()}
        self.shorter = {i: next((ids[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in ids), None)
                        for s, i in ids.items()}
        self.automaton = ahocorasick.Automaton()
        for s, i in ids.items():
            self.automaton.add_word(s, i)
        self.automaton.make_automaton()

        names = {i: t for t, i in (vocabulary | self.special).items()}
        # Decoded tokens are separated by a space, which the blob holds after each token.
        pieces = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.blob = b"".join(pieces)

        self.compatible = Memory(lambda pair: self._compatible(pair >> 32, pair & 0xFFFFFFFF), 300_000)
        self.words = Memory(self._encode_word)
        self.chunks = Memory(self._encode_chunk)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint text of both tokens by rank gives these two tokens.

        Ids ascend in merge order. Going back from the latest merge inside either token, no
        pair that met at the border may have been mergeable before that merge took place.
        """
        before = 1 << 62
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < before:
                return False
            inner_left, inner_right = self.parts[left][1], self.parts[right][0]
            if inner_left == left and inner_right == right:
                return True
            if inner_right == right or (inner_left != left and left > right):
                before, left = left, inner_left
            else:
                before, right = right + 1, inner_right

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        symbols = data[:-1].decode("latin-1") + chr(data[-1] + 256)
        size, length, shorter, compatible = len(symbols), self.length, self.shorter, self.compatible
        longest = self.automaton.iter_long  # its first match from a place on is the longest token there
        closed = set()  # places from which the rest cannot be encoded
        taken: list[int] = []
        at, last, token = 0, None, next(longest(symbols))[1]
        while True:
            end = at + length[token]
            if end not in closed and (last is None or compatible[last << 32 | token]):
                taken.append(token)
                if end == size:
                    return array("I", taken).tobytes()
                at, last, token = end, token, next(longest(symbols, end))[1]
                continue
            token = shorter[token]
            while token is None:
                closed.add(at)
                token = taken.pop()
                at -= length[token]
                last = taken[-1] if taken else None

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk and chunk.isascii():
            low = chunk.lower()
            if low.isalpha():
                return self.words[low]
            if low[-1] in ",." and low[:-1].isalpha():
                return self.words[low[:-1]] + self.words[low[-1]]
        out = []
        for part in self.special_pattern.split(chunk):
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            part = unicodedata.normalize("NFC", part)
            # Character by character, as a capital sigma at a word's end has no special form.
            part = "".join(map(str.lower, part)) if "\u03a3" in part else part.lower()
            out.extend(map(self.words.__getitem__, self.word_pattern.findall(part)))
        return b"".join(out)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every text in turn, as unsigned 32-bit numbers, and each text's end in them.

        No token reaches over ASCII white space, so texts are encoded chunk by chunk. Letters
        are lower-cased first, which makes fewer different chunks, unless a special token,
        which has a fixed case, may occur.
        """
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        return chunk_numbers(texts, self.chunks)

    def count(self, text: str) -> int:
        """The number of ids of one short text."""
        return sum(map(len, map(self.chunks.__getitem__, CHUNK.findall(text)))) // 4

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of ``ids`` joined by one space, in UTF-8."""
        starts, ends = self.offsets[ids].tolist(), self.offsets[ids + 1].tolist()
        return b"".join([self.blob[a:b] for a, b in zip(starts, ends, strict=True)])[:-1]


@functools.lru_cache(maxsize=2)
def load(path: str) -> Bpe:
    """The model of a file, loaded once per Python worker."""
    return Bpe(path)


def token_digests(docs: DataFrame, model: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text; one row per input row.

    ``n_tokens`` counts the ids, ``ids_sha256`` is the digest of the decimal ids joined by a
    space, ``decoded_sha256`` that of the decoded text. A null or empty text has no ids and
    decodes to an empty text. Repeated rows give repeated results; other columns are ignored.
    """
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        decimal = np.array([str(i).encode() for i in range(len(bpe.offsets))], object)
        for batch in slices(batches, 1):
            ids, ends = bpe.encode(batch.column(1))
            texts = np.split(ids, ends[:-1])
            encoded = [hashlib.sha256(b" ".join(decimal[t].tolist())).hexdigest() for t in texts]
            decoded = [hashlib.sha256(bpe.decode(t)).hexdigest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends, prepend=0)), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(read_table(spark, tables_dir, "documents"))
