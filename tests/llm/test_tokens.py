"""Encoding, packing and edited counts against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm.bpe import default_model, load, token_digests
from eventide.llm.packing import pack, plan
from eventide.llm.token_counts import counted_texts, edit_texts, edited_counts

LETTERS = "aabcdeinst 's't're'll!1,. \n\t\x1c<|endoftext|>ΣσİßḰéñ漢"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_model())


def texts(count=300):
    rng = random.Random(8)
    return ["", "x<|endoftext|>y", "<|ENDOFTEXT|>", "THE ANSWER, it's 42.", "a" * 9000] + [
        "".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 90))) for _ in range(count)]


def test_digests_match_the_library(make_docs, tokenizer):
    rows = [(None, None), *enumerate(texts())]
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in token_digests(make_docs(rows)).collect()}
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert got[i] == (len(ids), *sha), text


def test_assigned_characters_are_encoded_alike(tokenizer):
    """A sample over all planes up to the letters that the library's character tables know."""
    samples = [f"a{chr(c)}B {chr(c)}" for c in range(1, 0x558)] + [f"a{chr(c)}B" for c in range(0x600, 0x880, 3)]
    ids, ends = load(default_model()).encode(pa.array(samples))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [tokenizer.encode(s, add_special_tokens=False).ids for s in samples]


def test_packing_places_every_token_once(make_docs, tokenizer):
    rows = [(3, None), (3, None), *enumerate(texts(80), 10)]
    placed = pack(make_docs(rows), capacity=64).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    for r in placed:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert (len(part), zlib.crc32(np.array(part, "<u4").tobytes()), r.start) == (r.length, r.ids_crc32, 64 * r.piece)
    assert sum(r.length for r in placed) == sum(len(ids[i]) for i, _ in rows)
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.1 * sum(ends.values()) / 64 + 1
    assert pack(make_docs([])).count() == 0


def test_places_in_long_sequences(make_docs):
    rows = [(i, "a b " * (1990 + i % 40)) for i in range(120)]  # lengths around 4096, each several times
    ends = {}
    for r in sorted(pack(make_docs(rows), capacity=8192).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 8192


def test_plan_fills_gaps_exactly():
    kinds = plan({7: 5, 3: 5, 4: 4, 6: 2, 2: 2, 1: 9}, 10)
    used = {}
    for count, lengths in kinds:
        assert sum(n * k for n, k in lengths.items()) <= 10
        for n, k in lengths.items():
            used[n] = used.get(n, 0) + count * k
    assert used == {7: 5, 3: 5, 4: 4, 6: 2, 2: 2, 1: 9}
    assert sum(count for count, _ in kinds) == 10


def test_edited_counts_match_encoding_anew(spark, make_docs, tokenizer):
    rng = random.Random(4)
    rows, edits, after = [(1, None), (2, "kept as it is")], [], {}
    for i, text in enumerate(["some words, longer than one segment. " * 60, *texts(40)], 10):
        rows.append((i, text))
        for no in range(4):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 2, 700]))
            new = rng.choice(["", "x", " ", "new words <|endoftext|>", "ab" * 300])
            edits.append((i, no, start, end, new))
            text = text[:start] + new + text[end:]
        after[i] = text
    changes = spark.createDataFrame(edits, "doc_id long, edit_no int, start int, end int, new_text string")
    size = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    got = {r.doc_id: (r.tokens_before, r.tokens_after) for r in edited_counts(make_docs(rows), changes).collect()}
    assert got == {i: (size(t), size(after.get(i, t))) for i, t in rows}


def test_later_edits_go_on_from_the_kept_counts(spark, make_docs, tokenizer):
    text = "some words, longer than one segment. " * 500

    def change(start, new):
        return spark.createDataFrame([(1, 1, start, start + 5, new)], "doc_id long, edit_no int, start int, end int, new_text string")

    def size(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    once = edit_texts(counted_texts(make_docs([(1, text), (2, "kept as it is")])), change(90, "new words " * 300))
    got = {r.doc_id: r for r in edit_texts(once, change(2000, "x")).collect()}
    text = text[:90] + "new words " * 300 + text[95:]
    after = text[:2000] + "x" + text[2005:]
    assert (got[1].text, got[1].tokens_before, got[1].tokens_after) == (after, size(text), size(after))
    assert 0 < got[1].n_encoded < 1000 and (got[2].text, got[2].n_encoded) == ("kept as it is", 0)
