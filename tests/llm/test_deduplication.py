"""Exact and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re

import pytest

from eventide.llm import ngram_join
from eventide.llm.exact_dedup import exact_duplicates
from eventide.llm.ngram_join import near_duplicates
from eventide.llm.tables import only_known

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_components(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited_copies(seed):
    """Texts, copies with a few changed words, texts that share a passage, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(30)]
    texts = [None, "", "  \t ", "one", "One ", "two words", " TWO\nwords", "a a a a a a a a"]
    for size in (5, 9, 20, 60, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base + passage))
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 12))):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, 3))


@pytest.mark.parametrize("n,percent,weight", [(4, 85, None), (5, 80, 150), (4, 85, 2000)])
def test_near_duplicates_match_brute_force(make_docs, monkeypatch, n, percent, weight):
    if weight:  # every group is split into blocks
        monkeypatch.setattr(ngram_join, "BLOCK_WEIGHT", weight)
    rows = edited_copies(n)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(make_docs(rows), n, percent).collect()}
    assert got == brute_components(rows, n, percent)


def test_near_duplicates_of_odd_rows(make_docs):
    text = "five words stand here twice"
    rows = near_duplicates(make_docs([(1, text), (1, text), (None, text), (9, text + " ")])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(1, 1), (1, 1), (9, 1)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert near_duplicates(make_docs([])).count() == 0


@pytest.mark.parametrize("key", [lambda digest: digest, lambda digest: digest.substr(1, 1)])
def test_exact_duplicates_match_brute_force(make_docs, key):
    """With a key of one hexadecimal digit, different texts share keys and must stay apart."""
    rng = random.Random(5)
    rows = [(i, rng.choice([None, "", " ", "a b", "a  b", "a\nb", "ab", "a b ", *map(str, range(20))])) for i in range(9, 90)]
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = {}
    for i, t in normal.items():
        groups.setdefault(t, []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(make_docs(rows), key=key).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i) for i, t in normal.items()}


def test_exact_duplicates_go_on_from_earlier_runs(make_docs, tmp_path):
    first, second = make_docs([(5, "a b"), (6, "c")]), make_docs([(7, "a  b"), (8, "d"), (9, "d")])
    folder = f"file://{tmp_path}/known"
    exact_duplicates(first, folder).collect()
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(second, folder, earlier=first).collect()}
    assert got == {7: (5, 2), 8: (8, 2), 9: (8, 2)}
    assert exact_duplicates(make_docs([])).count() == 0


def test_only_known_keeps_every_known_key(spark):
    rows = spark.range(5000).withColumnRenamed("id", "k")
    known = rows.where("k % 7 = 0")
    kept = {r.k for r in only_known(rows, known, "k").collect()}
    assert kept >= set(range(0, 5000, 7)) and len(kept) < 800
    assert only_known(rows, known, "k", bits=4).count() == 5000 and only_known(rows, known.limit(0), "k").count() == 0
