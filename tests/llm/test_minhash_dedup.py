"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from cartwheel.llm import minhash_dedup as dedup


def shingles(text, n=5):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def by_all_pairs(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def made_up_texts(seed=3):
    """Made up: chains of texts that drift apart word by word, copies, and texts that share a long passage."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choices("abcdefghij", k=5))

    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        words = [word() for _ in range(rng.randint(30, 160))]
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = word()
    texts += [" ".join([*passage, *(word() for _ in range(rng.randint(5, 60)))]) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_equals_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = by_all_pairs(rows)
    assert len({c for _, c, _ in want.values()}) < len(want) - 20
    assert result(dedup.near_copies(docs)) == want
    # Blocks of few members give the same groups.
    assert result(dedup.near_copies(docs, settings=dedup.MinHashSettings(block=3))) == want


def test_odd_texts(spark, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert result(dedup.near_copies(odd_docs)) == by_all_pairs(rows)
    assert dedup.near_copies(odd_docs.limit(0)).count() == 0


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "one two three"), (4, "one two three"), (None, "four"), (None, None)], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in dedup.near_copies(docs).collect())
    assert found == [("4", "4", True), ("None", "4", False), ("None", "None", True), ("None", "None", True)]


def test_signatures_estimate_similarity():
    """The share of equal coordinates is the similarity, within five standard deviations."""
    rng = np.random.default_rng(5)
    for shared in (100, 300, 900):
        common, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (shared, 1000 - shared, 1000 - shared))
        x, y = dedup.signatures([np.concatenate([common, a]), np.concatenate([common, b])], 180)
        true = shared / (2000 - shared)
        assert abs((x == y).mean() - true) < 5 * (true * (1 - true) / 180) ** 0.5
