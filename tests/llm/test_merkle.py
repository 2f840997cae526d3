"""The manifest against a plain recomputation, row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, path long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fan):
    """The top of a run of nodes, and the siblings of each level for every node."""
    steps = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fan, len(nodes))) for k in range(0, len(nodes), fan)]
        for run in runs:
            for at in run:
                for leaf in under[at]:
                    steps[leaf].append("".join(nodes[i] for i in run if i != at))
        under = [[leaf for at in run for leaf in under[at]] for run in runs]
        nodes = [digest("".join(nodes[at] for at in run)) for run in runs]
    return (nodes[0] if nodes else None), ["".join(s) for s in steps]


def expected(rows, fan):
    def leaf(row):
        doc_id, text, lang, source, n_chars = row[:5]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0]), leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops, proofs = [], []
    for lang in order:
        leaves = [d for _, d in sorted(groups[lang])]
        top, steps = climb(leaves, fan)
        tops.append(top)
        proofs.append(list(zip(leaves, steps)))
    root, above = climb(tops, fan)
    return root, sorted((d, top, digest(steps + up)) for group, top, up in zip(proofs, tops, above) for d, steps in group)


def rows(n, langs):
    return [(i * 7 % n, f"Text {i} é", langs[i % len(langs)], "web" if i % 3 else None, i, "clash", i) for i in range(n)]


@pytest.mark.parametrize("n, langs, fan", [(1, ["en"], 8), (9, [None], 8), (200, ["en", "en", "en", None, "é", "", "de"], 8), (75, ["en", "de"], 2)])
def test_manifest_equals_recomputation(spark, n, langs, fan):
    made = rows(n, langs)
    docs = spark.createDataFrame(made, SCHEMA).repartition(5)
    manifest = merkle.build_manifest(docs, fan=fan)
    root, proofs = expected(made, fan)
    assert manifest.root == root
    found = merkle.verify(manifest, docs).collect()
    assert sorted((r.leaf, r.subroot, r.proof_sha256) for r in found) == proofs
    assert all(r.verified and r.root == r.folded_root == root for r in found)


def test_every_change_is_noticed(spark):
    """Changed and missing rows, and a field emptied; a row that the manifest lacks has no result."""
    docs = spark.createDataFrame(rows(60, ["en", None]), SCHEMA)
    manifest = merkle.build_manifest(docs)
    changed = docs.where("doc_id != 3").withColumn("text", F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text")))
    changed = changed.withColumn("source", F.when(F.col("doc_id") == 7, "").otherwise(F.col("source")))
    found = {r.doc_id: r for r in merkle.verify(manifest, changed.union(docs.limit(1).withColumn("doc_id", F.lit(999)))).collect()}
    assert len(found) == 60
    assert {i for i, r in found.items() if not r.verified} == {3, 4, 7}
    assert found[3].folded_root is None and found[4].folded_root != manifest.root


def test_odd_rows(spark):
    """Null ids and repeated rows are leaves; an empty table has no root."""
    docs = spark.createDataFrame([(None, "a", None, None, None, "", 0), (5, "b", "en", "", 1, "", 0), (5, "b", "en", "", 1, "", 0), (6, None, "en", None, None, "", 0)], SCHEMA)
    manifest = merkle.build_manifest(docs)
    assert [(r.doc_id, r.verified) for r in merkle.verify(manifest, docs).orderBy("doc_id").collect()] == [(None, False), (5, True), (5, True), (6, True)]
    empty = merkle.build_manifest(docs.limit(0))
    assert empty.root is None and merkle.verify(empty, docs).count() == 0
