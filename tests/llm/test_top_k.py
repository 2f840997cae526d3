"""Top-k search against scores of all pairs."""

from __future__ import annotations

import numpy as np

from cartwheel.llm.top_k import top_k


def test_equals_all_pairs_with_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 6).astype(float).tolist() for i in range(900)}
    vectors |= {i: [1.0, 2.0, 0.0, 0.0, 1.0, 3.0] for i in range(900, 1300)}
    rows = [*vectors.items(), (2000, None), (2001, [float("nan")] * 6), (2002, [None] * 6), (2003, []), (None, [9.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in top_k(df, df.where("vec_id % 100 = 0"), 7).collect()}
    expected = set()
    for q in [i for i in vectors if i % 100 == 0]:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)}
    assert got == expected
    assert top_k(df.limit(0), df.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [2.0, 5.0]), (2, [2.0, 4.0]), (3, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_k(df, df.where("vec_id IN (0, 2)"), 2).collect())
    assert got == [(0, 1, 1, 3), (0, 2, 2, 2), (2, 1, 1, 6), (2, 2, 3, 6)]
