"""Frequent itemsets and rules: a worked example and a brute-force comparison."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import mining
from cartwheel.operators.baskets import basket_size_stats


def baskets_df(spark, baskets):
    return spark.createDataFrame([(f"s{i}", sorted(b)) for i, b in enumerate(baskets)], "user_session string, items array<string>")


def test_worked_example(spark):
    mined = mining.mine(baskets_df(spark, [["a", "b"], ["a", "b", "c"], ["a", "c"], ["b", "c"], ["a", "b", "d"]]), 0.3, 0.5)
    assert mined.baskets == 5
    itemsets = {tuple(r.items): r.freq for r in mined.itemsets.collect()}
    assert itemsets == {("a",): 4, ("b",): 4, ("c",): 3, ("a", "b"): 3, ("a", "c"): 2, ("b", "c"): 2}
    rules = {(tuple(r.antecedent), tuple(r.consequent)): (round(r.support, 6), round(r.confidence, 6), round(r.lift, 6))
             for r in mined.rules.collect()}
    assert rules == {
        (("a",), ("b",)): (0.6, 0.75, 0.9375),
        (("b",), ("a",)): (0.6, 0.75, 0.9375),
        (("a",), ("c",)): (0.4, 0.5, 0.833333),
        (("b",), ("c",)): (0.4, 0.5, 0.833333),
        (("c",), ("a",)): (0.4, 0.666667, 0.833333),
        (("c",), ("b",)): (0.4, 0.666667, 0.833333),
    }
    assert mining.strong_rules(mined.rules).count() == 0


def brute_force(baskets, min_support, min_confidence):
    n = len(baskets)
    need = math.ceil(min_support * n)
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for sub in itertools.combinations(sorted(b), k):
                counts[sub] = counts.get(sub, 0) + 1
    frequent = {s: c for s, c in counts.items() if c >= need}
    rules = {}
    for s, c in frequent.items():
        if len(s) < 2:
            continue
        for b in s:
            a = tuple(x for x in s if x != b)
            conf = c / frequent[a]
            if conf >= min_confidence:
                rules[(a, (b,))] = (c / n, conf, conf / (frequent[(b,)] / n))
    return frequent, rules


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fp_growth_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    items = [f"i{k}" for k in range(9)]
    baskets = [rng.sample(items, rng.randint(2, 6)) for _ in range(60)]
    mined = mining.mine(baskets_df(spark, baskets), 0.1, 0.3)
    frequent, rules = brute_force(baskets, 0.1, 0.3)
    assert {tuple(r.items): r.freq for r in mined.itemsets.collect()} == frequent
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.support, r.confidence, r.lift) for r in mined.rules.collect()}
    assert got.keys() == rules.keys()
    for key, values in rules.items():
        assert got[key] == pytest.approx(values, rel=1e-12)


def test_support_threshold_is_a_floating_point_ceiling(spark):
    # 0.07 * 100 is 7.000000000000001 in floating point, so 8 baskets are needed.
    baskets = [["a", "b"]] * 7 + [["c", "d"]] * 93
    mined = mining.mine(baskets_df(spark, baskets), 0.07, 0.3)
    assert {tuple(r.items) for r in mined.itemsets.collect()} == {("c",), ("d",), ("c", "d")}


def test_no_baskets(spark):
    mined = mining.mine(baskets_df(spark, []), 0.01, 0.3)
    assert mined.baskets == 0 and mined.itemsets.count() == 0 and mined.rules.count() == 0
    assert mining.rule_summary(mined.rules).first().rules == 0


def test_basket_size_median_is_an_observed_size(spark):
    df = baskets_df(spark, [["a", "b"], ["a", "b", "c"], ["a", "b", "c", "d"], ["a", "b", "c", "d", "e"]])
    stats = basket_size_stats(df).first()
    assert (stats.baskets, stats.min_size, stats.max_size, stats.median_size) == (4, 2, 5, 3)
    assert stats.mean_size == 3.5


def test_rule_labels(spark):
    rules = spark.createDataFrame([(["b", "a"], ["c"], 0.1, 0.5, 2.0)], "antecedent array<string>, consequent array<string>, support double, confidence double, lift double")
    assert mining.with_rule_label(rules).first().rule_label == "a + b  →  c"
    assert mining.top_rules(rules, "lift", 5).select("rank").first()[0] == 1
    assert rules.select(F.size("antecedent")).first()[0] == 2


def test_groups_of_very_different_size_equal_runs_of_their_own(spark):
    rng = random.Random(4)
    sizes = {"large": 900, "small": 12, "one:two": 60}
    baskets = [(g, sorted(rng.sample("abcdefgh:", rng.randint(2, 4)))) for g, n in sizes.items() for _ in range(n)]
    df = spark.createDataFrame(baskets, "kind string, items array<string>")
    together = mining.mine_groups(df, ["kind"], 0.1, 0.3)
    assert {r.kind: r.baskets for r in together.baskets.collect()} == sizes
    for kind in sizes:
        alone = mining.mine(df.where(F.col("kind") == kind), 0.1, 0.3)
        for got, want in ((together.itemsets, alone.itemsets), (together.rules, alone.rules)):
            got = got.where(F.col("kind") == kind).select(want.columns)
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert mining.mine_groups(df.limit(0), ["kind"]).rules.count() == 0
