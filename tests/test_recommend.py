"""Recommendations against every rule tried on every session, and closed itemsets against their definition."""

from __future__ import annotations

import random

from cartwheel.operators import mining, recommend


def made_up_baskets(seed: int, n: int) -> list[set[str]]:
    """Made up: baskets in which some items bring others along, alone or together."""
    rng = random.Random(seed)
    baskets = []
    for _ in range(n):
        held = {rng.choice("abcdefg") for _ in range(rng.randint(1, 4))}
        if {"a", "b"} <= held and rng.random() < 0.9:
            held.add("x")
        if "c" in held:
            held.add("y")
        baskets.append(held)
    return baskets


def test_recommend_equals_trying_every_rule(spark):
    baskets = made_up_baskets(4, 400)
    learned = spark.createDataFrame([(sorted(b),) for b in baskets if len(b) > 1], "items array<string>")
    mined = mining.mine(learned, 0.02, 0.4)
    rules = mined.rules.collect()
    assert any(len(r.antecedent) > 2 for r in rules)
    want = []
    for i, held in enumerate(made_up_baskets(5, 120)):
        best = {}
        for r in rules:
            if set(r.antecedent) <= held and r.consequent[0] not in held:
                best[r.consequent[0]] = max(best.get(r.consequent[0], 0), r.confidence)
        want += [(f"s{i}", item, c, k + 1) for k, (item, c) in enumerate(sorted(best.items(), key=lambda e: (-e[1], e[0])))]
    rows = [(f"s{i}", item) for i, held in enumerate(made_up_baskets(5, 120)) for item in sorted(held)]
    sessions = spark.createDataFrame([*rows, *rows[:50], (None, "a"), ("s0", None)], "user_session string, product_name string")
    got = [tuple(r) for r in recommend.recommend(sessions, mined.rules, mined.itemsets).collect()]
    assert sorted(got) == sorted(want)


def test_closed_itemsets_keep_every_frequency(spark):
    learned = spark.createDataFrame([(sorted(b),) for b in made_up_baskets(6, 300)], "items array<string>")
    _, itemsets = mining.frequent_itemsets(learned, 0.03)
    every = {frozenset(r["items"]): r.freq for r in itemsets.collect()}
    closed = {frozenset(r["items"]): r.freq for r in mining.closed_itemsets(itemsets).collect()}
    assert closed == {s: f for s, f in every.items() if not any(s < t and f == g for t, g in every.items())}
    assert len(closed) < len(every)
    assert all(f == max(g for t, g in closed.items() if s <= t) for s, f in every.items())
