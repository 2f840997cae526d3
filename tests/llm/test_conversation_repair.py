"""Repairs against a trial of every sequence of edits."""

from __future__ import annotations

import random
import re

from cartwheel.llm import conversation_repair as repair


def best_by_trial(marks, most_inserts=4):
    """The least (cost, audit) over all edits, keeping those whose roles are in a proper order."""
    found = []

    def extend(i, inserts, cost, audit, roles):
        if i == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserts < most_inserts:
            for role in "ua":
                extend(i, inserts + 1, cost + 3, audit + "I", roles + role)
        if i < len(marks):
            initial, must_go, truncated = marks[i]
            extend(i + 1, inserts, cost + 4, audit + "D", roles)
            if not must_go:
                for letter, weight, role in [("K", 0, initial or "-"), ("R", 3, "u"), ("R", 3, "a")]:
                    extend(i + 1, inserts, cost + weight + 3 * truncated, audit + letter, roles + role)

    extend(0, 0, 0, "", "")
    return min(found)


def solved(marks):
    steps = list(repair.edit_steps(marks))
    return sum(s[3] for s in steps), "".join(s[1] for s in steps)


def random_marks(rng, n):
    return [(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.random() < 0.15, rng.random() < 0.2) for _ in range(n)]


def test_equals_trial_of_all_edits():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 4] * 12:
        marks = random_marks(rng, n)
        assert solved(marks) == best_by_trial(marks), marks


def test_windows_change_nothing(monkeypatch):
    """Windows of any length give the audit of one window that holds the whole conversation."""
    rng = random.Random(2)
    conversations = [random_marks(rng, rng.randint(0, 40)) for _ in range(60)]
    wanted = [solved(marks) for marks in conversations]
    for window in (1, 2, 5):
        monkeypatch.setattr(repair, "_WINDOW", window)
        assert [solved(marks) for marks in conversations] == wanted


def test_repaired_turns_and_report(spark):
    # Made up: broken conversations.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "Well"),
        (3, None, "tool", "x."), (3, 7, None, None),
        (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", repair.F.lit("clash"))
    made = repair.repair_conversations(turns)
    report = {r.conv_id: tuple(r[1:]) for r in made.report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert report == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "KI")}
    texts = [(r.conv_id, r.role, r.text) for r in made.turns.orderBy("conv_id", "step").collect()]
    assert texts == [
        (None, "user", "Lost."), (None, "assistant", ""),
        (1, "system", "Be brief."), (1, "user", "Why?"), (1, "assistant", "Because."),
        (2, "user", "Hi."), (2, "assistant", "Well"),
    ]
    nothing = repair.repair_conversations(turns.limit(0))
    assert nothing.report.count() == nothing.turns.count() == 0
