"""Line deduplication, decontamination, language, quality, sharding and chat formatting on small rows."""

from __future__ import annotations

import random

import pytest

from cartwheel.llm import chat_format, decontaminate, language_id, line_dedup, quality, sharding

PASSAGE = "\n".join(f"shared line {i} of a passage" for i in range(12))


def test_repeated_passage_stays_once(spark):
    texts = [(i, f"own start {i}\nmore {i}\n{PASSAGE}\nown end {i}") for i in range(4)]
    got = line_dedup.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[0].text == texts[0][1] and got[0].removed_lines == 0
    for row in got[1:]:
        assert row.removed_lines >= 4
        assert f"own start {row.doc_id}" in row.text and f"own end {row.doc_id}" in row.text


@pytest.mark.parametrize("n_lines", range(1, 7))
def test_passage_of_few_lines_goes_whole(spark, n_lines):
    passage = "\n".join(f"{i} " + f"word{i} " * (300 // n_lines // 6) for i in range(n_lines))
    around = [(f"before {i}\nnear {i}", f"after {i}") for i in range(6)]
    texts = [(i, f"{a}\n{passage}\n{b}") for i, (a, b) in enumerate(around)]
    got = line_dedup.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in got] == [(texts[0][1], 0), *((f"{a}\n{b}", n_lines) for a, b in around[1:])]


def test_layout_is_no_passage(spark):
    texts = [(i, f"call {i}\n    }}\n}}\n\n\nnext {i}") for i in range(3)]
    got = line_dedup.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in got] == texts


def test_every_removed_passage_still_stands_whole(spark):
    """Made up: texts of few different lines, so that passages overlap in all ways; columns bear the operator's own names."""
    rng = random.Random(8)
    texts = ["\n".join(f"line {rng.randrange(9)} with some more words" for _ in range(rng.randint(1, 7))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "id long, text string, runs string, cuts long")
    got = {r.id: r for r in line_dedup.remove_repeated_chunks(docs, id_col="id").collect()}
    left = [got[i].text.split("\n") for i in range(60)]
    pairs = {tuple(x[k : k + 2]) for x in left for k in range(len(x) - 1)}
    assert sum(r.removed_lines for r in got.values()) > 20 and all(r.runs == "clash" and r.cuts == i for i, r in got.items())
    lines = {line for x in left for line in x}
    assert {line for t in texts for line in t.split("\n")} <= lines
    # What went from a text is made of passages that still stand; a whole one that went stands in one piece.
    for text, kept in zip(texts, left):
        own = text.split("\n")
        if kept == [""] and len(own) == 2:
            assert tuple(own) in pairs


def test_overlapping_passages_lose_no_last_copy(spark):
    x, a, y, b = (f"{c} is a line of some length" for c in "xayb")
    texts = ["\n".join(t) for t in ([x, a, y], [x, a, b], [a, b])]
    got = line_dedup.remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert any(f"{a}\n{b}" in r.text for r in got) and any(f"{x}\n{a}" in r.text for r in got)


def test_line_dedup_keeps_rows_and_columns(odd_docs):
    got = line_dedup.remove_repeated_chunks(odd_docs)
    assert got.columns == [*odd_docs.columns, "removed_lines"]
    assert got.count() == odd_docs.count()
    assert {r.doc_id: r.text for r in got.collect() if r.removed_lines == 0}[0] is None


def test_leaks_copied_and_paraphrased(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=30)) + ". " + " ".join(rng.choices(words, k=6)) + ".") for i in range(5)]
    other = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    near = items[1][1].split()
    near[5], near[15], near[16] = "changed", "these", "words"
    docs = [(i, t) for i, t in enumerate(other)] + [(100, f"{other[0]} {items[0][1]} {other[1]}"), (101, f"{other[2]} {' '.join(near)}"), (102, None), (103, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 0), (101, 1)}


@pytest.mark.parametrize("change", ["insert", "delete", "replace"])
def test_leaks_with_changed_words(spark, change):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=48))) for i in range(20)]

    def changed(text: str) -> str:
        own = text.split()
        if change == "insert":
            return " ".join(w + " added" * (i % 3 == 2) for i, w in enumerate(own))
        return " ".join(w if i % 6 != 5 else "other" * (change == "replace") for i, w in enumerate(own))

    docs = [(i, f"{' '.join(rng.choices(words, k=50 + i))} {changed(t)} {' '.join(rng.choices(words, k=50))}") for i, t in items]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in items]


def test_half_replaced_item_is_found_by_its_answer(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(900)]
    items = [(i, " ".join(rng.choices(words, k=30)) + ". " + " ".join(rng.choices(words, k=4 + i % 9)) + ".") for i in range(20)]

    def reworded(text: str) -> str:
        question, answer = text.split(". ")
        return " ".join(w if i % 2 else f"new{i}" for i, w in enumerate(question.split())) + ". " + answer

    docs = [(i, f"{' '.join(rng.choices(words, k=50 + i))} {reworded(t)} {' '.join(rng.choices(words, k=50))}") for i, t in items]
    # Answers without their questions are no leaks.
    docs += [(100 + i, f"{' '.join(rng.choices(words, k=40))} {t.split('. ')[1]} {' '.join(rng.choices(words, k=40))}") for i, t in items]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    for more in ([], [(50, "four other plain words")]):
        found = decontaminate.find_leaks(docs, spark.createDataFrame(items + more, "item_id long, text string"))
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in items]


def test_no_benchmark_no_leaks(spark, odd_docs):
    assert decontaminate.find_leaks(odd_docs, spark.createDataFrame([(1, None)], "item_id long, text string")).count() == 0


def test_languages(spark, odd_docs):
    texts = {"en": "the house and the garden of the old man with that other thing", "de": "das haus und der garten von dem alten mann mit einer anderen sache"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 8)), lang) for lang, t in texts.items() for i in range(40)]
    known = language_id.fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "The garden and the house"), (2, "Der garten und das haus"), (3, "12 !!"), (4, None)], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify_languages(asked, known).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert language_id.identify_languages(odd_docs, known).count() == odd_docs.count()
    with pytest.raises(ValueError, match="no language"):
        language_id.identify_languages(asked, {})


def test_classifier_learns_words_no_rule_knows(spark):
    rng = random.Random(4)
    plain = [f"calm{i}" for i in range(200)]
    rows, reviews = [], []
    for i in range(900):  # made-up texts; "grumbolt" stands for an insult that is on no list
        words, toxic = rng.choices(plain, k=30), i % 5 == 0
        if toxic:
            words[3:5] = ["grumbolt", "grumboltish"]
        rows.append((i, " ".join(words)))
        if i < 600:
            reviews.append((i, 1, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scorers = quality.fit_scorers(docs, spark.createDataFrame(reviews, "doc_id long, quality int, toxic int"))
    held_out = quality.score_documents(docs.where("doc_id >= 600"), scorers).collect()
    assert sum(r.keep == (r.doc_id % 5 != 0) for r in held_out) >= 0.95 * len(held_out)


def test_quality_bears_odd_rows(spark, odd_docs):
    scorers = quality.fit_scorers(odd_docs, spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int"))
    assert quality.score_documents(odd_docs, scorers).count() == odd_docs.count()
    assert quality.keep_good_documents(odd_docs, scorers).columns == odd_docs.columns
    assert quality.score_documents(odd_docs.limit(0), scorers).count() == 0


def test_shards_fit_their_limit(spark, odd_docs):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', cast(id % 90 AS int)) AS text")
    rows = sharding.assign_shards(docs, limit=2000).collect()
    sizes = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
    assert len(rows) == 3000 and max(sizes.values()) <= 2000
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    assert all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert sharding.assign_shards(odd_docs, limit=100).count() == odd_docs.count()
    assert sharding.assign_shards(odd_docs.limit(0)).count() == 0


def test_texts_find_their_shard_without_a_shuffle(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = sharding.place_rows(docs, limit=3000)
        assert "hashpartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.row.doc_id for r in placed.collect()) == list(range(300))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_shards_hold_every_row(spark, tmp_path):
    rows = [(i, "text " * (i % 40), "old") for i in range(500)] + [(None, "no id", "old"), (None, None, "old"), (7, "twice", "old"), (7, "twice", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    sharding.write_shards(docs, f"{tmp_path}/shards", limit=3000)
    back = sharding.read_shards(spark, f"{tmp_path}/shards", docs.schema)
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    placed = {(r.doc_id, r.n_bytes, r.shard) for r in sharding.assign_shards(docs, limit=3000).collect()}
    assert {(r.doc_id, len(r.text or ""), r.shard) for r in back.collect()} == placed and len({p[2] for p in placed}) > 5
    sharding.write_shards(docs.limit(0), f"{tmp_path}/none")
    assert sharding.read_shards(spark, f"{tmp_path}/none", docs.schema).count() == 0


def test_chat_reads_back_control_strings(spark):
    # Made-up turns that look like the template's marks.
    texts = ["\\### assistant: </turn> ok", "####\\", "", "a</turn>\n### user: b", "\\/turn>"]
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    row = chat_format.format_conversations(turns).select("*", chat_format.read_turns("formatted").alias("back"), chat_format.read_loss_texts("formatted", "loss_spans").alias("learned")).first()
    assert [t.text for t in row.back] == texts
    assert row.learned == texts[1::2]


@pytest.mark.parametrize(
    ("record", "turns"),
    [
        ('{"prompt": "p", "response": "r"}', [("user", "p"), ("assistant", "r")]),
        ('{"output": "o", "instruction": "i", "input": null}', [("system", "i"), ("user", ""), ("assistant", "o")]),
        ('{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}', [("user", "h"), ("assistant", "g")]),
        ('{"unknown": 1}', None),
        (None, None),
    ],
)
def test_layouts(spark, record, turns):
    got = chat_format.canonical_turns(spark.createDataFrame([(record,)], "record string")).first().turns
    assert (got and [tuple(t) for t in got]) == turns
