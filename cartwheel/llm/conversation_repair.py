"""Repair of broken conversations: the cheapest edits that give a proper order of turns.

A proper conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant's. Turns can be kept,
given another role or deleted, and empty turns inserted, each at its cost.

The repair of a conversation is its lightest derivation in a weighted deduction
system, found by Knuth's generalisation of Dijkstra's algorithm:

* An item says that the turns before place i are repaired and the last role
  that stands there. Its value is the pair (cost, audit), the audit being the
  letters of the edits in order.
* A rule concludes an item from an item and the turn at its place (an axiom of
  value (0, '')). It adds the edit's cost and letter, so no conclusion is less
  than its premises, and a lesser premise gives a lesser conclusion.
* The agenda gives out items by rising value. The first value of an item is
  final, and the first complete repair is the best, ties included.

Long conversations go through in windows. At a border, only the best value for
each last role is carried on, so memory for text never grows with a conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cartwheel.sources.workspace import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for every truncated turn that is not deleted.
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
#: The initials that may follow the last one; '' is the start. A conversation ends at '' or 'a'.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_WINDOW = 48
_SPACES = " \t\n\x0b\x0c\r"

#: A turn as the deduction sees it: the initial of its role, whether it must go, whether it is truncated.
Mark = tuple[str, bool, bool]


def _edits(mark: Mark) -> Iterator[tuple[str, int, str | None]]:
    """(letter, cost, initial it leaves) of every edit that a turn allows."""
    initial, must_go, truncated = mark
    yield DELETE, COSTS[DELETE], None
    if not must_go:
        more = TRUNCATED_COST if truncated else 0
        yield KEEP, COSTS[KEEP] + more, initial
        for role in ROLES:
            yield REROLE, COSTS[REROLE] + more, role


@lru_cache(maxsize=1 << 14)
def _derive(marks: tuple[Mark, ...], axioms: tuple[tuple[int, str, str], ...], ends: bool) -> tuple[tuple[int, str, str], ...]:
    """The best (cost, audit, last initial) after `marks`: the goal's alone if the conversation `ends` here, else one for each initial."""
    agenda = [(cost, audit, 0, last) for cost, audit, last in axioms]
    heapq.heapify(agenda)
    final, reached = set(), []
    while agenda:
        cost, audit, place, last = heapq.heappop(agenda)
        if (place, last) in final:
            continue
        final.add((place, last))
        at_end = place == len(marks)
        if at_end:
            reached.append((cost, audit, last))
            if ends and last in _ENDS:
                return (reached[-1],)
        # An insertion at a border belongs to the next window.
        if ends or not at_end:
            for role in set(_FOLLOWS[last]) & set(ROLES):
                heapq.heappush(agenda, (cost + COSTS[INSERT], audit + INSERT, place, role))
        if not at_end:
            for letter, weight, initial in _edits(marks[place]):
                if letter == DELETE or (initial and initial in _FOLLOWS[last]):
                    heapq.heappush(agenda, (cost + weight, audit + letter, place + 1, last if letter == DELETE else initial))
    return tuple(reached)


def cheapest_audit(marks: Iterable[Mark]) -> Iterator[tuple[tuple[Mark, ...], str]]:
    """(turns, letters of their edits) for each window of a conversation; of equally cheap repairs the one of least letters.

    No audit that ends at a border is the start of another, since all of them
    use up the same turns. So the order of the audits so far stands for their text.
    """
    marks = iter(marks)
    windows: list[tuple[Mark, ...]] = []
    fronts = {0: (0, "", None)}  # order of the audits so far: cost, last initial, (letters, those before)
    while True:
        window = tuple(islice(marks, _WINDOW))
        windows.append(window)
        ends = len(window) < _WINDOW
        least = min(cost for cost, _, _ in fronts.values())
        axioms = tuple((cost - least, chr(order), last) for order, (cost, last, _) in fronts.items())
        found = sorted(_derive(window, axioms, ends), key=lambda item: item[1])
        fronts = {order: (cost, last, (audit[1:], fronts[ord(audit[0])][2])) for order, (cost, audit, last) in enumerate(found)}
        if ends:
            break
    letters, chain = [], fronts[0][2]
    while chain:
        letters.append(chain[0])
        chain = chain[1]
    return zip(windows, reversed(letters), strict=True)


def edit_steps(marks: Iterable[Mark]) -> Iterator[tuple[int | None, str, str | None, int]]:
    """(place of the turn, letter, new role, cost) of every edit in order; inserted turns have no place, kept and deleted ones no new role."""
    place, last = 0, ""
    for window, letters in cheapest_audit(marks):
        turns = iter(window)
        for letter in letters:
            initial, _, truncated = next(turns) if letter != INSERT else ("", False, False)
            if letter == KEEP:
                last = initial
            elif letter != DELETE:
                last = "a" if last == "u" else "u"
            cost = COSTS[letter] + (TRUNCATED_COST if truncated and letter != DELETE else 0)
            yield None if letter == INSERT else place, letter, ROLES[last] if letter in (REROLE, INSERT) else None, cost
            place += letter != INSERT


def mark_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault): every turn's place in its conversation, from 0, and its first fault.

    fault: 'blank' (nothing but white space), 'duplicate' (role and text stood
    earlier), 'truncated' (does not end in . ! or ?) or null. Turns go by
    number, null first, and those of one number by role and text. A null role or
    text counts as empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    body = F.rtrim(F.col("text"), F.lit(_SPACES))
    fault = F.when(body == "", "blank").when(F.col("earlier"), "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("place", place.cast("long")).withColumn("earlier", earlier).select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def plan_edits(marked: DataFrame) -> DataFrame:
    """(conv_id, step, place, edit, role, cost): the edits of every conversation in order, from its marked turns."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))

        def edits() -> Iterator[tuple]:
            for conv_id, own in groupby(rows, key=lambda row: row[0]):
                marks = ((initial, fault in ("blank", "duplicate"), fault == "truncated") for _, _, initial, fault in own)
                for step, (place, letter, role, cost) in enumerate(edit_steps(marks)):
                    yield conv_id, step, place, letter, role, cost

        made = edits()
        while part := list(islice(made, 1 << 15)):
            kinds = (key_type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part, strict=True), kinds, strict=True)], ["conv_id", "step", "place", "edit", "role", "cost"])

    key, key_type = marked.schema["conv_id"].dataType.simpleString(), to_arrow_type(marked.schema["conv_id"].dataType)
    slim = marked.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    return slim.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(plan, f"conv_id {key}, step long, place long, edit string, role string, cost long")


@dataclass
class Repair:
    """`turns` (conv_id, step, role, text): the repaired conversations. `report`: one row per conversation.

    report: gaps (missing turn numbers), the number of blank, duplicate and
    truncated turns, illegal (neighbours whose roles may not follow each other),
    cost, and audit (a letter for each edit in order).
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair every conversation of a table (conv_id, turn, role, text); ids are text or whole numbers.

    Rows without an id form one conversation. An empty table gives empty
    results. Other columns are not read.
    """
    marked = materialize(mark_faults(turns))
    edits = materialize(plan_edits(marked))

    by_place = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(F.left(F.lag("role").over(by_place), F.lit(1)), F.left("role", F.lit(1)))
    is_new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by_place))
    looked = marked.select("conv_id", "turn", "fault", (~pair.isin("su", "ua", "au")).alias("illegal"), is_new.alias("new"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).cast("long").alias("gaps")
    faults = looked.groupBy("conv_id").agg(gaps, *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    letters = F.array_join(F.sort_array(F.collect_list(F.struct("step", "edit")))["edit"], "").alias("audit")
    audits = edits.groupBy(F.col("conv_id").alias("edited")).agg(F.sum("cost").alias("cost"), letters)
    report = faults.join(audits, F.col("conv_id").eqNullSafe(F.col("edited"))).drop("edited")

    stood = marked.select(F.col("conv_id").alias("own_id"), F.col("place").alias("own_place"), F.col("role").alias("own_role"), "text")
    left = edits.where(F.col("edit") != DELETE).join(stood, F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("place") == F.col("own_place")), "left")
    return Repair(left.select("conv_id", "step", F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")), report)


def conversation_digests(turns: DataFrame, line: Column) -> DataFrame:
    """(conv_id, sha256): the digest of each conversation's lines in order of step, with a newline between them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            sha = hashlib.sha256(next(own)[1])
            for _, text in own:
                sha.update(b"\n" + text)
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": sha.hexdigest()}], pa.schema([("conv_id", key_type), ("sha256", pa.string())]))

    key, key_type = turns.schema["conv_id"].dataType.simpleString(), to_arrow_type(turns.schema["conv_id"].dataType)
    lines = turns.select("conv_id", "step", line.cast("binary").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(digest, f"conv_id {key}, sha256 string")
