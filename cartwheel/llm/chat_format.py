"""Chat formatting: records of many layouts become one marked-up training text.

Chat corpora come as message lists, prompt and response pairs, or instructions
with an optional input. A record's layout is known by its fingerprint, a hash
of its nested field paths, which selects a declarative mapping to canonical
turns (role, text). The turns are written with one template:

    ### system: ...</turn>
    ### user: ...</turn>
    ### assistant: ...</turn>

Within a text, backslashes are doubled and one more breaks up `</turn>` and runs
of `#`, so a text that holds control strings is told from turns and is read
back exactly. Spans mark the characters that training should learn from.
Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<role:string,text:string>>"


def _message_turns(field: str, role: str, text: str) -> str:
    return f"transform(from_json(get_json_object(record, '$.{field}'), 'array<struct<{role}:string,{text}:string>>'), m -> named_struct('role', m.{role}, 'text', coalesce(m.{text}, '')))"


def _field_turns(*fields: tuple[str, str]) -> str:
    turns = ", ".join(f"named_struct('role', '{role}', 'text', coalesce(get_json_object(record, '$.{field}'), ''))" for role, field in fields)
    return f"array({turns})"


#: Nested field paths of a layout, and the turns of its records as SQL over the JSON text `record`.
LAYOUTS: dict[tuple[str, ...], str] = {
    ("messages", "messages[].content", "messages[].role"): _message_turns("messages", "role", "content"),
    ("turns", "turns[].role", "turns[].text"): _message_turns("turns", "role", "text"),
    ("conversations", "conversations[].from", "conversations[].value"): _message_turns("conversations", "from", "value"),
    ("prompt", "response"): _field_turns(("user", "prompt"), ("assistant", "response")),
    ("completion", "prompt"): _field_turns(("user", "prompt"), ("assistant", "completion")),
    ("instruction", "output"): _field_turns(("user", "instruction"), ("assistant", "output")),
    ("input", "instruction", "output"): _field_turns(("system", "instruction"), ("user", "input"), ("assistant", "output")),
}

#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURN_START, TURN_END = "### ", "</turn>\n"


def field_paths(record: str | Column) -> Column:
    """Sorted nested field paths of a JSON object: its keys, and the keys of objects in its lists."""
    record = F.col(record) if isinstance(record, str) else record
    fields = F.from_json(record, "map<string,string>")

    def inner(key: Column, value: Column) -> Column:
        keys = F.flatten(F.transform(F.from_json(value, "array<map<string,string>>"), lambda m: F.map_keys(m)))
        return F.when(value.startswith("[{"), F.transform(F.array_distinct(keys), lambda k: F.concat(key, F.lit("[]."), k))).otherwise(F.array())

    nested = F.flatten(F.transform(F.map_entries(fields), lambda e: inner(e["key"], e["value"])))
    return F.array_sort(F.concat(F.map_keys(fields), F.coalesce(nested, F.array().cast("array<string>"))))


def fingerprint(paths: Column) -> Column:
    """The hash by which a layout is known."""
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """`records` with the columns `layout` (fingerprint) and `turns` (role, text; in order).

    The record is a JSON object as text. Roles go by their canonical names; a
    null role or text is empty. A record that is null, broken or of an unknown
    layout has null turns.
    """
    layout = fingerprint(field_paths(record_col))
    known = F.lit(None).cast(_TURNS)
    for paths, turns in LAYOUTS.items():
        own = F.expr(turns.replace("record", f"`{record_col}`")) if record_col != "record" else F.expr(turns)
        known = F.when(F.col("layout") == fingerprint(F.array(*map(F.lit, sorted(paths)))), own).otherwise(known)
    return records.withColumn("layout", layout).withColumn("turns", F.transform(known, lambda t: F.struct(_canonical_role(t["role"]).alias("role"), t["text"].alias("text"))))


def _canonical_role(role: Column) -> Column:
    out = F.coalesce(role, F.lit(""))
    for name, canonical in ROLE_NAMES.items():
        out = F.when(role == name, canonical).otherwise(out)
    return out


def _escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(text, "#(?=#)", "#\\\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(records: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """`records` with `formatted`, the marked-up text of `turns`, and `loss_spans`.

    loss_spans: start (from 1) and length in characters of every text of the
    role `learn_from`, as it stands in `formatted`. Null turns give nulls.
    """
    parts = F.transform("turns", lambda t: F.struct(F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit(": ")).alias("head"), _escape(t["text"]).alias("body"), (t["role"] == learn_from).alias("learn")))
    spans = F.aggregate(
        "parts",
        F.expr("named_struct('at', 1L, 'spans', cast(array() as array<struct<start:bigint,length:bigint>>))"),
        lambda done, p: F.struct(
            (done["at"] + F.char_length(p["head"]) + F.char_length(p["body"]) + len(TURN_END)).alias("at"),
            F.when(p["learn"], F.array_append(done["spans"], F.struct((done["at"] + F.char_length(p["head"])).alias("start"), F.char_length(p["body"]).cast("long").alias("length"))))
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
    return records.withColumn("parts", parts).withColumn("formatted", text).withColumn("loss_spans", spans).drop("parts")


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    pieces = F.split(formatted, TURN_END)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    head = len(TURN_START)

    def turn(piece: Column) -> Column:
        colon = F.instr(piece, ": ")
        return F.struct(
            F.url_decode(F.substr(piece, F.lit(head + 1), colon - head - 1)).alias("role"), _unescape(F.substr(piece, colon + 2)).alias("text")
        )

    return F.transform(pieces, turn)


def read_loss_texts(formatted: str | Column, spans: str | Column) -> Column:
    """The texts under the loss spans, as they were before formatting."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.transform(spans, lambda s: _unescape(F.substr(formatted, s["start"].cast("int"), s["length"].cast("int"))))


def message_records(turns: DataFrame) -> DataFrame:
    """(conv_id, record): one JSON message list per conversation, from a table of one row per turn.

    Rows go by turn number, nulls first; rows that share a number go by role and
    text, and repeated rows all stay. A null role or text is empty.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss spans."""
    turns = read_turns("formatted")
    per_turn = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(read_loss_texts("formatted", "loss_spans"), "")
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(per_turn, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, layout, formatted, loss_spans) of a table of conversation turns."""
    return format_turns(canonical_turns(message_records(turns))).select("conv_id", "layout", "formatted", "loss_spans")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and report, from the result, what it holds."""
    return digest_formatted(format_conversations(turns))
