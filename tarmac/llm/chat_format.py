"""Chat formatting: records of different layouts become one marked-up training text.

The nested field paths of a JSON record are hashed; the hash selects a declared mapping that
names where turns, roles and texts lie.  The template marks turns with control strings, and a
text that holds a control string gets a backslash inside it, so a turn can neither be forged
nor lost and every text can be read back.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import let, whole

START, END = "<|im_start|>", "<|im_end|>"
#: Where control strings of common chat templates begin (``<s>``, ``</s>``, ``<|``, ``[INST]``, ``[/INST]``).
_OPENING = r"([<\[])"
_REST = r"(?=/?s>|\||/?INST\])"

#: Records from this length on may hold a text of over 20 million characters, which Spark's JSON parser refuses.
LONG_RECORD = 20_000_000

#: A record with a list of turns: example, path of the list, its role and text fields.
LISTS = (
    ({"messages": [{"role": "", "content": ""}]}, "messages", "role", "content"),
    ({"conversations": [{"from": "", "value": ""}]}, "conversations", "from", "value"),
)
#: A record with a field for each turn: example, then role and field in order.
FIELDS = (
    ({"prompt": "", "response": ""}, (("user", "prompt"), ("assistant", "response"))),
    ({"prompt": "", "completion": ""}, (("user", "prompt"), ("assistant", "completion"))),
    ({"instruction": "", "output": ""}, (("user", "instruction"), ("assistant", "output"))),
    ({"system": "", "instruction": "", "output": ""}, (("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)
#: Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a JSON text, whatever the values' types; null if unreadable."""
    schema = F.schema_of_variant(F.try_parse_json(record))
    return F.md5(F.regexp_replace(schema, r"\b(STRING|VOID|BIGINT|BOOLEAN|DOUBLE|DECIMAL\(\d+,\s*\d+\))\b", ""))


def canonical_turns(record: Column) -> Column:
    """The record's turns as an array of (role, text); null for an unknown layout or unreadable JSON.

    A missing role or text is empty.
    """
    data = F.try_parse_json(record)
    known = lambda example: fingerprint(F.lit(json.dumps(example)))
    turn = lambda role, text: F.struct(whole(role).alias("role"), whole(text).alias("text"))

    def renamed(role: Column) -> Column:
        named = F.when(F.lit(False), F.lit(""))
        for other, name in ROLES.items():
            named = named.when(role == other, F.lit(name))
        return named.otherwise(role)

    def each(listed: Column, role: str, text: str) -> Column:
        return F.transform(listed, lambda t: turn(renamed(t[role]), t[text]))

    def choose(mark: Column) -> Column:
        turns = F.when(F.lit(False), F.array(turn(F.lit(""), F.lit(""))))
        for example, path, role, text in LISTS:
            listed = F.try_variant_get(data, f"$.{path}", f"array<struct<`{role}`: string, `{text}`: string>>")
            turns = turns.when(mark == known(example), each(listed, role, text))
        for example, fields in FIELDS:
            turns = turns.when(mark == known(example), F.array(*[turn(F.lit(role), F.try_variant_get(data, f"$.{path}", "string")) for role, path in fields]))
        return turns

    return let(fingerprint(record), choose)


def _shape(value):
    """The nested field paths of parsed JSON; elements of a list share theirs."""
    if isinstance(value, dict):
        return tuple(sorted((k, _shape(v)) for k, v in value.items()))
    if isinstance(value, list):
        return ("list", *sorted({_shape(v) for v in value}, key=str))
    return None


def _turns_of_long(record: str | None) -> list[dict] | None:
    """`canonical_turns` of one record, without Spark's limit on its length."""
    try:
        data = json.loads(record) if record is not None else None
    except ValueError:
        return None
    text = lambda v: "" if v is None else v if isinstance(v, str) else json.dumps(v)
    for example, path, role, body in LISTS:
        if data is not None and _shape(data) == _shape(example):
            return [{"role": ROLES.get(text(t[role]), text(t[role])), "text": text(t[body])} for t in data[path]]
    for example, fields in FIELDS:
        if data is not None and _shape(data) == _shape(example):
            return [{"role": role, "text": text(data[path])} for role, path in fields]
    return None


def turns_of_any_length(record: Column) -> Column:
    """`canonical_turns`, also of records beyond the length that Spark's JSON parser takes."""
    long = F.length(record) >= LONG_RECORD
    read = F.pandas_udf(lambda records: records.map(_turns_of_long), "array<struct<role: string, text: string>>")
    return F.when(long, read(F.when(long, record))).otherwise(canonical_turns(F.when(~long, record)))


def escape(text: Column) -> Column:
    """Puts one more backslash behind the first character of every control string."""
    return F.regexp_replace(text, _OPENING + r"(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undoes `escape`."""
    return F.regexp_replace(text, _OPENING + r"\\(\\*)" + _REST, "$1$2")


def format_turns(turns: Column) -> Column:
    """The training text in pieces (text, loss): joined they are the whole text, and the model
    learns to write the pieces under ``loss``, which hold each assistant turn's escaped text."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    one = lambda t: F.array(piece(F.concat(F.lit(START), escape(t["role"]), F.lit("\n")), no), piece(escape(t["text"]), t["role"] == "assistant"), piece(F.lit(f"{END}\n"), no))
    return F.flatten(F.transform(turns, one))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as ``role\\ntext`` each."""
    bodies = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.greatest(F.size(F.split(formatted, r"<\|im_start\|>")) - 1, F.lit(0)))
    return F.transform(bodies, lambda b: unescape(F.substr(b, F.lit(1), F.length(b) - len(END) - 1)))


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``formatted`` (the training text) and ``pieces`` (see `format_turns`) to each row.

    Both are null where the layout is unknown; columns of these names are replaced.
    """
    return records.withColumn("pieces", format_turns(turns_of_any_length(F.col(record)))).withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), ""))
