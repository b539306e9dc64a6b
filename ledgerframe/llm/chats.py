"""Chat records of many layouts as turns and as training text with a loss mask.

A record is JSON, such as a prompt with its completion or a list of messages.
The nested field paths of a record are hashed to a fingerprint, and the layout
with the same fingerprint tells which fields hold the turns.  Turns are then
written as one text in which marks show where each turn begins and ends.  All
work is in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
_TURNS = "array<struct<role: string, text: string>>"
#: Types that Spark names in the schema of a JSON value; a field's type may differ between records of one layout.
_TYPES = r"\b(?:VOID|STRING|BOOLEAN|BIGINT|DOUBLE|FLOAT|VARIANT|DECIMAL\(\d+,\d+\))(?=[,>]|$)"


@dataclass(frozen=True)
class Layout:
    """Where records shaped like ``example`` keep their turns.

    Either ``items`` is the path of a list whose elements have the fields
    ``role`` and ``text``, or ``parts`` names a role and a path for each turn.
    ``roles`` gives the usual name of roles that the layout calls differently.
    """

    name: str
    example: str
    items: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        empty = lambda c: F.coalesce(c, F.lit(""))
        if self.parts:
            return F.array(*[F.struct(F.lit(role).alias("role"), empty(F.try_variant_get(record, path, "string")).alias("text"))
                             for role, path in self.parts])
        kind = f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
        role = lambda c: F.coalesce(*[F.when(c == old, F.lit(new)) for old, new in self.roles.items()], c, F.lit(""))
        return F.transform(F.try_variant_get(record, self.items, kind), lambda t: F.struct(
            role(t[self.role]).alias("role"), empty(t[self.text]).alias("text")))


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', "$.messages", "role", "content"),
    Layout("no messages", '{"messages": []}', "$.messages", "role", "content"),
    Layout("speakers", '{"conversations": [{"from": "", "value": ""}]}', "$.conversations", "from", "value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", '{"prompt": "", "completion": ""}', parts=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("instruction", '{"instruction": "", "input": "", "output": ""}',
           parts=(("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
)


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON value, sorted, without the types of the values; null if it isn't JSON."""
    return F.regexp_replace(F.schema_of_variant(record), _TYPES, "_")


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a JSON value."""
    return F.sha2(field_paths(record), 256)


def canonical_turns(records: DataFrame, record_col: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, the name of the matching layout, and ``turns``, a list of role and text.

    Both are null for a record that is null, no JSON, over Spark's size limit
    of a variant, or of an unknown layout; ``field_paths`` tells what such a
    layout has.  A null role or text becomes empty.  Existing columns with
    these names are replaced.
    """
    found = records.withColumn("_chat", F.try_parse_json(F.col(record_col).cast("string")))
    found = found.withColumn("_print", fingerprint(F.col("_chat")))
    same = [F.col("_print") == fingerprint(F.parse_json(F.lit(x.example))) for x in layouts]
    turns = F.coalesce(*[F.when(s, x.turns(F.col("_chat"))) for s, x in zip(same, layouts)], F.lit(None).cast(_TURNS))
    name = F.coalesce(*[F.when(s, F.lit(x.name)) for s, x in zip(same, layouts)], F.lit(None).cast("string"))
    return found.withColumns({"layout": name, "turns": turns}).drop("_chat", "_print")


def escaped(text: Column) -> Column:
    """``text`` without the start of any mark: a backslash goes between its ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(chats: DataFrame, turns_col: str, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """``chats`` with ``formatted``, the turns as one text, and ``loss_spans``, the parts of it to learn.

    A span has ``start`` and ``end`` in code points, end exclusive, and covers
    the whole text of one turn whose role is in ``learned``, without its marks.
    No turns give an empty text, null turns a null one.  Existing
    columns with these names are replaced.
    """
    pieces = F.transform(turns_col, lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(F.coalesce(t["role"], F.lit(""))), F.lit(SAYS)).alias("head"),
        escaped(F.coalesce(t["text"], F.lit(""))).alias("body"),
        F.coalesce(t["role"].isin(list(learned)), F.lit(False)).alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(piece["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return chats.withColumn("_pieces", pieces).withColumns({
        "formatted": text, "loss_spans": F.aggregate("_pieces", start, add, lambda done: done["spans"])}).drop("_pieces")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of."""
    each = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(each, 2, F.size(each)), lambda piece: F.struct(
        unescaped(F.get(F.split(piece, r"<\|says\|>|<\|end\|>"), F.lit(0))).alias("role"),
        unescaped(F.get(F.split(piece, r"<\|says\|>|<\|end\|>"), F.lit(1))).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def gathered_turns(turns: DataFrame, chat_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per chat of a table with one row per turn: ``chat_col`` and ``messages``, a list of role and content.

    Turns are in ascending order, null first; equal numbers are ordered by role and text.
    Rows without a chat belong to none.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("content"))
    return (turns.where(F.col(chat_col).isNotNull()).groupBy(chat_col).agg(F.sort_array(F.collect_list(row)).alias("rows"))
            .select(chat_col, F.transform("rows", lambda r: F.struct(r["role"], r["content"])).alias("messages")))


def chat_digests(chats: DataFrame, chat_col: str) -> DataFrame:
    """Counts and digests of formatted chats, read back from the text and its loss spans.

    The turns' digest covers role, line end, text and line end of each turn;
    the loss digest covers the learned texts one after the other.
    """
    back = chats.select(chat_col, read_turns(F.col("formatted")).alias("turns"), F.array_join(
        read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"), F.length("formatted").alias("size"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        chat_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"))
