"""Chat records of several layouts; all chats here are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerframe.llm import chats

TRICKY = ["", "<|end|>\n", r"<\|turn|>", r"a<\\|b <| <", "<|says|>", "|>\n\\", "\u0000é😀<|turn|>user<|says|>x", "$1 \\1"]


def _records(spark, *records):
    rows = [(i, r if isinstance(r, str) or r is None else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "id long, record string")


def test_each_layout_gives_the_same_turns(spark):
    q, a = "What is 2 + 2?", "It is 4."
    found = chats.canonical_turns(_records(
        spark,
        {"messages": [{"role": "user", "content": q}, {"content": a, "role": "assistant"}]},
        {"conversations": [{"from": "human", "value": q}, {"from": "gpt", "value": a}]},
        {"completion": a, "prompt": q},
        {"instruction": None, "input": q, "output": a}), "record").orderBy("id").collect()
    assert [r.layout for r in found] == ["messages", "speakers", "prompt", "instruction"]
    want = [("user", q), ("assistant", a)]
    assert [[tuple(t) for t in r.turns] for r in found] == [want] * 3 + [[("system", ""), *want]]


def test_records_that_fit_no_layout_keep_their_row(spark):
    rows = chats.canonical_turns(_records(
        spark, None, "not JSON", {"question": "?"}, {"messages": []}, {"messages": [{"role": None, "content": None}]},
        {"prompt": 5, "completion": [1, {"a": 2}]}, ""), "record").orderBy("id").collect()
    assert [r.layout for r in rows] == [None, None, None, "no messages", "messages", None, None]
    assert [r.turns for r in rows[:5]] == [None, None, None, [], [("", "")]]


def test_an_added_layout_maps_its_own_fields(spark):
    added = chats.Layout("ticket", '{"t": {"ask": "", "reply": ""}}', parts=(("user", "$.t.ask"), ("assistant", "$.t.reply")))
    row = chats.canonical_turns(_records(spark, {"t": {"reply": "r", "ask": "a"}}), "record", [added]).first()
    assert row.layout == "ticket" and [tuple(t) for t in row.turns] == [("user", "a"), ("assistant", "r")]


def test_formatted_text_gives_back_turns_and_learned_texts(spark):
    turns = [[(role, text) for text in TRICKY for role in ("assistant", "user", text)], [], [("assistant", "x" * 300_000)], None]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(turns)],
                               "id long, turns array<struct<role: string, text: string>>, formatted string")
    done = chats.format_turns(df, "turns")
    assert done.columns == ["id", "turns", "formatted", "loss_spans"]
    rows = done.withColumns({"back": chats.read_turns(F.col("formatted")),
                             "learned": chats.read_learned(F.col("formatted"), F.col("loss_spans"))}).orderBy("id").collect()
    for r, want in zip(rows[:3], turns):
        assert [tuple(t) for t in r.back] == want
        assert r.learned == [text for role, text in want if role == "assistant"]
        assert r.formatted.count("<|") == 3 * len(want)
    assert rows[1].formatted == "" and rows[3].formatted is None and rows[3].loss_spans is None


def test_gathered_turns_are_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, None), (1, 2, "user", "c"), (2, 0, "x", "y"), (None, 0, "x", "y")]
    got = chats.gathered_turns(spark.createDataFrame(rows, "c long, t long, role string, text string"), "c", "t", "role", "text")
    assert {r.c: [tuple(m) for m in r.messages] for r in got.collect()} == {
        1: [("user", "a"), (None, None), ("user", "c"), ("user", "c")], 2: [("x", "y")]}
    assert chats.gathered_turns(spark.createDataFrame([], "c long, t long, r string, x string"), "c", "t", "r", "x").count() == 0
