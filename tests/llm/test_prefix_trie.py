"""The trie of conversations against a plain dictionary of openings; all conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from ledgerframe.llm.prefix_trie import prefix_trie
from ledgerframe.session import Workspace

SCHEMA = "c long, t long, role string, text string, key string"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()}


def _found(spark, chats):
    rows = [(c, t, role, text, "clash") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "c long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), "c", "t", "role", "text", Workspace(spark, "test"), ids).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


def test_trie_equals_plain_dictionary(spark):
    rng = random.Random(5)
    chats = {}
    for c in range(-20, 400):
        old = chats[rng.choice(list(chats))] if chats and rng.random() < 0.8 else []
        kept = old[:rng.randint(0, len(old))]
        chats[c] = kept + [(rng.choice("ua"), rng.choice(["", "a b", "a\tb c", "x" * 50])) for _ in range(rng.randint(0, 6))]
    assert _found(spark, chats) == plain_trie(chats)


def test_long_chain_many_copies_and_prefixes(spark):
    long = [("u", f"turn {i}") for i in range(70)]
    chats = {c: long[:c] for c in range(71)}  # every opening is a conversation of its own
    chats |= {1000 + c: long[:5] + [("a", f"{c} words")] for c in range(60)}  # a wide branch
    chats |= {5000 * c: long[:2] for c in range(1, 60)}  # copies in several pieces of the id list
    assert _found(spark, chats) == plain_trie(chats)


def test_no_turns_nulls_and_no_conversations(spark):
    assert _found(spark, {3: [], 4: []}) == plain_trie({3: [], 4: []})
    rows = [(1, None, None, None, "k"), (1, 5, "u", "b", "k"), (2, 0, "", "", None), (None, 0, "u", "b", "k")]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), "c", "t", "role", "text", Workspace(spark, "test")).collect()
    assert {tuple(r) for r in got} == plain_trie({1: [("", ""), ("u", "b")], 2: [("", "")]})
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty, "c", "t", "role", "text", Workspace(spark, "test")).count() == 0
