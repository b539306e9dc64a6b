"""Shuffled shards hold every row once, evenly and in random order."""

from __future__ import annotations

from collections import Counter, defaultdict

from ledgerframe.llm.shards import shuffle_into_shards
from ledgerframe.session import Workspace


def _check(rows, n, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rows_are_whole_even_and_mixed(spark):
    rows = [(i, None if i % 97 == 0 else f"text {i}", "x") for i in range(5000)] + [(7, "copy", "x")] * 2503
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").selectExpr("*", "20 as size")
    got = shuffle_into_shards(docs, "size", Workspace(spark, "t").path("s"), shards=7, bucket_bytes=9000).collect()
    _check(got, len(rows), 7)
    assert Counter((r.doc_id, r.text) for r in got) == Counter((a, b) for a, b, _ in rows)
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.text != "copy"]
    rising = sum(b > a for a, b in zip(order, order[1:]))
    assert 0.45 < rising / len(order) < 0.55
    copies = Counter(r.shard for r in got if r.text == "copy")
    assert max(copies.values()) < 450


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.range(3).selectExpr("id", "5 as size")
    _check(shuffle_into_shards(docs, "size", Workspace(spark, "t").path("s"), shards=24).collect(), 3, 24)
    assert shuffle_into_shards(docs.where("id > 9"), "size", Workspace(spark, "t").path("s")).count() == 0
