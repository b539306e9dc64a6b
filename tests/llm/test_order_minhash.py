"""Fingerprints follow edits and order; neighbours come from the whole table."""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F

from ledgerframe.llm import order_minhash as om


def test_neighbours_and_edited_texts_of_given_documents(spark, sf_small):
    got = {r.doc_id: r for r in om.run_edit_fingerprints(spark, sf_small).collect()}
    docs = sorted((r.doc_id, r.text or "") for r in
                  spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text").collect())
    assert len(got) == len(docs)
    for at, (i, text) in enumerate(docs):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + docs[(at + 1) % len(docs)][1][:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if edited == text:
            assert got[i].near_edited == 1
    near = sum(r.near_edited for r in got.values()) / len(got)
    assert near > 0.25 > 0.1 > sum(r.near_next for r in got.values()) / len(got)
    assert sum(r.near_edited > r.near_next for r in got.values()) > 0.9 * len(got)


def _likeness(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    marked = df.select("i", om.order_minhash(F.col("a")).alias("a"), om.order_minhash(F.col("b")).alias("b"))
    return [r[0] for r in marked.orderBy("i").select(om.likeness(F.col("a"), F.col("b"))).collect()]


def test_likeness_falls_with_edits_moves_and_lost_repeats(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    some = list(words)
    for _ in range(20):
        some[rng.randrange(600)] = "new"
    blocks = [words[i:i + 12] for i in range(0, 600, 12)]
    rng.shuffle(blocks)
    moved = [w for b in blocks for w in b]
    text = " ".join(words)
    same, few, shuffled, other, repeats, empty, half_empty, unspaced = _likeness(spark, [
        (text, text), (text, " ".join(some)), (text, " ".join(moved)), (text, " ".join(reversed(words))),
        ("a b c d " * 50, "a b c d " * 20), (None, ""), ("", "x"), ("x" * 40_000, "x" * 40_000)])
    assert same == empty == unspaced == 1 and half_empty == other == 0
    assert few > 0.6 > shuffled > 0 and repeats < 1


def test_next_rows_with_null_and_repeated_ids(spark):
    rows = [(None, "n"), (5, "a"), (5, "b"), (-3, "c"), (900, "z"), (10**12, "y")]
    df = spark.createDataFrame(rows, "i long, t string")
    got = {(r.i, r.t): r.next_t for r in om.with_next(df, "i", ["t"]).collect()}
    order = sorted(rows, key=lambda r: (-2**63 if r[0] is None else r[0], r[1]))
    assert got == {r: order[(k + 1) % len(order)][1] for k, r in enumerate(order)}
    assert om.with_next(df.where("false"), "i", ["t"]).count() == 0
