"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from ledgerframe.llm import simhash
from ledgerframe.session import Workspace


def _plain_fingerprint(text, size=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß", "naïve"]
    base = " ".join(rng.choices(vocabulary, k=600)).split()
    texts = [None, "", " \t\n", "One", "one", "ONE two", "one\x85two", "a\x1cb c"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(60)]
    for _ in range(60):
        near = list(base)
        near[rng.randrange(600)] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [" ".join(base)] * 5 + ["long " * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = simhash.near_duplicate_groups(docs, "doc_id", "text", Workspace(spark, "test")).orderBy("id").collect()
    prints = [_plain_fingerprint(t) for t in texts]
    assert [r.fp % 2**64 for r in got] == prints
    assert [r.component for r in got] == _plain_groups(prints)


def test_crowds_and_calm_lookups_give_the_same_links(spark, monkeypatch):
    rng = random.Random(2)
    centres = [rng.getrandbits(63) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(4))) for c in centres for _ in range(60)}
    nodes = spark.createDataFrame([(p,) for p in prints], "fp long")
    order = sorted(prints)
    want = _plain_groups(order)
    for crowded in (3, 1000):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        links = simhash.near_links(nodes, 2, 3, Workspace(spark, "test")).collect()
        assert all((r.a ^ r.b).bit_count() <= 2 for r in links)
        parent = {p: p for p in order}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for r in links:
            a, b = root(r.a), root(r.b)
            parent[max(a, b)] = min(a, b)
        assert [order.index(root(p)) for p in order] == want


def test_thresholds_add_up_and_avoid_crowded_parts():
    counts = np.array([[1, 1, 1], [10_000, 1, 1], [1, 10_000, 10_000]], dtype=float)
    got = simhash.allocate(counts, [21, 21, 22], 0, np.array([0.1, 0.1, 0.1]))
    assert (got.sum(axis=1) == 0).all()
    assert got[0].tolist() == [0, 0, 0] and got[1, 0] == -1 and got[2].tolist() == [2, -1, -1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs, "doc_id", "text", Workspace(spark, "test")).count() == 0


def test_one_row_of_each_group_stays(spark):
    words = " ".join(f"word{i}" for i in range(200))
    rows = [(None, words), (None, words), (3, words), (None, "other text here now"), (7, "a b c d"), (7, "e f g h"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(docs, "doc_id", "text", Workspace(spark, "test")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], *rows[3:]]))
