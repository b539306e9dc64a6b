"""Repeated passages against a search over all word windows."""

from __future__ import annotations

import random

from ledgerframe.llm import passages
from ledgerframe.session import Workspace


def _covered(texts, size=50):
    """Word positions of (id, text) rows that an earlier window of ``size`` words repeats."""
    seen, out = set(), set()
    for i, text in texts:
        words = (text or "").split()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                out |= {(i, p) for p in range(at, at + size)}
            seen.add(window)
    return out


def _texts():
    rng = random.Random(3)
    fresh = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(n)]
    shared = [fresh(n) for n in (50, 51, 75, 300)]
    texts = [None, "", "few words only"]
    for _ in range(40):
        words = fresh(rng.randrange(80))
        for passage in rng.sample(shared, rng.randrange(3)):
            words += passage + fresh(rng.randrange(1, 40))
        texts.append(" ".join(words))
    near = fresh(49)
    texts += [" ".join(near + fresh(9)), " ".join(fresh(5) + near + fresh(4))]
    texts += [texts[5], texts[5], " ".join(shared[1] + fresh(70) + shared[1])]
    return list(enumerate(texts))


def _positions(rows):
    return {(r.id, p) for r in rows for p in range(r.start, r.end)}


def test_stretches_equal_all_windows(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, pos int")
    rows = passages.repeated_passages(docs, "doc_id", "text", Workspace(spark, "test")).collect()
    assert _positions(rows) == _covered(texts)
    assert all(r.source <= r.id for r in rows)


def test_passages_around_a_common_text_that_is_too_short_itself(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for size in (21, 30, 38, 45, 49):
        common = fresh(size)
        for _ in range(250):
            before = rng.randrange(56 - size)
            own = fresh(before), fresh(55 - size - before)
            texts += [" ".join(fresh(9) + own[0] + common + own[1] + fresh(9)) for _ in range(rng.choice((1, 2, 3)))]
    texts += [" ".join(fresh(20) + common + fresh(20)) for _ in range(1500)]
    rng.shuffle(texts)
    texts = list(enumerate(texts))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = passages.repeated_passages(docs, "doc_id", "text", Workspace(spark, "test")).collect()
    assert _positions(rows) == _covered(texts)


def test_removal_keeps_one_copy_of_everything(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, crc int")
    found = passages.repeated_passages(docs, "doc_id", "text", Workspace(spark, "test"))
    kept = {r.doc_id: r.text for r in passages.remove_passages(docs, "doc_id", "text", found).collect()}
    gone = _covered(texts)
    for i, text in texts:
        words = [w for p, w in enumerate((text or "").split()) if (i, p) not in gone]
        if text and text.split() and not words:
            assert i not in kept
        else:
            assert (kept[i] or "").split() == words
    assert {w for t in kept.values() for w in (t or "").split()} == {w for _, t in texts for w in (t or "").split()}


def test_repeated_rows_null_ids_and_one_word_over_and_over(spark):
    text = " ".join(f"v{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text), (2, "same " * 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(docs, "doc_id", "text", Workspace(spark, "test")).collect()
    assert {(r.id, r.start, r.end, r.source) for r in found} == {(1, 0, 60, None), (2, 1, 2000, 2)}
    none = docs.where("false")
    assert passages.repeated_passages(none, "doc_id", "text", Workspace(spark, "test")).count() == 0
