"""Hard negatives against a search of all rows; the vectors are made up for the test."""

from __future__ import annotations

import numpy as np

from ledgerframe.llm import hard_negatives as hn
from ledgerframe.session import Workspace


def plain_search(rows, anchors, positives=5, negatives=3, low=50, high=95):
    """``rows`` and ``anchors`` hold (id, label, vector); only usable ones."""
    out = set()
    for own, label, vector in anchors:
        scored = sorted((-int(np.dot(v, vector)), i, other) for i, other, v in rows if i != own and len(v) == len(vector))
        for loss, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -loss <= 100 * -s[0] <= high * -loss]
            out |= {(own, positive, rank, i, -loss, -lost) for rank, (lost, i, _) in enumerate(fits[:negatives], 1)}
    return out


def _found(spark, rows, anchors):
    schema = "id long, label int, v array<double>, anchor string"
    frame = lambda some: spark.createDataFrame([(i, label, v, "clash") for i, label, v in some], schema)
    got = hn.hard_negatives(frame(rows), frame(anchors), "id", "label", "v", Workspace(spark, "test")).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


def _made_up(rng, n, dim):
    centres = rng.integers(-60, 60, (12, dim))
    spread = rng.integers(-25, 25, (n, dim)) * rng.integers(0, 2, (n, 1))
    return (centres[rng.integers(0, 12, n)] + spread).astype(float).tolist()


def test_equals_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "SHARD_ROWS", 700)
    rng = np.random.default_rng(3)
    rows = [(i - 50, int(rng.integers(0, 4)), v) for i, v in enumerate(_made_up(rng, 2500, 6))]
    anchors = rows[::90]
    assert (want := plain_search(rows, anchors)) and _found(spark, rows, anchors) == want


def test_bounds_hold_and_leaves_are_small(monkeypatch):
    monkeypatch.setattr(hn, "LEAF_ROWS", 40)
    rng = np.random.default_rng(4)
    vectors = np.array(_made_up(rng, 1500, 5))
    tree = hn.CoverTree.load(hn.CoverTree(np.arange(1500), np.zeros(1500), vectors).dump())
    assert sorted(tree.ids) == list(range(1500)) and (tree.vectors == vectors[tree.ids]).all()
    queries = rng.integers(-90, 90, (40, 5)).astype(float)
    lowest, highest = tree.bounds(queries)
    leaves = []
    for node, (start, stop, child, end) in enumerate(tree.nodes):
        scores = queries @ tree.vectors[start:stop].T
        assert (scores.min(axis=1) >= lowest[:, node]).all() and (scores.max(axis=1) <= highest[:, node]).all()
        if not child:
            leaves.append((start, stop))
            assert stop - start <= hn.LEAF_ROWS or tree.radii[node] == 0
    for i, query in enumerate(queries):
        scored = sorted((-int(v @ query), n) for n, v in enumerate(vectors))
        windows = [(-np.inf, np.inf), (500, 2000), (2000, 500), (-300, -300)]
        best = tree.search(query, 7, tree.ids % 3 > 0, lowest[i].tolist(), highest[i].tolist(), windows, 4)
        assert best == [[s for s in scored if s[1] != 7 and s[1] % 3 and a <= -s[0] <= b][:4] for a, b in windows]
    assert sorted(leaves)[0][0] == 0 and all(a[1] == b[0] for a, b in zip(sorted(leaves), sorted(leaves)[1:]))


def test_equal_rows_odd_rows_and_empty_tables(spark):
    rows = [(i, i % 2, [3.0, 4.0] if i < 300 else [2.0, 3.0]) for i in range(600)]
    rows += [(600, 0, [0.0, 0.0]), (601, 1, [-9.0, -9.0]), (602, 0, [1.0]), (603, 1, [1.0]), (604, 0, [2.0])]
    anchors = [rows[0], rows[301], *rows[600:]]
    odd = [(None, 1, [1.0, 1.0]), (700, None, [3.0, 4.0]), (701, 1, None), (702, 1, []), rows[5]]
    want = plain_search(rows, anchors)
    assert want and _found(spark, rows + odd, anchors + odd[:4]) == want
    assert _found(spark, rows, []) == set() and _found(spark, [], []) == set()
