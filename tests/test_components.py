"""Connected components against a union-find loop."""

from __future__ import annotations

import random

from ledgerframe.operators.components import connected_components
from ledgerframe.session import Workspace


def _expected(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_chains_hubs_and_odd_links(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(1000, 1060)]
    links = chain + hub + [(rng.randrange(-50, 60), rng.randrange(-50, 60)) for _ in range(40)]
    links += [(5, 5), (None, 3), (8, None), chain[0], chain[0][::-1]]
    df = spark.createDataFrame(links, "x long, y long")
    got = {r.node: r.component for r in connected_components(df, "x", "y", Workspace(spark, "test")).collect()}
    assert got == _expected(links)


def test_no_links(spark):
    df = spark.createDataFrame([], "x long, y long")
    assert connected_components(df, "x", "y", Workspace(spark, "test")).count() == 0
