"""Connected components of a link table, computed with joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerframe.session import Workspace


def _state(links: DataFrame) -> tuple:
    """A digest of the link set; equal digests mean that a round changed nothing."""
    h = F.xxhash64("a", "b")
    row = links.agg(F.count("*"), F.sum(h % 1_000_000_007), F.sum(F.shiftright(h, 20) % 1_000_000_007)).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str, space: Workspace) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds undirected links between long ids; direction, repeats,
    self-links and links with a null end do not matter.  Returns ``node`` and
    ``component``, one row per node that has a link to another node.

    Each round points the larger neighbours of every node at its smallest
    neighbour, then the smaller ones (alternating stars), which needs a number of rounds that is
    logarithmic in the longest chain.  Minima are combined before the
    shuffle and hubs are joined, never gathered, so a node with very many
    links is no single task's work.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    current = space.store(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where((a != b)).distinct())
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        large = space.store(large)
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        following = space.store(small.unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        space.drop(large)
        space.drop(current)
        current, after = following, _state(following)
        if after == before:
            break
        before = after
    tops = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
