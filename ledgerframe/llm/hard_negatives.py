"""Hard negatives: rows of another label that score nearly as high as a positive.

The rows are spread over shards and each shard holds a cover tree.  Vectors get
one more component that gives all of them the same length, so that distances order
them by inner product, and a node's covering radius bounds the scores in it from both
sides.  A search opens nodes in order of their highest possible score, skips
those outside the wanted window of scores and scores the rows of leaves exactly.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerframe.session import Workspace

SHARD_ROWS = 4096
LEAF_ROWS = 512
FAN_OUT = 16
_FOUND = "anchor long, positive long, positive_score long, id long, score long"


class CoverTree:
    """A cover tree over whole-number vectors.

    The children of a node are centred on rows of the node that lie further
    apart than the children's common covering radius, and the first keeps the node's own
    centre.  That radius is half the node's where ``FAN_OUT`` centres are enough.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = (vectors ** 2).sum(axis=1)
        self.length = squares.max()
        points = np.column_stack([vectors, np.sqrt(self.length - squares)])
        away = lambda rows, centre: np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
        order = np.arange(len(ids))
        nodes, radii = [], [away(order, 0).max()]
        waiting = [(0, len(ids))]
        while len(nodes) < len(waiting):
            start, stop = waiting[len(nodes)]
            rows, radius = order[start:stop].copy(), radii[len(nodes)]
            if stop - start <= LEAF_ROWS or radius == 0:
                nodes.append((start, stop, 0, 0))
                continue
            near, owner = away(rows, rows[0]), np.zeros(len(rows), dtype=int)
            centres = [0]
            while len(centres) < FAN_OUT and near.max() > radius / 2:
                centres.append(int(near.argmax()))
                distance = away(rows, rows[centres[-1]])
                owner[distance < near] = len(centres) - 1
                near = np.minimum(near, distance)
            first = len(waiting)
            at = start
            for child, centre in enumerate(centres):
                own = np.flatnonzero(owner == child)
                own = np.concatenate([[centre], own[own != centre]])
                order[at:at + len(own)] = rows[own]
                waiting.append((at, at + len(own)))
                radii.append(near[own].max())
                at += len(own)
            nodes.append((start, stop, first, len(waiting)))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.nodes, self.radii = np.array(nodes), np.array(radii)

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.__dict__)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> "CoverTree":
        tree = cls.__new__(cls)
        tree.__dict__.update(np.load(io.BytesIO(data)))
        return tree

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each query in each node, with room for rounding."""
        both = (queries ** 2).sum(axis=1, keepdims=True) + self.length
        distance = np.sqrt(np.maximum(both - 2 * queries @ self.vectors[self.nodes[:, 0]].T, 0))
        room = both * 1e-9 + 1e-6
        return ((both - (distance + self.radii) ** 2) / 2 - room,
                (both - np.maximum(distance - self.radii, 0) ** 2) / 2 + room)

    def search(self, query: np.ndarray, own: int, allowed: np.ndarray, lowest: list[float], highest: list[float],
               windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores the ``k`` best ``allowed`` rows in it, as (-score, id)."""
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors = [low for low, _ in windows]
        heap = [(-highest[0], 0)]
        while heap:
            high, node = heappop(heap)
            if -high < min(floors):
                break
            if not any(floor <= -high and lowest[node] <= top for floor, (_, top) in zip(floors, windows)):
                continue
            start, stop, child, end = self.nodes[node].tolist()
            if child:
                for c in range(child, end):
                    heappush(heap, (-highest[c], c))
                continue
            scores = self.vectors[start:stop] @ query
            rows = np.flatnonzero((scores >= min(floors)) & allowed[start:stop])
            found = [(-int(scores[i]), int(self.ids[start + i])) for i in rows if self.ids[start + i] != own]
            for i, (_, top) in enumerate(windows):
                inside = [f for f in found if floors[i] <= -f[0] <= top]
                if inside:
                    best[i] = sorted({*best[i], *inside})[:k]
                    if len(best[i]) == k:
                        floors[i] = max(floors[i], -best[i][-1][0])
        return best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make a tree of each shard."""
    for batch in batches:
        trees = []
        for row in range(batch.num_rows):
            rows = batch.column("rows")[row].values
            trees.append(CoverTree(rows.field("id").to_numpy(), rows.field("label").to_numpy(), _matrix(rows.field("v"))).dump())
        yield pa.RecordBatch.from_arrays([batch.column("dim"), batch.column("shard"), pa.array(trees, pa.binary())],
                                         ["dim", "shard", "tree"])


def _ask(trees: DataFrame, anchors: DataFrame, k: int, low: int | None = None, high: int | None = None) -> DataFrame:
    """Search all trees for each anchor.

    Without a window, the ``k`` best rows of the anchor's label; with one, for
    each of its ``positives`` the ``k`` best rows of other labels that score
    ``low`` to ``high`` percent of the positive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            planted = np.flatnonzero(batch.column("tree").is_valid().to_numpy(zero_copy_only=False))
            out = []
            # A tree comes before the anchors that ask it, perhaps in an earlier batch.
            for start, stop in zip([0, *planted + 1], [*planted, batch.num_rows]):
                if start > 0:
                    tree = CoverTree.load(batch.column("tree")[start - 1].as_py())
                if start == stop:
                    continue
                asked = batch.slice(start, stop - start)
                queries = _matrix(asked.column("v"))
                lowest, highest = tree.bounds(queries)
                columns = (asked.column(name).to_pylist() for name in ("anchor", "label", "positives"))
                for i, (own, label, positives) in enumerate(zip(*columns)):
                    same = tree.labels == label
                    windows, allowed = [(-np.inf, np.inf)], same
                    if low is not None:
                        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
                        allowed = ~same
                    best = tree.search(queries[i], own, allowed, lowest[i].tolist(), highest[i].tolist(), windows, k)
                    for positive, rows in zip(positives or [{"id": None, "score": None}], best):
                        out += [(own, positive["id"], positive["score"], found, -loss) for loss, found in rows]
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.int64()) for i in range(5)],
                                             ["anchor", "positive", "positive_score", "id", "score"])

    none = lambda name: F.lit(None).cast(anchors.schema[name].dataType).alias(name)
    planted = trees.select("dim", "shard", "tree", *[none(name) for name in ("anchor", "label", "v", "positives")])
    # The stated anchors meet all rows: each shard gets all of them.
    asking = anchors.withColumn("dim", F.size("v")).join(trees.select("dim", "shard"), "dim").withColumn(
        "tree", F.lit(None).cast("binary"))
    dealt = planted.unionByName(asking).repartition("dim", "shard").sortWithinPartitions("dim", "shard", F.col("tree").isNull())
    found = dealt.mapInArrow(run, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str, label_col: str, vector_col: str, space: Workspace,
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives from ``vectors`` for each row of ``anchors``.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest inner product.  For each of them, the negatives are the
    ``negatives`` best rows of other labels whose score is at least ``low``
    and at most ``high`` percent of the positive's.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Components must be whole numbers stored as double, with
    products below 2**53.  Rows with a null id, label or vector or an empty
    vector take no part, only vectors of the anchor's dimension are compared,
    and repeated rows count once.
    """
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                  F.col(vector_col).alias("v")).where(
        "id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL AND size(v) > 0").distinct()
    rows = usable(vectors)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    trees = space.store(rows.groupBy(F.size("v").alias("dim"), shard.alias("shard")).agg(
        F.collect_list(F.struct("id", "label", "v")).alias("rows")).mapInArrow(_plant, "dim int, shard int, tree binary"))
    none = F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives")
    asked = space.store(usable(anchors).withColumnRenamed("id", "anchor").select("*", none))
    near = _ask(trees, asked, positives).groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _ask(trees, asked.drop("positives").join(space.store(near), "anchor"), negatives, low, high)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
