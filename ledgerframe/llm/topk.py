"""Exact top-k search by inner product with ball trees.

Vectors are spread over shards and each shard holds a ball tree.  A query
opens the nodes of a tree in order of their largest possible inner product
and stops at the first that cannot beat its k-th best so far.  That bound is
carried from tree to tree, and one tree is searched first to give every query
a bound to start from.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerframe.session import Workspace

K = 5
SHARD_ROWS = 4096
LEAF_ROWS = 128
QUERY_ROWS = 1024


class BallTree:
    """A binary tree of balls over integer vectors, as plain arrays."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        # Of equal vectors only those with the smallest ids can be among the best.
        opens = np.ones(len(ids), dtype=bool)
        opens[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        rank = np.arange(len(ids)) - np.maximum.accumulate(np.where(opens, np.arange(len(ids)), 0))
        self.ids, self.vectors = ids[rank < keep], vectors[rank < keep]
        self.nodes: list[tuple[int, int, int]] = []  # first row, row after the last, left child or -1 (right follows)
        centres, radii = [], []
        waiting = [(0, len(self.ids))]
        while len(self.nodes) < len(waiting):
            start, stop = waiting[len(self.nodes)]
            rows = self.vectors[start:stop]
            centre = rows.mean(axis=0)
            centres.append(centre)
            radii.append(np.sqrt(((rows - centre) ** 2).sum(axis=1).max(initial=0)))
            if stop - start <= LEAF_ROWS:
                self.nodes.append((start, stop, -1))
                continue
            axis = rows.var(axis=0).argmax()
            half = (stop - start) // 2
            order = np.argpartition(rows[:, axis], half)
            self.vectors[start:stop], self.ids[start:stop] = rows[order], self.ids[start:stop][order]
            self.nodes.append((start, stop, len(waiting)))
            waiting += [(start, start + half), (start + half, stop)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.lowest = [int(self.ids[a:b].min()) for a, b, _ in self.nodes]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest possible inner product of each query with each node, with room for rounding."""
        length = np.sqrt((queries ** 2).sum(axis=1))
        reach = np.sqrt((self.centres ** 2).sum(axis=1)) + self.radii
        return queries @ self.centres.T + np.outer(length, self.radii) + np.outer(length, reach) * 1e-9 + 1e-6

    def search(self, query: np.ndarray, own: int, bounds: list[float], best: list[tuple[int, int]], k: int) -> None:
        """Merge this tree into ``best``: up to k pairs (-score, id), best first."""
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heappop(heap)
            if len(best) == k and -bound < -best[-1][0]:
                return
            start, stop, child = self.nodes[node]
            if child >= 0:
                heappush(heap, (-bounds[child], child))
                heappush(heap, (-bounds[child + 1], child + 1))
                continue
            scores = self.vectors[start:stop] @ query
            near = range(stop - start) if len(best) < k else np.flatnonzero(scores >= -best[-1][0])
            found = [(-int(scores[i]), int(self.ids[start + i])) for i in near if self.ids[start + i] != own]
            if found:
                best[:] = sorted({*best, *found})[:k]


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component as double; null for a vector that is null or has a null or non-finite part."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _packed(rows: DataFrame, per_block: int, space: Workspace) -> tuple[DataFrame, int]:
    """Rows of ``id``, ``v`` in blocks of about ``per_block`` rows, one row a block, and the number of blocks.

    Vectors of different dimensions are in different rows.
    """
    blocks = max(1, -(-rows.count() // per_block))
    keyed = rows.select("*", F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    return space.store(keyed.groupBy("dim", "block").agg(
        F.collect_list("id").alias("ids"), F.flatten(F.collect_list("v")).alias("vs"))), blocks


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Search each tree for its block of queries; ``floor`` holds scores that a result must reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple[int, int], tuple[list[int], list]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                at = lambda name: batch.column(batch.schema.get_field_index(name))[row]
                key = (at("dim").as_py(), at("q_block").as_py())
                ids = at("ids").values.to_numpy()
                tree = BallTree(ids, at("vs").values.to_numpy().reshape(len(ids), -1).copy(), k + 1)
                q_ids = at("q_ids").values.to_numpy()
                queries = at("q_vs").values.to_numpy().reshape(len(q_ids), -1)
                if key not in states:
                    floor = at("floor").as_py()
                    states[key] = q_ids.tolist(), [[tuple(x.values()) for x in f] for f in floor] if floor else [
                        [] for _ in q_ids]
                bounds = tree.bounds(queries).tolist()
                for i, own in enumerate(states[key][0]):
                    tree.search(queries[i], own, bounds[i], states[key][1][i], k)
        for (dim, block), (q_ids, best) in states.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([block], pa.int32()), pa.array([q_ids], pa.list_(pa.int64())),
                 pa.array([[[{"loss": s, "id": i} for s, i in b] for b in best]],
                          pa.list_(pa.list_(pa.struct([("loss", pa.int64()), ("id", pa.int64())]))))],
                ["dim", "q_block", "q_ids", "floor"])

    return pairs.mapInArrow(
        run, "dim int, q_block int, q_ids array<long>, floor array<array<struct<loss: long, id: long>>>")


def top_k(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, space: Workspace, k: int = K) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components must be whole numbers stored as double, with products below
    2**53.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.  A query's
    own id is no candidate, rows with a null id or vector take no part, only
    vectors of the query's dimension are compared, and repeated ids with equal scores count once.
    """
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0)).distinct()
    shards, n_shards = _packed(usable(vectors), SHARD_ROWS, space)
    asked, n_blocks = _packed(usable(queries), QUERY_ROWS, space)
    blocks = asked.select("dim", F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vs").alias("q_vs"))
    numbers = lambda first, end: F.explode(F.sequence(F.lit(first), F.lit(end - 1)))
    no_floor = F.lit(None).cast("array<array<struct<loss: long, id: long>>>").alias("floor")
    start = shards.where("block = 0").withColumn("q_block", numbers(0, n_blocks)).join(blocks, ["dim", "q_block"])
    first = space.store(_search(start.select("*", no_floor), k))
    rest = first
    if n_shards > 1:
        # The stated queries meet all rows: a copy of each block of queries goes to every other shard.
        started = blocks.join(first.select("dim", "q_block", "floor"), ["dim", "q_block"], "left")
        rest = _search(started.withColumn("block", numbers(1, n_shards)).join(shards, ["dim", "block"]), k)
    found = (first.unionByName(rest).select(F.explode(F.arrays_zip("q_ids", "floor")).alias("q"))
             .select(F.col("q.q_ids").alias("query_id"), F.explode("q.floor").alias("f"))
             .select("query_id", (-F.col("f.loss")).alias("score"), F.col("f.id").alias("vec_id")).distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, on vectors scaled to whole numbers."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", whole_numbers(F.col("embedding"), 256).alias("v"))
    return top_k(rows, rows.where(F.col("vec_id") % 50 == 0), "vec_id", "v", Workspace(spark, "topk"))
