"""Ball-tree search against scoring every pair."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerframe.llm import topk
from ledgerframe.session import Workspace


def _plain(ids, vectors, queries, k=5):
    rows = set()
    for q, v in queries:
        scores = vectors @ v
        order = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != q)[:k]
        rows |= {(int(q), n + 1, i, -s) for n, (s, i) in enumerate(order)}
    return rows


def test_given_embeddings_equal_all_pairs(spark, sf_small, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 90)
    monkeypatch.setattr(topk, "LEAF_ROWS", 8)
    got = {tuple(r) for r in topk.run_nearest_embeddings(spark, sf_small).collect()}
    rows = spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).toPandas()
    vectors = np.floor(256 * np.stack(rows.embedding).astype(float))
    queries = [(i, v) for i, v in zip(rows.vec_id, vectors) if i % 50 == 0]
    assert got == _plain(rows.vec_id, vectors, queries)


def test_ties_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 40)
    monkeypatch.setattr(topk, "LEAF_ROWS", 4)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (300, 5)).astype(float)
    vectors[50:200] = vectors[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(400, None, "x"), (401, [1.0, None, 1.0, 1.0, 1.0], "x"), (402, [float("nan")] * 5, "x"),
           (403, [float("inf")] * 5, "x"), (None, [9.0] * 5, "x"), (404, [1.0, 2.0], "x"), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, score string")
    df = df.withColumn("v", topk.whole_numbers(F.col("v"), 1))
    got = {tuple(r) for r in topk.top_k(df, df.where("vec_id % 7 = 0"), "vec_id", "v", Workspace(spark, "t")).collect()}
    assert got == _plain(range(300), vectors, [(i, vectors[i]) for i in range(0, 300, 7)])
    assert topk.top_k(df.where("false"), df, "vec_id", "v", Workspace(spark, "t")).count() == 0
