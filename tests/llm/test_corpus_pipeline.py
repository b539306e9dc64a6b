"""The stages over the given documents, and over documents with odd values."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np

import corpus_pipeline
from ledgerframe.llm import passages, secrets
from ledgerframe.session import Workspace


def test_every_stage_works_on_what_is_left(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, counts, space = docs.columns, [docs.count()], Workspace(spark, "test")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = space.store(stage(spark, docs, odd_dir))
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert passages.repeated_passages(docs, "doc_id", "text", space).count() <= 2
    left = secrets.scan_versions(docs, "text", space.path("ledger")).where("size(spans) > 0")
    assert left.count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.where("piece = 0").count() == counts[-1]


def test_documents_stay_if_no_language_is_known(spark, sf_small):
    rows = [(1, "the river rose", None), (2, "12 %", None), (3, None, None), (4, "река", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_known_languages(spark, docs, sf_small)
    assert sorted(map(tuple, got.collect())) == [rows[0], rows[3]]


def test_whole_run(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small).collect()
    assert len({r.doc_id for r in packed}) >= 150
    assert all(len(r.ids) == r.length and crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in packed)
