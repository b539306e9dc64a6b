"""Packing of token sequences into fixed-length rows by bounded-space best-fit.

Pieces arrive one by one.  A bin's free space is its key in a bitset, so the
tightest bin that still holds a piece is the lowest set bit at or above the
piece's length.  Only a fixed number of bins is open; the fullest closes
first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerframe.llm.bpe import encoded_texts, tokenizer_path
from ledgerframe.session import Workspace

SEQUENCE_TOKENS = 2048
END_ID = 0
OPEN_BINS = 4096
#: Pieces that one task packs; more pieces make more tasks, and each leaves its open bins partly filled.
PIECES_PER_TASK = 100_000


class BestFit:
    """Bounded-space best-fit packer of pieces into bins of one size."""

    def __init__(self, size: int, open_bins: int):
        self._size, self._most = size, open_bins
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._bits = 0  # bit f is set while an open bin has f free places
        self._open = 0
        self.used = 0

    def _take(self, free: int) -> int:
        bins = self._by_free[free]
        found = bins.pop()
        if not bins:
            self._bits ^= 1 << free
        self._open -= 1
        return found

    def put(self, length: int) -> tuple[int, int]:
        """The bin and offset of the next piece."""
        fits = self._bits >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            found = self._take(free)
        else:
            if self._open == self._most:
                self._take((self._bits & -self._bits).bit_length() - 1)
            free, found = self._size, self.used
            self.used += 1
        rest = free - length
        if rest:
            self._by_free[rest].append(found)
            self._bits |= 1 << rest
            self._open += 1
        return found, self._size - free


def token_pieces(docs: DataFrame, id_col: str, text_col: str, path: str, size: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """The encoded texts, each with an end id, cut into pieces of at most ``size`` tokens.

    Only longer texts are cut; their last piece may be shorter.  Returns
    ``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the
    little-endian 32-bit ids, and the ids themselves on request.
    """
    fields = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, kept = [], [[], [], [], []], []

            def flush() -> pa.RecordBatch:
                arrays = [batch.column(0).take(pa.array(rows, pa.int64()))] + [
                    pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                return pa.RecordBatch.from_arrays(
                    arrays + [pa.array(kept, pa.list_(pa.int32()))] * with_ids, fields)

            for row, ids in enumerate(encoded_texts(batch.column(1), path)):
                ids = np.append(ids, END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start:start + size]
                    rows.append(row)
                    for column, value in zip(columns, (piece, start, len(part), crc32(part.tobytes()))):
                        column.append(value)
                    if with_ids:
                        kept.append(part.astype(np.int32))
                if with_ids and len(rows) >= 1000:
                    yield flush()
                    rows, columns, kept = [], [[], [], [], []], []
            yield flush()

    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, space: Workspace, size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and gapless ``offset`` in it.

    ``pieces`` needs a ``length`` of 1 to ``size``.  Tasks pack independently in a hashed
    order; full pieces fill a sequence alone.
    """
    stored = space.store(pieces)
    tasks = max(1, -(-stored.count() // pieces_per_task))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = BestFit(size, open_bins), None
        for batch in batches:
            if batch.num_rows:
                base = base if base is not None else batch.column(0)[0].as_py() << 40
                places = [packer.put(n) for n in batch.column(batch.schema.get_field_index("length")).to_pylist()]
                found, offsets = zip(*places)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], pa.array(np.array(found) + base), pa.array(offsets, pa.int64())],
                    [*batch.schema.names[1:], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    mixed = stored.repartition(tasks).select(F.spark_partition_id().cast("long").alias("_task"), *stored.columns)
    return mixed.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, id_col: str, text_col: str, path: str, space: Workspace,
                     with_ids: bool = False) -> DataFrame:
    """Every piece of every text with its place in a training sequence, and its ids on request.

    Null and empty texts are one piece that holds the end id alone.  Rows
    with equal or null ids are packed separately.
    """
    pieces = token_pieces(docs, id_col, text_col, path, with_ids=with_ids)
    if not with_ids:
        return pack_pieces(pieces, space)
    # Only lengths are needed to find places, so the ids wait in storage. The places are stored too:
    # a task that runs again may pack in another order.
    stored = space.store(pieces.withColumn("_row", F.monotonically_increasing_id()))
    places = space.store(pack_pieces(stored.drop("ids"), space))
    return places.join(stored.select("_row", "ids"), "_row").drop("_row")


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = packed_documents(docs, "doc_id", "text", tokenizer_path(), Workspace(spark, "packing"))
    return packed.withColumnRenamed("id", "doc_id")
