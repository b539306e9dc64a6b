"""Passages that repeat across or within texts, found by comparing suffixes.

A passage repeats where a suffix of a text has the same first words as an
earlier suffix.  Suffixes are compared by a hash of these words, so equal ones
meet whatever stands around them.  To leave most suffixes out beforehand, each
has an anchor: the position in it whose n-gram hash is the smallest.  The
choice depends on content alone, so only suffixes whose anchor begins with
words that stand at another anchor too can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerframe.llm.words import text_blocks, window_hashes, word_hashes
from ledgerframe.session import Workspace

MIN_WORDS = 50
#: Words of the n-grams that choose the positions, and n-grams in a window.
GRAM = 8
WINDOW = 30
_NO_ID = -2**63


def _head(min_words: int) -> int:
    """Words that every anchor has before the compared words of its suffix end."""
    return min_words - WINDOW + 1


def anchors(words: np.ndarray, min_words: int) -> np.ndarray:
    """The anchor of each suffix that has ``min_words`` words or more, as a position in the text."""
    n = len(words) - min_words + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64)
    grams = np.lib.stride_tricks.sliding_window_view(window_hashes(words, GRAM), WINDOW)
    return grams[:n].argmin(axis=1) + np.arange(n)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("crc"), F.col(text_col).alias("text"))


def _find_anchors(keyed: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                words, cuts = word_hashes(block), block.word_bounds
                found = []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    at = np.unique(anchors(words[a:b], min_words))
                    found.append((at, window_hashes(words[a:b], _head(min_words))[at] if len(at) else at.view(np.uint64)))
                rows = np.repeat(np.arange(block.rows.start, block.rows.stop), [len(at) for at, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                     pa.array(np.concatenate([at for at, _ in found]).astype(np.int32)),
                     pa.array(np.concatenate([key for _, key in found]).view(np.int64))],
                    ["id", "crc", "pos", "key"])

    return keyed.mapInArrow(run, "id long, crc long, pos int, key long")


def _find_suffixes(found: DataFrame, min_words: int) -> DataFrame:
    """The suffixes that belong to the listed anchors of each text, with a hash of their first words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            for block in text_blocks(batch.column(2)):
                words, cuts = word_hashes(block), block.word_bounds
                counts, starts, hashes = [], [], []
                for row, a, b in zip(block.rows, cuts[:-1], cuts[1:]):
                    listed = np.zeros(b - a, dtype=bool)
                    listed[lists[row].values.to_numpy()] = True
                    at = np.flatnonzero(listed[anchors(words[a:b], min_words)])
                    counts.append(len(at))
                    starts.append(at)
                    hashes.append(window_hashes(words[a:b], min_words)[at])
                rows = pa.array(np.repeat(np.arange(block.rows.start, block.rows.stop), counts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes).view(np.int64)), batch.column(0).take(rows),
                     batch.column(1).take(rows), pa.array(np.concatenate(starts).astype(np.int32))],
                    ["words", "id", "crc", "pos"])

    return found.mapInArrow(run, "words long, id long, crc long, pos int")


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite stretches that touch or overlap; rows come sorted by text and start and are equally long.

    Between batches only the last stretch is kept.
    """
    names = ["id", "crc", "start", "end", "source"]
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in names]
        if last is not None:
            columns = [np.concatenate(c) for c in zip(last, columns)]
        ids, crc, start, end, source = columns
        opens = np.ones(len(ids), dtype=bool)
        opens[1:] = (ids[1:] != ids[:-1]) | (crc[1:] != crc[:-1]) | (start[1:] > end[:-1])
        first = np.flatnonzero(opens)
        joined = [ids[first], crc[first], start[first], end[np.append(first[1:], len(ids)) - 1],
                  np.minimum.reduceat(source, first)]
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1]) for c in joined], names)
        last = [c[-1:] for c in joined]
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in last], names)


def repeated_passages(docs: DataFrame, id_col: str, text_col: str, space: Workspace,
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of at least ``min_words`` words that an earlier text, or earlier part of a text, also has.

    Returns ``id``, ``crc`` (CRC-32 of the text), ``start`` and ``end`` (word
    positions, end exclusive) and ``source``, the smallest id that shares a
    part of the stretch.  Earlier means a smaller id, then CRC, then position; the
    earliest copy has no row.  Rows that repeat id and text count as one text, a null id comes before all
    others, and null, empty and short texts have no stretches.
    """
    if not 4 <= _head(min_words) or GRAM + WINDOW - 1 > min_words:
        raise ValueError(f"min_words must be at least {GRAM + WINDOW - 1}")
    keyed = _keyed(docs, id_col, text_col)
    found = _find_anchors(keyed, min_words)
    # Stored first, so that the joins read plain shuffles and very common words can be split.
    kinds = space.store(found.groupBy("key").count().where("count > 1").select("key"))
    lists = space.store(found.join(kinds, "key").groupBy("id", "crc").agg(F.collect_set("pos").alias("at")))
    suffixes = _find_suffixes(keyed.join(lists, ["id", "crc"]).select("id", "crc", "text", "at"), min_words)
    place = F.struct("id", "crc", "pos")
    earliest = space.store(suffixes.groupBy("words").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                           .where("n > 1").select("words", "first"))
    merged = (suffixes.join(earliest, "words").where(place != F.col("first"))
              .select("id", "crc", F.col("pos").alias("start"), (F.col("pos") + min_words).alias("end"),
                      F.col("first.id").alias("source"))
              .repartition("id", "crc").sortWithinPartitions("id", "crc", "start")
              .mapInArrow(_join_stretches, "id long, crc long, start int, end int, source long"))
    known = [F.when(F.col(c) != _NO_ID, F.col(c)).alias(c) for c in ("id", "source")]
    return merged.select(known[0], "crc", "start", "end", known[1])


def remove_passages(docs: DataFrame, id_col: str, text_col: str, passages: DataFrame) -> DataFrame:
    """``docs`` without the words of ``passages``; texts that lose all their words go.

    Text outside the passages keeps its white space.  Documents without passages pass unchanged.
    """
    columns = docs.columns
    cuts = (passages.groupBy(F.coalesce("id", F.lit(_NO_ID)).alias("_id"), F.col("crc").alias("_crc"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts")))
    keyed = docs.withColumns({"_id": F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)),
                              "_crc": F.crc32(F.coalesce(F.col(text_col), F.lit("")))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            cuts_of, texts = batch.column(batch.schema.get_field_index("_cuts")), []
            for block in text_blocks(batch.column(at)):
                for i, row in enumerate(block.rows):
                    text = batch.column(at)[row].as_py()
                    if cuts_of[row].is_valid:
                        first, stop = block.word_bounds[i], block.bounds[i + 1]
                        left, pieces = block.bounds[i], []
                        for cut in cuts_of[row].as_py():
                            pieces.append(block.data[left:block.starts[first + cut["start"]]].tobytes())
                            left = block.ends[first + cut["end"] - 1]
                        text = (b"".join(pieces) + block.data[left:stop].tobytes()).decode()
                        text = text if text.split() else None
                    texts.append(text)
            whole = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            gone = pa.array([c.is_valid and t is None for c, t in zip(cuts_of, texts)], pa.bool_())
            yield whole.filter(pa.compute.invert(gone)).select(columns)

    joined = keyed.join(cuts, ["_id", "_crc"], "left").select(*columns, "_cuts")
    return joined.mapInArrow(run, docs.schema)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later copy of a passage of 50 words or more, with the documents that share it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = repeated_passages(docs, "doc_id", "text", Workspace(spark, "passages"))
    return found.select(F.col("id").alias("doc_id"), F.col("source").alias("source_doc_id"),
                        F.col("start").alias("start_word"), F.col("end").alias("end_word"),
                        (F.col("end") - F.col("start")).alias("n_words"))
