"""Near-duplicate groups by SimHash, found with the generalised pigeonhole principle.

Every text gets a 64-bit SimHash of its word shingles.  Fingerprints that
differ in at most ``max_bits`` bits are linked, and linked texts form groups.

The bits are cut into parts, with correlated bits in the same part.  A pair
within distance t must agree to within T_i bits on some part i whenever the
thresholds T_i add up to t - parts + 1; a threshold of -1 leaves a part out.
Each fingerprint gets the thresholds that promise the fewest candidates,
found by dynamic programming over counts of the part values, and is then
looked up under every value that its thresholds allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from ledgerframe.llm.words import text_blocks
from ledgerframe.operators.components import connected_components
from ledgerframe.session import Workspace

SHINGLE_WORDS = 3
MAX_BITS = 2
PARTS = 3
HASH_SEED = 42
#: A fingerprint with more candidates than this is linked through its one-bit neighbours instead.
CROWDED = 200
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is set if over half the shingle hashes set it."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    shingles = map(joined.__getitem__, map(slice, starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def _crc(text_col: str) -> Column:
    return F.crc32(F.coalesce(F.col(text_col), F.lit("")))


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``crc`` (CRC-32 of the text) and ``fp`` (the SimHash as a signed long) of every row.

    Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(block.data[a:b].tobytes(), shingle_words)
                   for block in text_blocks(batch.column(2))
                   for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fps, pa.int64())], ["id", "crc", "fp"])

    return (docs.select(F.col(id_col).cast("long"), _crc(text_col), F.col(text_col))
            .mapInArrow(run, "id long, crc long, fp long"))


def group_bits(fingerprints: DataFrame, parts: int) -> list[list[int]]:
    """Cut the 64 bit positions into parts of near equal size, correlated bits together.

    The counts of bits that are set together cover all fingerprints; each
    task adds up its own and 64 x 64 sums reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64))
        n = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 20_000):
                bits = (values[at:at + 20_000, None] >> np.arange(64)) & 1
                both += bits.T.astype(float) @ bits.astype(float)
            n += len(values)
        cells = np.append(both.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(cells)], ["cell", "n"])

    sums = np.zeros(64 * 64 + 1)
    for row in fingerprints.select("fp").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect():
        sums[row[0]] = row[1]
    n = max(sums[-1], 1)
    together = sums[:-1].reshape(64, 64) / n
    share = together.diagonal()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    likeness = np.abs(together - np.outer(share, share)) / np.outer(spread, spread)
    free, out = set(range(64)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        part = [max(sorted(free), key=lambda i: sum(likeness[i, j] for j in free if j != i))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(sorted(free), key=lambda i: sum(likeness[i, j] for j in part)))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def allocate(counts: np.ndarray, widths: list[int], total: int, mean: np.ndarray) -> np.ndarray:
    """Thresholds per row and part that add up to ``total`` at the least estimated cost.

    ``counts`` holds how many fingerprints share each row's value of each
    part.  Looking within distance t of a value costs its own count plus, for
    every other value in reach, one lookup and the mean count of a value.
    """
    rows, parts = counts.shape
    top = total + parts - 1  # the others may be -1
    sums = range(-parts, total + 1)
    best = {s: np.full(rows, np.inf) for s in sums}
    best[0] = np.zeros(rows)
    chosen = []
    for i in range(parts):
        reach, following, pick = 0, {s: np.full(rows, np.inf) for s in range(-parts, top + 1)}, {}
        ways = {-1: np.zeros(rows)}
        for t in range(top + 1):
            reach += len(list(combinations(range(widths[i]), t))) if t else 0
            ways[t] = counts[:, i] + 1.0 + reach * (1.0 + mean[i])
        for s, cost in best.items():
            for t, way in ways.items():
                if s + t in following:
                    better = cost + way < following[s + t]
                    following[s + t] = np.where(better, cost + way, following[s + t])
                    pick[s + t] = np.where(better, t, pick.get(s + t, np.full(rows, -1)))
        chosen.append(pick)
        best = following
    out = np.full((rows, parts), -1)
    left = np.full(rows, total)
    for i in reversed(range(parts)):
        for s, pick in chosen[i].items():
            here = left == s
            out[here, i] = pick[here]
        left = left - out[:, i]
    return out


def near_links(fingerprints: DataFrame, max_bits: int, parts: int, space: Workspace) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    Every fingerprint has a link, or a path of links, to each one in reach.
    Most links come from candidate lookups that are checked bit by bit.
    Where a crowd of similar fingerprints gives one of them more than
    ``CROWDED`` candidates, its pairs are not listed: fingerprints within two
    bits share a value that is at most one bit from both, so each crowded one
    is filed under itself and its 64 one-bit neighbours, and those filed
    together are linked to the smallest.  For other distances than 2 all
    candidates are checked.
    """
    groups = group_bits(fingerprints, parts)
    masks = [_mask(g) for g in groups]
    total = max_bits - parts + 1
    index = fingerprints.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "value"))
    cells = space.store(index.groupBy("part", "value").agg(F.count("*").alias("n")))
    means = {r.part: r.m for r in cells.groupBy("part").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("m"))
             .collect()}
    mean = np.array([means.get(i, 0.0) / 2 ** (len(groups[i]) / 2) for i in range(parts)])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            counts = np.array(batch.column(1).to_pylist(), dtype=float).reshape(len(fps), parts)
            thresholds = allocate(counts, [len(g) for g in groups], total, mean)
            for i, bits in enumerate(groups):
                own = fps & masks[i]
                for t in range(max(0, thresholds[:, i].max(initial=-1)) + 1):
                    at = np.flatnonzero(thresholds[:, i] >= t)
                    for flips in combinations(bits, t):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(fps[at]), pa.array(np.full(len(at), i, dtype=np.int32)),
                             pa.array(own[at] ^ np.int64(_mask(list(flips))))], ["q", "part", "value"])

    counted = index.join(cells, ["part", "value"]).groupBy("fp").agg(
        F.sort_array(F.collect_list(F.struct("part", "n"))).alias("c")).select("fp", F.col("c.n").alias("counts"))
    probes = counted.mapInArrow(probe, "q long, part int, value long").join(cells, ["part", "value"])
    probes = space.store(probes)
    limit = CROWDED if max_bits == 2 else float("inf")
    load = space.store(probes.groupBy("q").agg(F.sum("n").alias("load")))
    calm = probes.join(load.where(F.col("load") <= limit), "q")
    checked = (calm.join(index, ["part", "value"]).where(
        (F.col("q") != F.col("fp")) & (F.bit_count(F.col("q").bitwiseXOR(F.col("fp"))) <= max_bits))
        .select(F.col("q").alias("a"), F.col("fp").alias("b")))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_mask([i])) for i in range(64)])
    filed = (load.where(F.col("load") > limit).select("q", F.explode(flips).alias("flip"))
             .groupBy(F.col("q").bitwiseXOR(F.col("flip")).alias("file")).agg(F.collect_list("q").alias("qs"))
             .where(F.size("qs") > 1))
    starred = filed.select(F.array_min("qs").alias("a"), F.explode("qs").alias("b")).where("a != b")
    return checked.unionByName(starred).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, space: Workspace,
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          parts: int = PARTS) -> DataFrame:
    """``id``, ``crc``, ``fp``, ``group`` and ``component`` (the smallest id reachable) of every row.

    ``group`` is one of the group's fingerprints.

    Rows with equal fingerprints are one node, so thousands of copies cost
    one lookup.  Rows with a null id keep their fingerprint, take part as
    links and have the smallest non-null id of their group, or null.  Null
    and empty texts, and texts of white space only, have fingerprint 0.
    """
    prints = space.store(add_fingerprints(docs, id_col, text_col, shingle_words))
    nodes = space.store(prints.groupBy("fp").agg(F.min("id").alias("low")))
    links = near_links(nodes.select("fp"), max_bits, parts, space)
    members = connected_components(links, "a", "b", space)
    grouped = nodes.join(members, nodes.fp == members.node, "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("top"))
    lowest = grouped.groupBy("top").agg(F.min("low").alias("component"))
    labels = grouped.join(lowest, "top").select("fp", F.col("top").alias("group"), "component")
    return prints.join(labels, "fp").select("id", "crc", "fp", "group", "component")


def keep_one_of_each_group(docs: DataFrame, id_col: str, text_col: str, space: Workspace,
                           shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, then CRC.

    A null id comes before all others.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, space, shingle_words, max_bits)
    key = lambda c: F.coalesce(c.cast("long"), F.lit(-2**63))
    kept = (groups.groupBy("group").agg(F.min(F.struct(key(F.col("id")).alias("_id"), F.col("crc").alias("_crc"))).alias("k"))
            .select("k.*"))
    keyed = docs.withColumns({"_id": key(F.col(id_col)), "_crc": _crc(text_col)})
    return keyed.join(kept, ["_id", "_crc"], "left_semi").dropDuplicates(["_id", "_crc"]).select(docs.columns)


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, two bits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(docs, "doc_id", "text", Workspace(spark, "simhash"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
