"""A trie of conversations whose nodes are shared openings.

The trie is compacted: only a branch or the end of a conversation makes a
stored node, and the turns between two nodes are an edge.  It is a z-fast trie:
every node is found by a hash of the opening at its handle, the depth on its
edge that the highest power of two divides.  A conversation finds its place by
a binary search over such depths, each step a join with the handles, so their
number is logarithmic in the longest conversation.

Conversations enter in batches.  Of those that would start the same new edge a
random one enters, and the others look further from there in the next batch, which needs about
logarithmically many batches.  Edges are expanded to one row per turn in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerframe.session import Workspace

#: Conversation ids that are joined to one piece of text before an id list is hashed.
IDS_PER_PIECE = 4096
#: The key of the root; all other keys are 16 bytes long.
_ROOT = b""
_TOTALS = "convs long, first long, leaves long, saved long, children long"
_NODES = f"key binary, parent_key binary, depth int, parent long, top boolean, {_TOTALS}"


def turn_rows(turns: DataFrame, chat_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each turn as ``chat`` and ``row``: its number, a digest of role and text, and the text's words."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    content = F.concat_ws(":", F.length(role), role, text)
    return turns.select(F.col(chat_col).cast("long").alias("chat"), F.struct(
        F.col(turn_col).alias("turn"), F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("row")).where("chat IS NOT NULL")


def _opening_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the turns' digests by keys; the key at each place stands for all turns up to it."""
    for batch in batches:
        keys = []
        for digests in batch.column("keys").to_pylist():
            key = _ROOT
            keys.append([key := hashlib.blake2b(key + digest, digest_size=16).digest() for digest in digests])
        yield pa.RecordBatch.from_arrays(
            [batch.column("chat"), pa.array(keys, pa.list_(pa.binary())), batch.column("words")], ["chat", "keys", "words"])


def _key(keys: str, depth: Column) -> Column:
    """The key at a depth from 1; null beyond the last turn."""
    return F.get(F.col(keys), depth - 1)


def _fattest(above: Column, last: Column) -> Column:
    """The number in (above, last] that the highest power of two divides."""
    zeros = F.length(F.bin(above.bitwiseXOR(last))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", last, zeros), zeros).cast("int")


def _handles(paths: DataFrame, cuts: DataFrame) -> DataFrame:
    """The nodes of the trie with their handle and the key of the first turn on their edge."""
    depths = cuts.groupBy("path").agg(F.sort_array(F.collect_set("depth")).alias("depths"))
    edges = F.arrays_zip(F.concat(F.array("top"), F.slice("depths", 1, F.size("depths") - 1)).alias("a"), F.col("depths").alias("b"))
    nodes = paths.join(depths, "path").select("path", "keys", F.explode(edges).alias("edge")).select(
        "path", "keys", F.col("edge.a").alias("above"), F.col("edge.b").alias("end"))
    return nodes.select("path", "above", "end", _key("keys", F.col("end")).alias("end_key"),
                        _key("keys", F.col("above") + 1).alias("first_key"),
                        _key("keys", _fattest(F.col("above"), F.col("end"))).alias("handle"))


def _exits(waiting: DataFrame, paths: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Find where each waiting conversation leaves the trie: ``depth``, and ``at`` if that is on a known path's edge."""
    found = waiting.withColumns({"low": F.col("depth"), "high": F.size("keys")})
    by_handle = nodes.select("handle", "above", "end", "end_key")
    for _ in range(longest.bit_length()):
        probe = F.when(F.col("low") < F.col("high"), _fattest(F.col("low"), F.col("high")))
        # A settled search asks for a key that no node has, a different one each, so that these rows stay spread out.
        asked = F.coalesce(_key("keys", F.col("probe")), F.encode(F.concat(F.lit("settled "), F.col("chat")), "utf-8"))
        found = found.withColumn("probe", probe).withColumn("asked", asked)
        found = found.join(by_handle, F.col("asked") == F.col("handle"), "left")
        whole = F.coalesce(_key("keys", F.col("end")) == F.col("end_key"), F.lit(False))
        low = F.when(F.col("handle").isNull(), F.col("low")).when(whole, F.col("end")).otherwise(F.col("above"))
        high = (F.when(F.col("probe").isNull(), F.col("high")).when(F.col("handle").isNull(), F.col("probe") - 1)
                .when(whole, F.col("high")).otherwise(F.col("above")))
        found = found.select("chat", "keys", low.alias("low"), high.alias("high"))
    edge = nodes.select(F.col("first_key"), F.col("path").alias("at"))
    following = F.coalesce(_key("keys", F.col("low") + 1), F.encode(F.concat(F.lit("settled "), F.col("chat")), "utf-8"))
    found = found.withColumn("following", following).join(edge, F.col("following") == F.col("first_key"), "left")
    known = paths.select(F.col("path").alias("known"), F.col("keys").alias("known_keys"))
    # Rows without an edge keep a key of their own, for the same reason.
    found = found.withColumn("asked", F.coalesce("at", -F.abs(F.xxhash64("chat")) - 1)).join(
        known, (F.col("asked") == F.col("known")) & F.col("at").isNotNull(), "left")
    shared = F.size(F.filter(F.arrays_zip(F.col("keys").alias("a"), F.col("known_keys").alias("b")), lambda k: k["a"] == k["b"]))
    return found.select("chat", "keys", F.when(F.col("at").isNull(), F.col("low")).otherwise(shared).alias("depth"), "at")


def _grow(distinct: DataFrame, space: Workspace) -> tuple[list[DataFrame], DataFrame]:
    """Enter all conversations, and return the paths of each batch and where nodes cut them.

    A path is the conversation that brought new edges: from ``top``, the depth
    where it leaves older paths (at the node ``top_key``), to its end.
    """
    spark = distinct.sparkSession
    longest = distinct.agg(F.max(F.size("keys"))).first()[0] or 0
    exits = distinct.select("chat", "keys", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("at"))
    batches, cuts = [], spark.createDataFrame([], "path long, depth int, key binary")
    while longest:
        exits = space.store(exits)
        ends = exits.where(F.col("depth") == F.size("keys"))
        rest = exits.where(F.col("depth") < F.size("keys"))
        chosen = rest.groupBy(_key("keys", F.col("depth") + 1).alias("k")).agg(
            F.min_by("chat", F.struct(F.xxhash64("chat"), "chat")).alias("path")).select("path")
        top_key = F.coalesce(_key("keys", F.col("depth")), F.lit(_ROOT))
        new = space.store(rest.join(chosen, rest.chat == chosen.path, "left_semi").select(
            F.col("chat").alias("path"), "keys", F.col("depth").alias("top"), top_key.alias("top_key")))
        batches.append(new)
        branches = exits.where("at IS NOT NULL").select(F.col("at").alias("path"), "depth", _key("keys", F.col("depth")).alias("key"))
        tips = new.select("path", F.size("keys").alias("depth"), F.element_at("keys", -1).alias("key"))
        cuts = space.store(cuts.unionByName(branches).unionByName(tips).distinct())
        waiting = space.store(rest.join(new, rest.chat == new.path, "left_anti").select("chat", "keys", "depth"))
        if waiting.isEmpty():
            break
        paths = reduce(DataFrame.unionByName, batches)
        exits = _exits(waiting, paths, space.store(_handles(paths, cuts)), longest)
    return batches, cuts


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of each path, with totals over everything below it."""
    for batch in batches:
        out: dict[str, list] = {name.split()[0]: [] for name in _NODES.split(", ")}
        for row in batch.to_pylist():
            top, keys = row["top"], row["keys"]
            n = len(keys) - top
            joins = {name: np.zeros(n, dtype=np.int64) for name in ("convs", "leaves", "saved", "children")}
            first = np.full(n, np.iinfo(np.int64).max)
            for j in row["joins"]:
                place = j["depth"] - top - 1
                first[place] = min(first[place], j["first"])
                for name, values in joins.items():
                    values[place] += j[name]
            below = lambda values: np.cumsum(values[::-1])[::-1]
            convs, words = below(joins["convs"]), np.array(row["words"][top:], dtype=np.int64)
            first = np.minimum.accumulate(first[::-1])[::-1]
            joins["leaves"][-1] += joins["children"][-1] == 0
            joins["children"][:-1] += 1
            out["key"] += keys[top:]
            out["parent_key"] += [row["top_key"], *keys[top:-1]]
            out["depth"] += range(top + 1, len(keys) + 1)
            out["parent"] += [None, *first[:-1].tolist()]
            out["top"] += [True] + [False] * (n - 1)
            for name, values in (("convs", convs), ("first", first), ("leaves", below(joins["leaves"])),
                                 ("saved", below(joins["saved"] + (convs - 1) * words)), ("children", joins["children"])):
                out[name] += values.tolist()
        kinds = {"key": pa.binary(), "parent_key": pa.binary(), "depth": pa.int32(), "top": pa.bool_()}
        yield pa.RecordBatch.from_arrays([pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()], list(out))


def _digests(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces of each id list, which come one after the other in order."""
    key, digest = None, None
    for batch in pieces:
        done = []
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k != key:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                         ["end_key", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["end_key", "ends_sha256"])


def _ends(chats: DataFrame) -> DataFrame:
    """For each key where conversations end, a digest of their ids in ascending order, comma-joined."""
    piece = F.floor(F.col("chat") / IDS_PER_PIECE)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("chat")), lambda i: i.cast("string")), ",")
    pieces = chats.select("chat", F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(_ROOT)).alias("key")).groupBy(
        "key", piece.alias("piece")).agg(ids.alias("ids"))
    return pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids").mapInArrow(
        _digests, "end_key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, chat_col: str, turn_col: str, role_col: str, text_col: str, space: Workspace,
                chats: DataFrame | None = None) -> DataFrame:
    """One row per shared opening of the conversations in ``turns``, from the root without turns.

    Returns the smallest conversation with the opening (``conv_id``), its
    ``depth`` in turns, ``parent_conv_id``, the number of conversations with
    the opening (``n_convs``), of longer openings by one turn (``n_children``)
    and of openings below it that nothing follows (``n_leaves``, itself
    included), the words that storing each shared turn once saves at and
    below it (``saved_tokens``), and a digest of the conversations that end there (``ends_sha256``).

    Turns are in order of ``turn_col``, null first; equal numbers are ordered by a
    digest of their content.  A null role or text counts as empty; turns without a
    conversation are left out.  ``chats`` may list conversations without
    turns.  No conversations give no rows.  One conversation's keys (16 bytes a turn) are held as one row.
    """
    rows = turn_rows(turns, chat_col, turn_col, role_col, text_col)
    if chats is not None:
        none = F.lit(None).cast(rows.schema["row"].dataType).alias("row")
        rows = rows.unionByName(chats.select(F.col(chat_col).cast("long").alias("chat"), none).where("chat IS NOT NULL"))
    listed = rows.groupBy("chat").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "chat", F.col("rows.digest").alias("keys"), F.col("rows.words").alias("words"))
    everyone = space.store(listed.mapInArrow(_opening_keys, "chat long, keys array<binary>, words array<int>"))
    distinct = space.store(
        everyone.where(F.size("keys") > 0).groupBy(F.element_at("keys", -1).alias("key"))
        .agg(F.min("chat").alias("chat"), F.count("*").alias("copies"), F.first("keys").alias("keys"), F.first("words").alias("words")))
    batches, cuts = _grow(distinct, space)

    zero = F.lit(0).cast("long")
    joins = distinct.select("key", F.col("copies").alias("convs"), F.col("chat").alias("first"),
                            zero.alias("leaves"), zero.alias("saved"), zero.alias("children"))
    nodes = []
    for paths in reversed(batches):  # what joins a path came in a later batch
        each = F.struct("depth", "convs", "first", "leaves", "saved", "children")
        here = (joins.join(cuts.join(paths, "path", "left_semi"), "key").groupBy("path").agg(F.collect_list(each).alias("joins")))
        words = distinct.select(F.col("chat").alias("path"), "words")
        nodes.append(space.store(paths.join(words, "path").join(here, "path").mapInArrow(_expand, _NODES)))
        joins = joins.unionByName(nodes[-1].where("top").groupBy(F.col("parent_key").alias("key")).agg(
            F.sum("convs").alias("convs"), F.min("first").alias("first"), F.sum("leaves").alias("leaves"),
            F.sum("saved").alias("saved"), F.count("*").alias("children")))

    below = joins.where(F.col("key") == F.lit(_ROOT)).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
                                                          F.sum("children").alias("children"))
    root = everyone.agg(F.count("*").alias("convs"), F.min("chat").alias("first")).where("convs > 0").crossJoin(F.broadcast(below)).select(
        F.lit(_ROOT).alias("key"), F.lit(None).cast("binary").alias("parent_key"), F.lit(0).alias("depth"),
        F.lit(None).cast("long").alias("parent"), F.lit(False).alias("top"), "convs", "first",
        F.coalesce("leaves", F.lit(1)).alias("leaves"), F.coalesce("saved", zero).alias("saved"), F.coalesce("children", zero).alias("children"))
    nodes = space.store(reduce(DataFrame.unionByName, nodes, root))
    smallest = everyone.agg(F.min("chat").alias("smallest"))
    named = nodes.where("NOT top").unionByName(
        nodes.where(F.col("top") & (F.col("parent_key") == F.lit(_ROOT))).crossJoin(F.broadcast(smallest))
        .withColumn("parent", F.col("smallest")).drop("smallest"))
    inner = nodes.where(F.col("top") & (F.col("parent_key") != F.lit(_ROOT)))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("first").alias("named"))
    named = named.unionByName(inner.join(parents, "parent_key").withColumn("parent", F.col("named")).drop("named"))
    return named.join(_ends(everyone), F.col("key") == F.col("end_key"), "left").select(
        F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        F.col("convs").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
