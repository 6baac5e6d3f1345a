"""Tree of the shared beginnings of conversations.

Turns are reduced to digests of fixed width.  Conversations are first grouped by
blocks of several turns: equal blocks after equal beginnings make one group.
Only where a beginning is followed by different blocks are their turns compared
one by one, which gives the turn at which the conversations part.

A node of the tree is a beginning, known by the digest of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofuel.llm.common import saved

WIDTH = 16
ROOT = bytes(WIDTH)
NODE = "node binary, parent binary, depth long, chars long, n_convs long, conv_id long, mass long"


def _after(node: bytes, turns: bytes) -> bytes:
    """The node that ``turns`` lead to from ``node``, where a block begins."""
    return hashlib.md5(node + turns, usedforsecurity=False).digest()


def _starts(turns: bytes, block: int) -> list[bytes]:
    """Nodes at which the blocks of a conversation begin, and the node at which it ends."""
    nodes = [ROOT]
    for at in range(0, len(turns), block * WIDTH):
        nodes.append(_after(nodes[-1], turns[at:at + block * WIDTH]))
    return nodes


def _path(turns: bytes, block: int) -> list[bytes]:
    """Nodes after each turn of a conversation."""
    return [_after(start, turns[at:end]) for start, at in zip(_starts(turns, block), range(0, len(turns), block * WIDTH))
            for end in range(at + WIDTH, min(len(turns), at + block * WIDTH) + 1, WIDTH)]


def _digest_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids in ``conv_id`` at each node, in numeric order and joined by commas.

    Many tasks join the ids of one node, and one reads the joined texts one after the other.
    """
    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            nodes, ids = f["node"].to_numpy(), f["conv_id"].to_numpy()
            cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1), len(f)] if len(f) else []
            runs = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:])]
            yield pd.DataFrame(runs, columns=["node", "first", "ids"])

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sha = None, None
        for f in frames:
            done = []
            for node, ids in zip(f["node"], f["ids"], strict=True):
                if node != now:
                    if now is not None:
                        done.append((now, sha.hexdigest()))
                    now, sha = node, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if now is not None:
            yield pd.DataFrame({"node": [now], "ends_sha256": [sha.hexdigest()]})

    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInPandas(
        join, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one included.

    ``turns`` holds conv_id (long), turn, role and text.  Conversations run in the
    order of ``turn``, nulls first; turns with the same number follow in the order
    of their digests.  Null roles and texts count as empty, rows without conv_id
    are left out, and repeated rows are turns of their own.  ``conversations`` may
    name more ids, for conversations without turns.  Without any conversation
    there are no rows.

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id
    (the same of the beginning that is a turn shorter), n_convs, n_children
    (different next turns), n_leaves (beginnings from here on that nothing
    follows), saved_tokens (code points that need not be read again if each
    beginning from here on is read once) and ends_sha256 (digest of the ids of
    the conversations that end here).
    """
    def text(name: str) -> F.Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")).cast(
        "binary"))).alias("digest"), F.length(text("text")).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    lists = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list("t")).alias("t")).select("conv_id", "t.digest", "t.chars")

    def end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f["turns"] = [b"".join(x) for x in f.pop("digest")]
            yield f.assign(node=[_starts(t, block)[-1] for t in f["turns"]])

    paths = saved(lists.mapInPandas(end, "conv_id long, turns binary, chars array<long>, node binary"), "conversations")
    count, first, mass = paths.agg(F.count("*"), F.min("conv_id"), F.sum(F.expr("aggregate(chars, 0L, (a, x) -> a + x)"))).first()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for conv, t, chars in zip(f["conv_id"], f["turns"], f["chars"], strict=True):
                rest = np.append(np.cumsum(chars[::-1])[::-1], 0)  # code points from each turn on
                for k, start in enumerate(_starts(t, block)[:-1]):
                    a, b = k * block, min(len(chars), (k + 1) * block)
                    out.append((start, a, t[a * WIDTH:b * WIDTH], chars[a:b], conv, int(rest[b])))
            yield pd.DataFrame(out, columns=["start", "depth", "turns", "chars", "conv_id", "later"])

    blocks = saved(paths.mapInPandas(cut, "start binary, depth long, turns binary, chars array<long>, conv_id long, later long")
                   .groupBy("start", "depth", "turns", "chars").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("later").alias("later")), "conversation-blocks")
    parting = blocks.groupBy("start").agg(F.count("*").alias("ways")).where("ways > 1").select("start")

    def refine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for start, depth, t, chars, n, conv, later in f[
                    ["start", "depth", "turns", "chars", "n_convs", "conv_id", "later"]].itertuples(index=False):
                nodes = [start, *(_after(start, t[:end]) for end in range(WIDTH, len(t) + 1, WIDTH))]
                rest = np.cumsum(chars[::-1])[::-1]
                out += [(nodes[j + 1], nodes[j], depth + j + 1, chars[j], n, conv, later + n * int(rest[j])) for j in range(len(chars))]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in NODE.split(", ")])

    nodes = blocks.join(parting, "start", "left_anti").mapInPandas(refine, NODE).unionByName(
        blocks.join(parting, "start", "left_semi").mapInPandas(refine, NODE).groupBy("node", "parent", "depth", "chars").agg(
            F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("mass").alias("mass")))
    nodes = saved(nodes, "conversation-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "conversation-nodes")

    # A conversation owns the nodes at which it has the smallest id, which are the last ones of its path.
    # What it owns is added to all nodes of its path, so that each node gets the sum over its subtree.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max_by(F.col("n_children") == 0, "depth").alias("leaf"))

    def climb(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for t, chars, owned_from, leaf in zip(f["turns"], f["chars"], f["owned_from"], f["leaf"], strict=True):
                own = np.where(np.arange(1, len(chars) + 1) >= owned_from, chars, 0)
                out += zip(_path(t, block), np.cumsum(own[::-1])[::-1].tolist(), [int(leaf)] * len(chars), strict=True)
            yield pd.DataFrame(out, columns=["node", "once", "n_leaves"])

    below = paths.select("conv_id", "turns", "chars").join(owned, "conv_id").mapInPandas(
        climb, "node binary, once long, n_leaves long").groupBy("node").agg(F.sum("once").alias("once"), F.sum("n_leaves").alias("n_leaves"))
    ends = _digest_of_ids(paths.select("node", "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    from_root = F.col("parent") == F.lit(ROOT)
    named = nodes.where(~from_root).join(parents, "parent").unionByName(
        nodes.where(from_root).withColumn("parent_conv_id", F.lit(first).cast("long")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"]
    rest = named.join(below, "node").withColumn("saved_tokens", F.col("mass") - F.col("once")).select("node", *columns, "saved_tokens")
    root = nodes.agg(F.count_if(from_root).alias("n_children"), F.count_if(F.col("n_children") == 0).alias("n_leaves"),
                     F.coalesce(F.sum("chars"), F.lit(0)).alias("once")).select(
        F.lit(ROOT).alias("node"), F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(count).cast("long").alias("n_convs"), "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.lit(mass).cast("long") - F.col("once")).alias("saved_tokens"))
    return rest.unionByName(root.where(F.lit(count > 0))).join(ends, "node", "left").select(
        *columns, "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
