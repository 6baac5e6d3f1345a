"""Near-duplicate documents by weighted MinHash signatures (BagMinHash).

A document is the multiset of its five-word shingles.  Signatures come from
hierarchical Poisson processes over the weight axis of every shingle (Ertl,
2018): two signatures agree at a position with the probability of their
documents' weighted Jaccard similarity.  Documents that share a band of
positions are candidates, whose multisets are then compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.llm.common import runs, saved
from aerofuel.llm.components import connected_components
from aerofuel.session import Scratch

SHINGLE_WORDS = 5
# A pair at 0.8 shares no band with a probability of (1 - 0.8 ** 5) ** 26 = 3e-5.
BANDS, BAND_ROWS = 26, 5
POSITIONS = BANDS * BAND_ROWS
WORD = re.compile(r"\w+")
KEPT_WORDS = 300_000


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """Scrambled 64-bit values (the finalizer of splitmix64)."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _waits(key: np.ndarray) -> np.ndarray:
    """Exponential waiting times with rate 1 drawn by hash."""
    return -np.log(((_mix(key, 2) >> np.uint64(11)).astype(float) + 1) / (1 << 53))


def signatures(source: np.ndarray, element: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows of ``POSITIONS`` values for multisets given as (source, element hash, weight).

    The weight axis of an element is cut into [0, 1), [1, 2), [2, 4), [4, 8) and so on.
    Each interval has a Poisson process of points in time, whose rate is its
    width.  A process knows its first point; to see more it splits in half, one
    half keeping the point and the other waiting anew, down to width 1.  Points
    below an element's weight fall on random positions of the signature, which
    keep the earliest.  Processes past the latest of their signature end.
    """
    low, high, level = np.zeros(len(weight), np.int64), np.ones(len(weight), np.int64), 0
    starts = []
    rows = np.arange(len(weight))
    while len(rows):
        starts.append((rows, low[rows], high[rows], _mix(element[rows], 3 + level)))
        low, high, level = high, np.maximum(2 * high, 2), level + 1
        rows = rows[weight[rows] > low[rows]]
    row, low, high, key = (np.concatenate(x) for x in zip(*starts, strict=True))
    owner, top = source[row], weight[row]
    time = _waits(key) / (high - low)
    point = key
    best = np.full(count * POSITIONS, np.inf)
    while len(key):
        full = high <= top
        at = owner[full] * POSITIONS + (_mix(point[full], 5) % np.uint64(POSITIONS)).astype(np.int64)
        np.minimum.at(best, at, time[full])
        unit = high - low == 1
        # Unit intervals go on to their next point.
        u_key = _mix(key[unit], 7)
        parts = [(owner[unit], top[unit], low[unit], high[unit], u_key, u_key, time[unit] + _waits(u_key))]
        if not unit.all():
            o, t, a, b, k, p, x = (v[~unit] for v in (owner, top, low, high, key, point, time))
            middle, right = (a + b) // 2, (_mix(k, 11) & np.uint64(1)).astype(bool)
            for upper in (False, True):
                child, has = _mix(k, 13 + upper), right == upper
                parts.append((o, t, np.where(upper, middle, a), np.where(upper, b, middle), child, np.where(has, p, child),
                              np.where(has, x, x + _waits(child) / ((b - a) / 2))))
        owner, top, low, high, key, point, time = (np.concatenate(x) for x in zip(*parts, strict=True))
        alive = (time <= best.reshape(count, POSITIONS).max(1)[owner]) & (low < top)
        owner, top, low, high, key, point, time = (v[alive] for v in (owner, top, low, high, key, point, time))
    return best.reshape(count, POSITIONS)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of all runs of five words; a shorter text is a single run."""
    if len(words) < SHINGLE_WORDS:
        words = np.concatenate([words, np.zeros(SHINGLE_WORDS - len(words), np.uint64)]) if len(words) else words
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    h = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        h = _mix(h ^ words[i:i + n], 17)
    h.sort()
    return h


def _describe(texts: list[list[str]], known: dict[str, int]) -> pd.DataFrame:
    """Key of the word sequence, bands and shingles of each text, given as words."""
    for t in texts:
        for w in t:
            if w not in known:
                known[w] = xxhash.xxh3_64_intdigest(w)
    words = [np.fromiter(map(known.__getitem__, t), np.uint64, len(t)) for t in texts]
    shingles = [_shingles(w) for w in words]
    every, source = np.concatenate(shingles), np.repeat(np.arange(len(texts)), [len(s) for s in shingles])
    first = np.flatnonzero(np.concatenate([[True], (every[1:] != every[:-1]) | (source[1:] != source[:-1])])) if len(
        every) else np.zeros(0, np.int64)
    values = signatures(source[first], every[first], np.diff(np.append(first, len(every))), len(texts)).view(np.uint64)
    bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        bands = _mix(bands ^ values[:, i::BAND_ROWS], 19)
    return pd.DataFrame({
        "key": [xxhash.xxh3_128_digest(w.tobytes()) for w in words], "n": [len(s) for s in shingles],
        "bands": list(bands.view(np.int64)), "shingles": [(s >> np.uint64(32)).astype("<u4").tobytes() for s in shingles]})


def _overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted multisets of 32-bit hashes."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    xs, xn = np.unique(x, return_counts=True)
    ys, yn = np.unique(y, return_counts=True)
    _, i, j = np.intersect1d(xs, ys, assume_unique=True, return_indices=True)
    both = int(np.minimum(xn[i], yn[j]).sum())
    return both / (len(x) + len(y) - both)


@F.pandas_udf(T.DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([_overlap(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def _elements(shingles: bytes) -> np.ndarray:
    """Hashes of a multiset's shingles, where the second, third and later copies of one count as others."""
    x = np.frombuffer(shingles, "<u4").astype(np.uint64)
    copy = np.arange(len(x)) - np.searchsorted(x, x)
    return _mix(x | copy.astype(np.uint64) << np.uint64(32), 23)


def _prefix_pairs(nodes: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Pairs of ``nodes`` in different components that may be similar enough; none that is gets lost.

    ``nodes`` holds node, n, component and shingles.  Put the elements of all
    multisets in one order, rare ones first.  Two multisets that overlap enough
    then share one among the first few of each, so only those are joined on:
    texts that have nothing but frequent passages in common don't meet.
    """
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            at = 0
            while at < len(f):  # about a million elements at a time
                end = at + max(1, int(np.searchsorted(np.cumsum(f["n"].iloc[at:]), 1_000_000)))
                some, at = f.iloc[at:end], end
                yield pd.DataFrame({"element": np.concatenate([_elements(s) for s in some["shingles"]]).view(np.int64),
                                    "node": np.repeat(some["node"].to_numpy(), some["n"])})

    elements = scratch.saved(nodes.select("node", "n", "shingles").mapInPandas(split, "element long, node long"), "text-elements")
    frequency = elements.groupBy("element").agg(F.count("*").alias("frequency"))
    order = elements.join(frequency, "element").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("frequency", "element"))).alias("e"))
    first = F.slice("e.element", F.lit(1), F.col("n") - F.ceil(F.lit(similarity) * F.col("n") - 1e-9).cast("int") + 1)
    listed = scratch.saved(order.join(nodes.select("node", "n", "component"), "node").select(
        F.posexplode(first).alias("at", "element"), "node", "n", "component"), "text-prefixes")
    # Rows of an element's largest component needn't meet each other.
    largest = (listed.groupBy("element", "component").agg(F.count("*").alias("size")).groupBy("element")
               .agg(F.max_by("component", "size").alias("largest"), F.count("*").alias("components"))
               .where("components > 1").select("element", "largest"))
    rest = listed.join(largest, "element").where("component != largest").select(
        "element", *[F.col(c).alias(f"{c}_") for c in ("at", "node", "n", "component")])
    # At the first element that a pair shares, what follows in both must make up the overlap.
    enough = F.least(F.col("n") - F.col("at"), F.col("n_") - F.col("at_")) >= (
        similarity / (1 + similarity) * (F.col("n") + F.col("n_")) - 1e-6)
    return listed.join(rest, "element").where((F.col("component") != F.col("component_")) & enough).select(
        F.least("node", "node_").alias("a"), F.greatest("node", "node_").alias("b"), F.col("n").alias("an"), F.col("n_").alias("bn"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text", leader_rounds: int = 3) -> DataFrame:
    """Groups of documents linked by a weighted Jaccard similarity of at least ``similarity``.

    Returns one row per input row: ``id_column``, ``component_id`` (the smallest
    id in its group) and ``kept`` (true for one row of each group).  Words are
    runs of letters, digits and underscores in lower case; texts with the same
    words are exact copies and are compared as one.  Texts without words (null or
    empty too) are alone in their groups.

    Within a band's bucket every document is first compared with one leader, which
    joins most of a large group without pairing its members.  Buckets that still
    hold several groups get other leaders for ``leader_rounds`` rounds.  What is
    left is compared across groups wherever two texts share a rare enough shingle,
    which all similar pairs do, so no link is missed.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for f in frames:
            for start, texts in runs([t or "" for t in f["text"]]):
                if len(known) > KEPT_WORDS:
                    known.clear()
                ids = f["id"].iloc[start:start + len(texts)].to_numpy()
                yield _describe([WORD.findall(t.lower()) for t in texts], known).assign(id=ids)

    kind = docs.schema[id_column].dataType.simpleString()
    scratch = Scratch(docs.sparkSession)
    described = scratch.saved(rows.mapInPandas(
        describe, f"id {kind}, key binary, n int, bands array<long>, shingles binary")
        .withColumn("row", F.monotonically_increasing_id()), "text-signatures")
    # One node for each distinct word sequence: the number of its first row.
    copies = scratch.saved(described.where("n > 0").groupBy("key").agg(
        F.min("row").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands")), "text-classes")
    members = copies.select("node", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    members = scratch.saved(members.join(shared, "bucket"), "text-buckets")
    shingles = scratch.saved(described.select(F.col("row").alias("node"), "shingles").join(
        members.select("node").distinct(), "node"), "text-shingles")

    def compared(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that are similar enough; one that differs too much in length can't be."""
        return scratch.saved(
            pairs.where(F.least("an", "bn") >= similarity * F.greatest("an", "bn")).select("a", "b").distinct()
            .join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", _similarity("x", "y").alias("s")).where(F.col("s") >= similarity).select("a", "b"), "text-links")

    links = None
    groups = None
    live = members.withColumn("component", F.col("node"))
    for turn in range(leader_rounds + 1):
        if turn < leader_rounds:
            order = F.xxhash64("node", F.lit(turn)) if turn else F.col("node")
            leaders = live.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), "node", "n", "component")).alias("leader"))
            pairs = live.join(leaders, "bucket").where("component != leader.component").select(
                F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"),
                F.col("n").alias("an"), F.col("leader.n").alias("bn"))
        else:
            pairs = _prefix_pairs(live.select("node", "n", "component").distinct().join(shingles, "node"), similarity, scratch)
        found = compared(pairs)
        links = found if links is None else links.unionByName(found)
        groups = scratch.saved(connected_components(links, scratch.saved), "text-groups")
        if turn == leader_rounds:
            break
        live = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = live.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where(
            "x != y").select("bucket")
        live = scratch.saved(live.join(several, "bucket"), "text-buckets")
        if live.isEmpty():
            break

    component = copies.join(groups, "node", "left").select("key", F.coalesce("component", "node").alias("component"))
    grouped = saved(described.select("id", "row", "key").join(component, "key", "left").select(
        "id", "row", F.coalesce("component", "row").alias("component")), "text-components")
    scratch.clear()
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"), F.min(F.struct("id", "row")).alias("first"))
    return grouped.join(least, "component").select(
        F.col("id").alias(id_column), "component_id", (F.col("row") == F.col("first.row")).alias("kept"))
