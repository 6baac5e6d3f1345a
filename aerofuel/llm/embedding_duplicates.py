"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors are rotated and split into blocks of dimensions.  If the squared
distance of two vectors is within a budget, then in some block it is within the
block's share of that budget.  So each block is searched on its own, and the
union of what the blocks find is checked exactly.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofuel.llm.common import saved
from aerofuel.llm.components import connected_components

BLOCK_DIMENSIONS = 16
ROWS_AT_ONCE = 512
# Rounding in single precision, far above what distances of unit vectors have.
ROUNDING = 1e-5


@functools.cache
def _rotation(dims: int) -> np.ndarray:
    """The same random rotation in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _blocks(dims: int) -> list[slice]:
    edges = np.linspace(0, dims, -(-dims // BLOCK_DIMENSIONS) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _linked(x: np.ndarray, y: np.ndarray, cosine: float, same: bool) -> Iterator[np.ndarray]:
    """Pairs of rows of ``x`` and ``y`` with at least the cosine, some rows of ``x`` at a time; each pair once if both are the same."""
    dims, searched = x.shape[1], []
    for part in _blocks(dims):
        a, b = x[:, part], y[:, part]
        one = [np.ones((len(v), 1)) for v in (a, b)]
        # Their product is the squared distance.
        left = np.hstack([a, (a * a).sum(1, keepdims=True), one[0]]).astype(np.float32)
        right = np.hstack([-2 * b, one[1], (b * b).sum(1, keepdims=True)]).astype(np.float32).T
        searched.append((left, right, np.float32((2 - 2 * cosine) * (part.stop - part.start) / dims + ROUNDING)))
    for at in range(0, len(x), ROWS_AT_ONCE):
        found = np.zeros((min(ROWS_AT_ONCE, len(x) - at), len(y)), bool)
        for left, right, share in searched:
            found |= left[at:at + ROWS_AT_ONCE] @ right <= share
        if same:
            found &= np.arange(at, at + len(found))[:, None] < np.arange(len(y))
        rows, columns = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
        near = found[np.ix_(rows, columns)] & (x[at + rows] @ y[columns].T >= cosine)
        i, j = np.nonzero(near)
        if len(i):
            yield np.stack([at + rows[i], columns[j]], axis=1)


def _roots(root: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Smallest position that each position is connected to by the pairs or by its ``root`` so far."""
    pairs = np.concatenate([pairs, np.stack([np.arange(len(root)), root], axis=1)])
    while True:
        least = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        for side in (root[pairs[:, 0]], root[pairs[:, 1]], pairs[:, 0], pairs[:, 1]):
            np.minimum.at(new, side, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _classes(rows: DataFrame) -> DataFrame:
    """Distinct vectors that can be compared, with the smallest id and the number of rows of each."""
    comparable = ("not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(v, x -> x != 0)")
    return saved(rows.where(comparable).groupBy("v").agg(F.min("id").alias("least"), F.count("*").alias("n"))
                 .withColumn("node", F.monotonically_increasing_id()), "vector-classes")


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id",
                    vector_column: str = "embedding", chunk_rows: int = 4_096) -> DataFrame:
    """Links of every vector to others with at least the cosine given (above 0).

    Returns one row per input row: ``id_column``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (its id is ``component_id``).  Vectors that are null or
    zero or hold null or non-finite components link with nothing, nor do vectors
    of different lengths.  Rows with equal vectors are compared as one.

    Vectors are packed into chunks of up to ``chunk_rows`` rows.  Tasks read pairs
    of chunks from the shared work folder, so that no vector is written more often
    when there are more chunks; of the links of a pair they return counts and a
    spanning forest, not the links.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    classes = _classes(rows)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def chunk(dims: int, size: int) -> pd.DataFrame:
            own = pd.concat(held[dims])
            now, held[dims] = own[:size], [own[size:]]
            x = np.stack(now["v"])
            x = x / np.abs(x).max(1)[:, None]  # so that squares neither vanish nor overflow
            x = (x / np.sqrt((x * x).sum(1))[:, None]) @ _rotation(dims)
            return pd.DataFrame({"dims": dims, "chunk": now["node"].iloc[:1], "nodes": [now["node"].to_numpy()],
                                 "counts": [now["n"].to_numpy()], "x": [x.tobytes()]})

        held: dict[int, list[pd.DataFrame]] = defaultdict(list)
        for f in frames:
            for dims, own in f.groupby(f["v"].str.len()):
                held[dims].append(own)
                while sum(map(len, held[dims])) >= chunk_rows:
                    yield chunk(dims, chunk_rows)
        for dims, rest in held.items():
            if sum(map(len, rest)):
                yield chunk(dims, chunk_rows)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for r in f.itertuples(index=False):
                same = r.chunk == r.chunk2
                x, y = (np.frombuffer(v).reshape(-1, r.dims) for v in (r.x, r.x2))
                node, n = (r.nodes, r.counts) if same else (np.append(r.nodes, r.nodes2), np.append(r.counts, r.counts2))
                links, root = np.zeros(len(node)), np.arange(len(node))
                for pairs in _linked(x, y, cosine, same):
                    a, b = pairs[:, 0], pairs[:, 1] + (0 if same else len(x))
                    links += np.bincount(a, n[b], len(node)) + np.bincount(b, n[a], len(node))
                    root = _roots(root, np.stack([a, b], axis=1))
                some = links > 0
                yield pd.DataFrame({"node": node[some], "links": links[some].astype(int), "root": node[root][some]})

    chunks = saved(classes.select("node", "n", "v").mapInPandas(
        pack, "dims int, chunk long, nodes array<long>, counts array<long>, x binary"), "vector-chunks", rows_per_file=8)
    others = chunks.select(*[F.col(c).alias(f"{c}2") for c in chunks.columns])
    # The hint keeps the vectors from being shuffled or broadcast.
    pairs = chunks.join(others.hint("shuffle_replicate_nl"), F.expr("dims = dims2 and chunk <= chunk2"))
    linked = saved(pairs.mapInPandas(compare, "node long, links long, root long"), "vector-links")
    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (classes.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    known = found.join(least, "component").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return rows.join(known, "v", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))
