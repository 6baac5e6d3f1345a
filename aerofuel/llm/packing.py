"""Packing of documents into training sequences along a space-filling curve.

Each document's tokens are hashed to a vector of a few dimensions, and the
vectors are put in the order of a Hilbert curve, so that neighbours on the
curve use similar words.  The documents are then laid end to end in that order
and cut every ``size`` tokens: sequences hold related text and no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.llm.common import saved
from aerofuel.llm.subwords import Encoder, shared

DIMENSIONS, BITS = 4, 12
HASHED_IDS = 1 << 16


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative integers below 2 ** ``bits``.

    Skilling's transform (2004), over all rows at once.
    """
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(dims):
            on = (x[i] & level) != 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> b & 1)
    return key


def _curve_keys(all_ids: list[bytes]) -> np.ndarray:
    """Hilbert keys of the hashed token vectors of documents."""
    signs = np.random.default_rng(7).standard_normal((HASHED_IDS, DIMENSIONS)).astype(np.float32)
    means = np.array([signs.take(np.frombuffer(x, "<u4") % HASHED_IDS, axis=0).mean(0) if x else np.zeros(DIMENSIONS) for x in all_ids])
    # Token vectors of natural text gather around a common mean, so the ranks of a
    # squashed and stretched coordinate use the curve better than the plain value.
    cells = (1 / (1 + np.exp(-12 * means.reshape(-1, DIMENSIONS)))) * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)


def pack(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Pieces of all documents with the sequence and offset at which each lies.

    A document's tokens are those of its whole text (null: empty) and
    ``end_id``.  Returns one row per piece: ``id_column``, ``start`` (tokens of
    the document before it), ``length``, ``ids`` (binary, little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.  Every sequence is
    full but for the last tokens, which make sequences of the powers of two that
    add up to them, so none needs padding.  Repeated rows are packed each.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            ids = shared(Encoder, tokenizer_path).encode(t or "" for t in f["text"])
            yield pd.DataFrame({"id": f["id"], "ids": [x + end for x in ids], "key": _curve_keys(ids)})

    kind = docs.schema[id_column].dataType
    fields = [T.StructField("id", kind), T.StructField("ids", T.BinaryType())]
    placed = saved(rows.mapInPandas(place, T.StructType([*fields, T.StructField("key", T.LongType())]))
                   .withColumn("row", F.monotonically_increasing_id()), "packing-tokens")

    def run_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = 0
        for f in frames:
            ends = before + f["n"].cumsum()
            yield f.assign(before=ends - f["n"])
            before = int(ends.iloc[-1]) if len(f) else before

    # Only keys and lengths are sorted; each partition sums up its own lengths.
    order = saved(placed.select("row", "key", F.expr("octet_length(ids) div 4").alias("n"))
                  .repartitionByRange("key", "row").sortWithinPartitions("key", "row")
                  .withColumn("part", F.spark_partition_id())
                  .mapInPandas(run_up, "row long, key long, n long, part int, before long"), "packing-order")
    sizes = {r[0]: r[1] for r in order.groupBy("part").agg(F.sum("n")).collect()}  # one row per partition
    parts = sorted(sizes)
    starts = dict(zip(parts, np.cumsum([0, *[sizes[p] for p in parts]]).tolist(), strict=False))
    total = sum(sizes.values())
    full = total - total % size
    # Where the sequences after the last full one begin.
    tail = [full]
    for b in range(size.bit_length(), -1, -1):
        if (total - full) >> b & 1:
            tail.append(tail[-1] + (1 << b))
    tail_starts = np.array(tail)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for doc, ids, part, before in zip(f["id"], f["ids"], f["part"], f["before"], strict=True):
                at, n, start = starts[part] + before, len(ids) // 4, 0
                while start < n:
                    here = at + start
                    k = int(np.searchsorted(tail_starts, here, side="right")) - 1
                    first, last = (here - here % size, here - here % size + size) if here < full else tail[k:k + 2]
                    length = min(n - start, last - here)
                    out.append((doc, start, length, ids[4 * start:4 * (start + length)], n,
                                here // size if here < full else full // size + k, here - first))
                    start += length
            yield pd.DataFrame(out, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    schema = T.StructType([fields[0], *[T.StructField(c, T.LongType()) for c in ("start", "length")], fields[1],
                           *[T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset")]])
    return (placed.select("row", "id", "ids").join(order.select("row", "part", "before"), "row").drop("row")
            .mapInPandas(cut, schema).withColumnRenamed("id", id_column))
