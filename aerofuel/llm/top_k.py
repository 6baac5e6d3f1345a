"""Exact top-k search by inner product, one query term at a time.

Candidates are held in blocks.  In a block every dimension has a posting list of
the rows that aren't zero there; each non-zero component of a query scatters
its weighted postings into a dense array of scores.  The best of each block are
selected and the blocks' winners merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows padded with zeros to the longest."""
    lengths = vectors.str.len().to_numpy()
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate([*vectors, np.zeros(0, np.int64)])
    return out


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, term at a time over the dimensions that both sides have."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for d in range(min(queries.shape[1], candidates.shape[1])):
        rows = np.flatnonzero(candidates[:, d])
        weights = candidates[rows, d]
        everywhere = len(rows) == len(candidates)
        for q in np.flatnonzero(queries[:, d]):
            if everywhere:
                scores[q] += queries[q, d] * weights
            else:
                scores[q, rows] += queries[q, d] * weights
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids, best first."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def search(vectors: DataFrame, is_query: str, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector",
           block_rows: int = 8_192, query_rows: int = 4_096) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query row.

    ``vectors`` holds arrays of integers, read as zero beyond their end; rows with
    a null id, array or component take no part.  Rows for which the SQL condition
    ``is_query`` holds ask, and every row with another id answers.  Returns
    ``query_id``, ``rank`` (from 1), ``id_column`` and ``score``; equal scores go
    to the smaller id.  Rows that repeat an id are separate candidates, and
    separate queries if their vectors differ.

    Each task compares about ``query_rows`` queries with ``block_rows`` candidates,
    so its memory doesn't grow with the table, and only winners are shuffled on.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v"), F.expr(is_query).alias("asks")).where(
        "id is not null and v is not null and not exists(v, x -> x is null)")
    queries = rows.where("asks").select("id", "v").distinct()
    blocks, query_blocks = max(1, -(-rows.count() // block_rows)), max(1, -(-queries.count() // query_rows))

    def dealt(df: DataFrame, own: int, other: int, asks: bool) -> DataFrame:
        """Each row in a block of its own side, once for every block of the other."""
        mine, theirs = ("q", "c") if asks else ("c", "q")
        return df.select("id", "v", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("id", "v"), F.lit(own)).alias(mine),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(theirs)).select(
                             "id", "v", "asks", "q", "c")

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        asking, given = f[f["asks"]], f[~f["asks"]]
        ids, found = given["id"].to_numpy(), []
        candidates = _matrix(given["v"])
        for at in range(0, len(asking), 64):
            part = asking.iloc[at:at + 64]
            for query, v, scores in zip(part["id"], part["v"], _scores(_matrix(part["v"]), candidates), strict=True):
                others = np.flatnonzero(ids != query)
                best = others[_best(scores[others], ids[others], k)]
                found.append(pd.DataFrame({"query_id": query, "of": hash(tuple(v)), "id": ids[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "of": [], "id": [], "score": []}, dtype="int64")

    winners = dealt(rows, blocks, query_blocks, False).unionByName(dealt(queries, query_blocks, blocks, True)).groupBy(
        "q", "c").applyInPandas(compare, "query_id long, of long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "of").orderBy(F.desc("score"), "id"))
    return winners.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
