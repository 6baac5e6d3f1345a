"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofuel.llm.common import saved


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest_neighbour(both).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges run from large to small."""
    least = _smallest_neighbour(edges)
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).where("a != b").distinct()


def connected_components(edges: DataFrame, save: Callable[[DataFrame, str], DataFrame] = saved) -> DataFrame:
    """Components of an undirected graph given as long columns ``a`` and ``b``.

    Returns ``node`` and ``component`` (the smallest node reachable) for every
    node of an edge that isn't itself the smallest of its component; other
    nodes stand for themselves.  Repeated edges and loops are allowed.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which
    need O(log^2 n) passes; each pass groups and joins edges only, and its
    result is written out, so nothing about the graph reaches the driver but
    a count and a checksum.  ``save`` writes and rereads a table.
    """
    now = save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct(), "edges")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        now = save(_small_star(_large_star(now)), "edges")
