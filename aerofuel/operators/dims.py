"""Dimension lookups with first-match semantics.

The dimension files may repeat a code; a lookup takes the row that comes
first in file order (lowest ``row_ix``).  Each dimension is therefore
reduced once to one row per code with ``min_by`` and then joined.  The
reduced dimensions are small and of bounded size (codes of airports,
airlines and aircraft types); they are broadcast only after their size is
checked against a limit, otherwise Spark plans a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_CODES = ["", "NA"]  # dimension codes that never match (read as missing)
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024
BROADCAST_ROW_LIMIT = 2_000_000


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (from file sizes; no job is run)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT,
                    max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its size is known to be small.

    The planner's estimate (bounded by the files read) decides without a
    job; when it is unknown or too large the rows are counted, and beyond
    ``max_rows`` no hint is given so Spark plans a shuffle join.
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return F.broadcast(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def usable_code(col: str):
    c = F.col(col)
    return c.isNotNull() & ~c.isin(MISSING_CODES)


def first_match(dim: DataFrame, code_col: str, value_cols: Sequence[str], kind: str | None = None,
                with_count: bool = False) -> DataFrame:
    """One row per usable code: values from the lowest-row_ix row carrying it."""
    payload = F.struct(F.col("row_ix"), *[F.col(c) for c in value_cols])
    aggs = [F.min_by(payload, F.col("row_ix")).alias("_v")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    out = (dim.where(usable_code(code_col)).groupBy(F.col(code_col).alias("code")).agg(*aggs)
           .select("code", "_v.*", *(["n_rows"] if with_count else [])))
    if kind is not None:
        out = out.withColumn("kind", F.lit(kind))
    return out


def stacked_first_match(dim: DataFrame, code_cols: dict[str, str], value_cols: Sequence[str],
                        with_count: bool = False) -> DataFrame:
    """First-match rows for several code columns stacked as (kind, code, ...)."""
    parts = [first_match(dim, col, value_cols, kind, with_count) for kind, col in code_cols.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_kind(primary: str, secondary: str, primary_kind: str, secondary_kind: str):
    """(kind, code) to look up: the primary code when present and non-empty, else the secondary.

    A present but unknown primary code does not fall back to the secondary.
    """
    p = F.col(primary)
    use_primary = p.isNotNull() & (p != F.lit(""))
    kind = F.when(use_primary, F.lit(primary_kind)).otherwise(F.lit(secondary_kind))
    code = F.when(use_primary, p).otherwise(F.col(secondary))
    return kind, code
