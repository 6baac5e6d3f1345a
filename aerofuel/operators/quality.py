"""Data-quality and profiling operators (single distributed passes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)


def _missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count, n_rows); NaN counts as missing in floating columns."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("null_count"))
                      for i, c in enumerate(df.columns)])
    return wide.select(F.inline(pairs), F.col("_n").alias("n_rows"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


_MOMENTS_SCHEMA = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"


def _pair_moments(shift, k):
    """Per-partition pairwise-complete moments of k shifted columns, via matrix products."""
    import numpy as np
    import pandas as pd

    def run(batches):
        n = np.zeros((k, k)); sx = np.zeros((k, k)); sxx = np.zeros((k, k)); sxy = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shift
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m          # sx[a, b]: sum of column a over rows where a and b are present
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        iu, ju = np.triu_indices(k)
        yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju],
                            "sx": sx[iu, ju], "sy": sx[ju, iu], "sxx": sxx[iu, ju], "syy": sxx[ju, iu],
                            "sxy": sxy[iu, ju]})
    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair of numeric columns.

    Pairwise complete: each pair uses the rows where both values are present
    and not NaN; null with fewer than two such rows or zero variance.  Every
    task reduces its rows to k x k moment matrices with a few matrix
    products (columns shifted by their minimum for conditioning); the
    per-task matrices are summed by one small aggregation.  (b, a) mirrors
    (a, b).
    """
    cols = list(cols or numeric_columns(df))
    k = len(cols)
    clean = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    import numpy as np
    mins = clean.agg(*[F.min(c).alias(c) for c in cols]).first()
    shift = np.array([0.0 if mins[c] is None else float(mins[c]) for c in cols])
    parts = clean.mapInPandas(_pair_moments(shift, k), _MOMENTS_SCHEMA)
    t = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    tiny_x = vx <= F.lit(1e-13) * n * F.col("sxx")
    tiny_y = vy <= F.lit(1e-13) * n * F.col("syy")
    r = F.when((n >= 2) & ~tiny_x & ~tiny_y,
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / F.sqrt(vx * vy))))
    r = F.when(F.col("i") == F.col("j"), F.when((n >= 2) & ~tiny_x, F.lit(1.0))).otherwise(r)
    pairs = t.select("i", "j", r.alias("corr"))
    both = pairs.unionByName(pairs.where("i <> j").select(F.col("j").alias("i"), F.col("i").alias("j"), "corr"))
    names = F.array(*[F.lit(c) for c in cols])
    return both.select(names[F.col("i")].alias("col_a"), names[F.col("j")].alias("col_b"), "corr")


def row_hashes(df: DataFrame):
    """Two independent 64-bit hashes of each row's full content (nulls kept explicit)."""
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return F.xxhash64(text), F.xxhash64(F.lit("aerofuel-row"), text)


def fingerprint(df: DataFrame) -> DataFrame:
    """(n_rows, fingerprint): an order-insensitive digest of the multiset of rows.

    Each row hashes to two 64-bit values; their exact sums (as decimals, so
    repeats add up instead of cancelling) and the row count are digested
    with SHA-256.  Independent of order and file layout; any changed value
    or repeated row changes it except with negligible probability.
    """
    h1, h2 = row_hashes(df)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum(h1.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("s1"),
                 F.coalesce(F.sum(h2.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("s2"))
    text = F.concat_ws(":", F.col("n_rows").cast("string"), F.col("s1").cast("string"), F.col("s2").cast("string"))
    return agg.select("n_rows", F.sha2(text, 256).alias("fingerprint"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_columns) of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PLACEHOLDER_CODES = ["NA", "\\N"]  # texts standing for "no code" in the dimension files


def code_quality(df: DataFrame, table_name: str, code_col: str) -> DataFrame:
    """Missing, placeholder and shadowed codes of one dimension code column.

    A row is shadowed when its (non-missing) code already occurs on a row
    with a lower row_ix, so it can never win a first-match lookup.
    """
    code = F.col(code_col)
    missing = code.isNull() | (F.trim(code) == "")
    per_code = (df.where(~missing).groupBy(code_col).agg(F.count(F.lit(1)).alias("n")))
    shadowed = per_code.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).scalar()
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(missing).alias("n_missing"),
                    F.count_if(code.isin(PLACEHOLDER_CODES)).alias("n_placeholder"))
    return counts.select(
        F.lit(table_name).alias("table_name"), F.lit(code_col).alias("code_column"),
        "n_rows", "n_missing", "n_placeholder", shadowed.cast("long").alias("n_shadowed"))
