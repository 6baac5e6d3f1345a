"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofuel.session import fresh_dir


def saved(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: later steps, and tasks that rerun after a lost executor,
    read the files instead of computing the rows again.  Parquet holds many rows
    of a file in memory at once; rows of megabytes need a small ``rows_per_file``
    (0: no limit).
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(id_column: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % modulus


def runs(texts: list, most_chars: int = 1_000_000) -> Iterator[tuple[int, list]]:
    """Consecutive texts (or bytes) of about ``most_chars`` characters together, with the position of the first.

    Arrow batches are bounded by rows only; work on their texts goes by these.
    """
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= most_chars:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def new_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
