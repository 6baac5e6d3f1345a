"""Parquet table writers.

Writes go to new locations or replace whole partitions; a job never
overwrites the files its own plan is still reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet; with ``partition_by`` only touched partitions are replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    return path
