"""Versions of keyed records: what the feature table held at any message offset.

A version holds from the offset of its message until that of the next one with
the same key.  Rows that were in the table before the first message have no
offset and come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofuel.schemas import FEATURE_COLUMNS, KEY_COLUMNS

VERSION_COLUMNS = [*FEATURE_COLUMNS, "version_no", "valid_from", "valid_to", "recorded_at"]


def as_records(table: DataFrame) -> DataFrame:
    """Rows of a feature table as records without a message."""
    return table.select(F.lit(None).cast("long").alias("msg_offset"), F.lit(None).cast("timestamp").alias("msg_ts"), *FEATURE_COLUMNS)


def versions(records: DataFrame) -> DataFrame:
    """Number the versions of each five-column key by message offset.

    A record that equals the one before it in every column is no new version;
    nulls are equal to each other, and so are NaNs.  A window over one key works
    through its records in order and holds few of them, however many there are.
    """
    # Different rows of one key without an offset can only come from a table with repeated keys.
    body = F.struct(*FEATURE_COLUMNS)
    w = Window.partitionBy(*KEY_COLUMNS).orderBy(F.col("msg_offset").asc_nulls_first(), F.when(F.col("msg_offset").isNull(), F.xxhash64(body)))
    changed = records.withColumn("_same", F.lag(body).over(w).eqNullSafe(body)).where(~F.col("_same"))
    return changed.select(*FEATURE_COLUMNS, F.row_number().over(w).alias("version_no"), F.col("msg_offset").alias("valid_from"),
                          F.lead("msg_offset").over(w).alias("valid_to"), F.col("msg_ts").alias("recorded_at"))


def extend(history: DataFrame, records: DataFrame) -> DataFrame:
    """The history with further records taken in.

    These must be later than the history's newest messages of their keys, or have
    been taken in before; the latter change nothing.
    """
    earlier = history.select(F.col("valid_from").alias("msg_offset"), F.col("recorded_at").alias("msg_ts"), *FEATURE_COLUMNS)
    return versions(earlier.unionByName(records.select("msg_offset", "msg_ts", *FEATURE_COLUMNS)))


def as_of(history: DataFrame, offset: int | None = None) -> DataFrame:
    """The feature table after the message at ``offset`` (None: after all)."""
    if offset is None:
        return history.where(F.col("valid_to").isNull()).select(*FEATURE_COLUMNS)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= offset)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > offset))).select(*FEATURE_COLUMNS)
