"""The stored history of the feature table.

All versions of a key lie in one event date, as the event time is part of the
key.  Taking in records rewrites only the dates that they touch, into a new
folder.  A marker written last makes these dates current, so a take-in that fails
changes nothing and can be run again.  One job at a time writes a history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.functions.timecols import utc_day
from aerofuel.operators import history
from aerofuel.schemas import FEATURE_SCHEMA
from aerofuel.sources.tables import folder_names, read_log

CURRENT = "take_in int, event_date date"
STORED = T.StructType([
    *FEATURE_SCHEMA.fields, T.StructField("version_no", T.IntegerType()), T.StructField("valid_from", T.LongType()),
    T.StructField("valid_to", T.LongType()), T.StructField("recorded_at", T.TimestampType()), T.StructField("take_in", T.IntegerType()),
    T.StructField("event_date", T.DateType())])


def _event_date():
    # Rows without an event time need a folder too; their date serves for storage only.
    return F.coalesce(utc_day(F.col("current_flight_time")), F.lit("1970-01-01").cast("date"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """Versions in force, with their folder's date: for each date those of its latest take-in."""
    rows = read_log(spark, f"{path}/versions", STORED)
    if not folder_names(spark, f"{path}/current"):
        return rows.where(F.lit(False))
    current = spark.read.schema(CURRENT).json(f"{path}/current").groupBy("event_date").agg(F.max("take_in").alias("take_in"))
    return rows.join(current, ["event_date", "take_in"], "left_semi")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions that the history at ``path`` holds."""
    return _stored(spark, path).select(*history.VERSION_COLUMNS)


def take_in(records: DataFrame, path: str) -> None:
    """Add records (``msg_offset``, ``msg_ts`` and the feature columns) to the history at ``path``."""
    spark = records.sparkSession
    number = 1 + max([int(n.partition("=")[2]) for n in folder_names(spark, f"{path}/versions") if n.startswith("take_in=")], default=-1)
    touched = records.select(_event_date().alias("event_date")).distinct()
    before = _stored(spark, path).join(touched, "event_date", "left_semi")
    target = f"{path}/versions/take_in={number}"
    (history.extend(before, records).withColumn("event_date", _event_date())
     .write.partitionBy("event_date").parquet(target))
    written = spark.read.schema(STORED).parquet(target).select(F.lit(number).alias("take_in"), "event_date").distinct()
    written.coalesce(1).write.mode("append").json(f"{path}/current")
