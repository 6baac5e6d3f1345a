"""Archive of raw position snapshots: each position fix once, with its first and last sighting.

Polls repeat fixes that have not changed, so most landed records are copies.
Every micro-batch reduces its records to distinct fixes with their sightings and
writes these under its own number, partitioned by event date; a replay after a
failure replaces what it left.  Reading merges the sightings of all batches, so
the order in which files land doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerofuel.functions.timecols import utc_day
from aerofuel.operators import ingest
from aerofuel.schemas import FLAT_COLUMNS, FLAT_FIELDS, RAW_POSITION
from aerofuel.sources.tables import read_log
from aerofuel.streaming.common import batch_path, batches_before, with_trigger

UNREADABLE = "_unreadable"
# The time of the poll is read as text, because feeds write it with different precisions.
SNAPSHOT = T.StructType([T.StructField("fetched_at", T.StringType()), *[f for f in RAW_POSITION if f.name != "fetched_at"],
                         T.StructField(UNREADABLE, T.StringType())])
FIXES = T.StructType([
    *[T.StructField(name, kind) for name, _, kind in FLAT_FIELDS], T.StructField("isGround", T.BooleanType()),
    T.StructField("flight_status", T.StringType()), T.StructField("first_fetched_at", T.TimestampType()),
    T.StructField("last_fetched_at", T.TimestampType()), T.StructField("n_reports", T.LongType()),
    T.StructField("batch_id", T.IntegerType()), T.StructField("event_date", T.DateType())])


def snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed snapshot files as a stream: on each line the array of records of a poll, or an error object."""
    reader = spark.readStream.schema(SNAPSHOT).option("columnNameOfCorruptRecord", UNREADABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(path)


def _merged(fixes: DataFrame) -> DataFrame:
    """One row for each distinct fix; nulls count as equal."""
    return fixes.groupBy(*FLAT_COLUMNS).agg(F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"),
                                            F.sum("n_reports").alias("n_reports"))


def write_batch(records: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add one micro-batch of snapshot records; lines that can't be read go to ``<out_dir>/rejected``."""
    records = records.persist()
    try:
        seen = F.col("fetched_at").cast("timestamp")
        flat = ingest.flatten(records.where(ingest.has_data(records)), seen.alias("first_fetched_at"), seen.alias("last_fetched_at"),
                              F.lit(1).alias("n_reports"))
        fixes = _merged(flat)
        (fixes.withColumn("event_date", utc_day(F.col("current_flight_time")))
         .write.mode("overwrite").partitionBy("event_date").parquet(batch_path(f"{out_dir}/fixes", batch_id)))
        (records.where(F.col(UNREADABLE).isNotNull()).select(F.col(UNREADABLE).alias("line"))
         .write.mode("overwrite").parquet(batch_path(f"{out_dir}/rejected", batch_id)))
    finally:
        records.unpersist()


def start(snapshots: DataFrame, out_dir: str, checkpoint_dir: str, trigger: str | None = "60 seconds") -> StreamingQuery:
    """Start the archive over a stream of snapshot records."""
    before = batches_before(snapshots.sparkSession, out_dir, checkpoint_dir, "fixes")
    writer = (snapshots.writeStream.foreachBatch(lambda df, bid: write_batch(df, before + bid, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_archive(spark: SparkSession, out_dir: str, from_date: str | None = None, to_date: str | None = None) -> DataFrame:
    """The archived fixes, of event dates from ``from_date`` to before ``to_date`` if given."""
    fixes = read_log(spark, f"{out_dir}/fixes", FIXES)
    if from_date:
        fixes = fixes.where(F.col("event_date") >= F.lit(from_date).cast("date"))
    if to_date:
        fixes = fixes.where(F.col("event_date") < F.lit(to_date).cast("date"))
    return _merged(fixes)
