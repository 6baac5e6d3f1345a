"""Keyed, idempotent feature-table sink fed by the enriched-record stream.

Each micro-batch is decoded, undecodable messages are quarantined, messages
lacking a key field are dropped, and the latest usable message per key is
appended to the table's log under ``batch_id=<n>`` (partitioned by event
date).  A replayed batch overwrites its own folder, so replays and restarts
from the checkpoint neither lose nor duplicate rows.  The table is read as
the latest row per five-column key over the log (highest message offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerofuel.functions.timecols import utc_day
from aerofuel.operators import messages as msg
from aerofuel.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, KEY_COLUMNS
from aerofuel.sources.tables import folder_names, read_log
from aerofuel.streaming.common import batch_path, batches_before, with_trigger

VIEW_SCHEMA = "view string, table string, version int"
# Declared, because a log in which no message was usable has no file to infer it from.
LOG_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()), *FEATURE_SCHEMA.fields,
                           T.StructField("batch_id", T.IntegerType()), T.StructField("event_date", T.DateType())])
ONLINE_SCHEMA = T.StructType([f for f in LOG_SCHEMA if f.name != "event_date"])


def write_batch(batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str, online: bool = False) -> None:
    """Quarantine, de-duplicate and append one micro-batch of raw messages.

    With ``online`` the latest record of each flight in the batch is also
    appended to the online copy (read as latest per flight).
    """
    decoded = msg.decode(batch).persist()
    try:
        msg.quarantine(decoded).write.mode("overwrite").parquet(batch_path(quarantine_dir, batch_id))
        latest = latest_with_offset(msg.usable_records(decoded)).persist()
        (latest.withColumn("event_date", utc_day(F.col("current_flight_time")))
         .write.mode("overwrite").partitionBy("event_date").parquet(batch_path(f"{table_dir}/log", batch_id)))
        if online:
            latest_flight_rows(latest).write.mode("overwrite").parquet(batch_path(f"{table_dir}/online", batch_id))
        latest.unpersist()
    finally:
        decoded.unpersist()


def latest_flight_rows(records: DataFrame) -> DataFrame:
    """Latest record per flight id (time, then latitude, longitude, flight level as text, then offset)."""
    order = F.struct("current_flight_time", "latitude", "longitude", "flight_level", "msg_offset")
    payload = F.struct(F.col("msg_offset"), *[F.col(c) for c in FEATURE_COLUMNS])
    return (records.groupBy("flight_id").agg(F.max_by(payload, order).alias("_r"))
            .select("_r.msg_offset", *[F.col(f"_r.{c}").alias(c) for c in FEATURE_COLUMNS]))


def read_online(spark: SparkSession, table_dir: str) -> DataFrame:
    """The online copy: the latest record of every flight id seen by the sink."""
    log = read_log(spark, f"{table_dir}/online", ONLINE_SCHEMA).select("msg_offset", *FEATURE_COLUMNS)
    return latest_flight_rows(log).select(*FEATURE_COLUMNS)


def latest_with_offset(records: DataFrame) -> DataFrame:
    """Latest record per key, keeping ``msg_offset`` for later merges."""
    payload = F.struct(F.col("msg_offset"), *[F.col(c) for c in FEATURE_COLUMNS])
    return (records.groupBy(*KEY_COLUMNS).agg(F.max_by(payload, F.col("msg_offset")).alias("_r"))
            .select("_r.msg_offset", *[F.col(f"_r.{c}").alias(c) for c in FEATURE_COLUMNS]))


def start(messages: DataFrame, table_dir: str, checkpoint_dir: str, quarantine_dir: str,
          trigger: str | None = "60 seconds", online: bool = False) -> StreamingQuery:
    """Start the sink over a streaming DataFrame of raw messages."""
    spark = messages.sparkSession
    before = batches_before(spark, table_dir, checkpoint_dir, "log", _compacted_upto(spark, table_dir))
    observed = messages.observe("feature_sink_input", F.count(F.lit(1)).alias("messages"))
    writer = (observed.writeStream
              .foreachBatch(lambda df, bid: write_batch(df, before + bid, table_dir, quarantine_dir, online))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def _compacted_upto(spark: SparkSession, table_dir: str) -> int | None:
    """Last batch folded into the compacted base, from the commit marker table (None if never compacted)."""
    try:
        row = spark.read.json(f"{table_dir}/_compacted").agg(F.max("upto").alias("upto")).first()
    except Exception:
        return None
    return None if row is None or row["upto"] is None else int(row["upto"])


def _rows_with_offset(spark: SparkSession, table_dir: str) -> DataFrame:
    cols = ["msg_offset", *FEATURE_COLUMNS]
    upto = _compacted_upto(spark, table_dir)
    log = read_log(spark, f"{table_dir}/log", LOG_SCHEMA)
    if upto is None:
        return log.select(*cols)
    base = spark.read.parquet(f"{table_dir}/base/upto={upto}").select(*cols)
    return base.unionByName(log.where(F.col("batch_id") > upto).select(*cols))


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feature table: latest row per key over the compacted base and the batches after it."""
    return msg.latest_by_key(_rows_with_offset(spark, table_dir))


def compact(spark: SparkSession, table_dir: str, upto_batch: int) -> int:
    """Fold the log up to ``upto_batch`` into a compacted base, so reads stop scanning old batches.

    The base is written to a new folder first and committed by appending a
    marker row afterwards; readers switch only once the marker exists, and
    a failed compaction leaves the previous state readable.  The stream
    keeps appending to the log meanwhile (it only writes later batches).
    """
    upto = _compacted_upto(spark, table_dir)
    if upto is not None and upto >= upto_batch:
        return upto
    log = spark.read.parquet(f"{table_dir}/log")
    cols = ["msg_offset", *FEATURE_COLUMNS]
    parts = log.where(F.col("batch_id") <= upto_batch).select(*cols)
    if upto is not None:
        parts = (spark.read.parquet(f"{table_dir}/base/upto={upto}").select(*cols)
                 .unionByName(log.where((F.col("batch_id") > upto) & (F.col("batch_id") <= upto_batch)).select(*cols)))
    latest = latest_with_offset(parts)
    (latest.withColumn("event_date", utc_day(F.col("current_flight_time")))
     .write.mode("overwrite").partitionBy("event_date").parquet(f"{table_dir}/base/upto={upto_batch}"))
    spark.createDataFrame([(int(upto_batch),)], "upto long").coalesce(1).write.mode("append").json(
        f"{table_dir}/_compacted")
    return upto_batch


def register_view(spark: SparkSession, table_dir: str, view_name: str, version: int = 1, catalogue_dir: str | None = None) -> None:
    """Enter the view in the catalogue of views, or check the entry that is there.

    The catalogue lies outside the tables, by default in ``_views`` beside them.  An
    entry for another table or version raises ``ValueError``.
    """
    path = f"{catalogue_dir or table_dir.rstrip('/').rpartition('/')[0] + '/_views'}/{view_name}"
    if not folder_names(spark, path):
        spark.createDataFrame([(view_name, table_dir, int(version))], VIEW_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)
    entry = spark.read.schema(VIEW_SCHEMA).json(path).first()
    if entry["table"] != table_dir or entry["version"] != int(version):
        raise ValueError(f"view {view_name!r} points at {entry['table']} v{entry['version']}, not {table_dir} v{version}")


def ensure_view(spark: SparkSession, table_dir: str, view_name: str, version: int = 1,
                catalogue_dir: str | None = None) -> DataFrame:
    """Create the named view over the table, or check an existing one (see ``register_view``)."""
    register_view(spark, table_dir, view_name, version, catalogue_dir)
    df = read_table(spark, table_dir)
    df.createOrReplaceTempView(view_name)
    return df
