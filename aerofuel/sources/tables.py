"""Landed Parquet tables and raw files.

Tables live as ``<data_dir>/<name>.parquet``.  Readers only declare where
data is; projections and filters applied later are pushed into the Parquet
scan by Catalyst, so callers never read more columns than they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.schemas import RAW_POSITION

POSITION_REPORTS = "position_reports"
FLIGHT_FEATURES = "flight_features"
ENRICHED_MESSAGES = "enriched_messages"
AIRPORTS = "airports"
AIRLINES = "airlines"
AIRCRAFT_TYPES = "aircraft_types"
SUPPORTED_TYPES = "supported_types"
TYPE_FALLBACKS = "type_fallbacks"
AIRCRAFT_ENGINES = "aircraft_engines"
ENGINES = "engines"
MODEL_VERSIONS = "model_versions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder on any file system that Spark reads; none if there is no such folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has written to a folder so far; no rows if it has not written yet."""
    return spark.read.schema(schema).parquet(path) if folder_names(spark, path) else spark.createDataFrame([], schema)


def read_snapshot_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw position snapshot files: JSON arrays of nested records.

    Read with the declared nested schema; a "no data" object parses into a
    row whose ``system.updated`` is null and is dropped by the ingest.
    """
    schema = T.StructType([f for f in RAW_POSITION.fields if f.name != "fetched_at"])
    return (spark.read.schema(schema).option("multiLine", True).json(path)
            .withColumn("fetched_at", F.lit(None).cast("timestamp")))


AIRPORT_CSV = T.StructType([
    T.StructField("IATA", T.StringType()), T.StructField("ICAO", T.StringType()),
    T.StructField("Latitude", T.DoubleType()), T.StructField("Longitude", T.DoubleType()),
    T.StructField("City", T.StringType()), T.StructField("Country", T.StringType()),
])
AIRLINE_CSV = T.StructType([
    T.StructField("IATA", T.StringType()), T.StructField("ICAO", T.StringType()),
    T.StructField("Name", T.StringType()),
])
AIRCRAFT_CSV = T.StructType([
    T.StructField("ICAO_Code", T.StringType()), T.StructField("Physical_Class_Engine", T.StringType()),
    T.StructField("Num_Engines", T.DoubleType()), T.StructField("MTOW_lb", T.DoubleType()),
    T.StructField("MALW_lb", T.DoubleType()),
])


def read_dimension_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A dimension file exported as CSV with a header, plus ``row_ix`` in file order.

    Lookups take the first matching row in file order, so the position of a
    row is kept as ``row_ix``: ids grow with the split index and the row's
    place inside the split, and the splits of a file are ordered by offset.
    Empty fields read as null, like the missing codes they stand for.
    """
    df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.select(F.monotonically_increasing_id().alias("row_ix"), *df.columns)
