"""Position ingest jobs: raw snapshots to validated, enriched flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofuel.functions import units
from aerofuel.operators import dims, enrich, ingest
from aerofuel.schemas import INGEST_COLUMNS, RAW_POSITION
from aerofuel.sinks.tables import write_table
from aerofuel.sources.tables import (AIRCRAFT_TYPES, AIRLINES, AIRPORTS, POSITION_REPORTS, SUPPORTED_TYPES,
                                     read_table, table_path)


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed position snapshots read with the declared nested schema."""
    return spark.read.schema(RAW_POSITION).parquet(table_path(data_dir, POSITION_REPORTS))


class Dimensions:
    """The static lookup tables of the ingest, read once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.airports = read_table(spark, data_dir, AIRPORTS)
        self.airlines = read_table(spark, data_dir, AIRLINES)
        self.aircraft_types = read_table(spark, data_dir, AIRCRAFT_TYPES)
        self.supported_types = read_table(spark, data_dir, SUPPORTED_TYPES)


def enrich_positions(raw: DataFrame, d: Dimensions) -> tuple[DataFrame, DataFrame]:
    """(enriched, rejected) records of raw snapshots; works on batch and streaming input.

    Kept: rows with data, not a placeholder flight, a supported type and a
    positive altitude whose required fields are all present.  Rows passing
    the business filters but missing required fields go to ``rejected`` with
    the sorted list of missing fields, so one bad record never stops a batch.
    """
    rows = raw.where(ingest.has_data(raw) & ingest.not_placeholder(raw) & ingest.positive_altitude())
    rows = ingest.supported_type(rows, d.supported_types)
    valid = ingest.all_required_present()
    rejected = (rows.where(~valid)
                .select("fetched_at", F.col("flight.iataNumber").alias("flight_id"),
                        F.col("system.updated").alias("current_flight_time"),
                        ingest.missing_fields(rows).alias("missing_fields"),
                        F.lit("missing required fields").alias("reason")))
    flat = ingest.with_derived(ingest.flatten(rows.where(valid)))
    out = enrich.with_airports(enrich.with_airline(enrich.with_aircraft(flat, d.aircraft_types), d.airlines),
                               d.airports)
    return out.select(*INGEST_COLUMNS), rejected


def position_ingest_batch(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validated, enriched flight records of all landed snapshots.

    With ``output`` the records are written to ``<output>/flights`` and the
    rejected rows with their missing fields to ``<output>/rejected``.
    """
    records, rejected = enrich_positions(read_positions(spark, data_dir), Dimensions(spark, data_dir))
    if output:
        write_table(rejected, f"{output}/rejected")
        write_table(records, f"{output}/flights")
        return spark.read.parquet(f"{output}/flights")
    return records


def flatten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty flat columns of every raw record with data (no filtering)."""
    raw = read_positions(spark, data_dir)
    return ingest.flatten(raw.where(ingest.has_data(raw)))


def drop_placeholder_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows except placeholder flights numbered 'XXF'."""
    raw = read_positions(spark, data_dir)
    return raw.where(ingest.not_placeholder(raw))


def supported_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose aircraft type the performance model supports."""
    return ingest.supported_type(read_positions(spark, data_dir), read_table(spark, data_dir, SUPPORTED_TYPES))


def positive_altitude_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a positive altitude."""
    return read_positions(spark, data_dir).where(ingest.positive_altitude())


def record_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Required-field check of every raw row; rejected rows optionally written out."""
    checked = ingest.validate(read_positions(spark, data_dir))
    out = checked.select("fetched_at", F.col("flight.iataNumber").alias("flight_id"),
                         F.col("system.updated").alias("current_flight_time"), "is_valid", "missing_fields")
    if quarantine:
        write_table(out.where(~F.col("is_valid")), quarantine)
    return out


def flight_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight level label of rows with a positive altitude."""
    raw = read_positions(spark, data_dir).where(ingest.positive_altitude())
    return raw.select(F.col("flight.iataNumber").alias("flight_id"), F.col("system.updated").alias("current_flight_time"),
                      F.col("geography.altitude").alias("altitude"),
                      units.flight_level(F.col("geography.altitude")).alias("flight_level"))


def true_airspeed(spark: SparkSession, data_dir: str) -> DataFrame:
    """True airspeed of rows with both speed components."""
    raw = read_positions(spark, data_dir)
    h, v = F.col("speed.horizontal"), F.col("speed.vspeed")
    return raw.where(h.isNotNull() & v.isNotNull()).select(
        F.col("flight.iataNumber").alias("flight_id"), F.col("system.updated").alias("current_flight_time"),
        units.true_airspeed(h, v).alias("true_airspeed_ms"))


def _flat_with_data(spark, data_dir):
    raw = read_positions(spark, data_dir)
    return ingest.flatten(raw.where(ingest.has_data(raw)))


def aircraft_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft weights, engine class and count by exact type code."""
    flat = _flat_with_data(spark, data_dir).select("flight_id", "current_flight_time", "aircraft_icao_code")
    return enrich.with_aircraft(flat, read_table(spark, data_dir, AIRCRAFT_TYPES))


def airline_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline name by IATA code first, ICAO second."""
    flat = _flat_with_data(spark, data_dir).select("flight_id", "current_flight_time",
                                                   "airline_iata_code", "airline_icao_code")
    return enrich.with_airline(flat, read_table(spark, data_dir, AIRLINES)).select(
        "flight_id", "current_flight_time", "airline_name")


_AIRPORT_CODES = ["departure_airport_icao", "departure_airport_iata", "arrival_airport_icao", "arrival_airport_iata"]


def airport_coordinates_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and arrival airport coordinates, ICAO first, IATA second."""
    flat = _flat_with_data(spark, data_dir).select("flight_id", "current_flight_time", *_AIRPORT_CODES)
    out = enrich.with_airports(flat, read_table(spark, data_dir, AIRPORTS), coordinates=True, places=False)
    return out.select("flight_id", "current_flight_time", "departure_airport_lat", "departure_airport_long",
                      "arrival_airport_lat", "arrival_airport_long")


def airport_place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and arrival city and country plus the route label."""
    flat = _flat_with_data(spark, data_dir).select("flight_id", "current_flight_time", *_AIRPORT_CODES)
    out = enrich.with_airports(flat, read_table(spark, data_dir, AIRPORTS), coordinates=False, places=True)
    return out.select("flight_id", "current_flight_time", "departure_city", "departure_country",
                      "arrival_city", "arrival_country", "route")


def first_match_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport file reduced to one row per (kind, code), first row in file order."""
    airports = read_table(spark, data_dir, AIRPORTS)
    out = dims.stacked_first_match(airports, {"ICAO": "ICAO", "IATA": "IATA"},
                                   ["Latitude", "Longitude", "City", "Country"], with_count=True)
    return out.select("kind", "code", "row_ix", F.col("Latitude").alias("latitude"),
                      F.col("Longitude").alias("longitude"), F.col("City").alias("city"),
                      F.col("Country").alias("country"), "n_rows")
