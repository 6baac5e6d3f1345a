"""Declared schemas and column groups.

Every source is read with an explicit schema; nothing is inferred.  Column
names follow the enriched flight record (lower case, snake style).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()

# Raw position snapshot record as landed from the position feed.
RAW_POSITION = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("system", T.StructType([T.StructField("updated", L)])),
    T.StructField("departure", T.StructType([T.StructField("iataCode", S), T.StructField("icaoCode", S)])),
    T.StructField("arrival", T.StructType([T.StructField("iataCode", S), T.StructField("icaoCode", S)])),
    T.StructField("aircraft", T.StructType([T.StructField("iataCode", S), T.StructField("icaoCode", S),
                                            T.StructField("regNumber", S)])),
    T.StructField("airline", T.StructType([T.StructField("iataCode", S), T.StructField("icaoCode", S)])),
    T.StructField("flight", T.StructType([T.StructField("iataNumber", S), T.StructField("icaoNumber", S),
                                          T.StructField("number", S)])),
    T.StructField("geography", T.StructType([T.StructField("altitude", D), T.StructField("direction", D),
                                             T.StructField("latitude", D), T.StructField("longitude", D)])),
    T.StructField("speed", T.StructType([T.StructField("horizontal", D), T.StructField("isGround", I),
                                         T.StructField("vspeed", D)])),
    T.StructField("status", S),
    T.StructField("error", S),
    T.StructField("success", B),
])

# Flat columns of a position record: (name, source path, type).
FLAT_FIELDS = [
    ("current_flight_time", "system.updated", L),
    ("departure_airport_icao", "departure.icaoCode", S),
    ("departure_airport_iata", "departure.iataCode", S),
    ("arrival_airport_icao", "arrival.icaoCode", S),
    ("arrival_airport_iata", "arrival.iataCode", S),
    ("airline_icao_code", "airline.icaoCode", S),
    ("airline_iata_code", "airline.iataCode", S),
    ("aircraft_icao_code", "aircraft.icaoCode", S),
    ("aircraft_iata_code", "aircraft.iataCode", S),
    ("flight_number", "flight.number", S),
    ("flight_id", "flight.iataNumber", S),
    ("flight_icao_number", "flight.icaoNumber", S),
    ("altitude", "geography.altitude", D),
    ("latitude", "geography.latitude", D),
    ("longitude", "geography.longitude", D),
    ("direction", "geography.direction", D),
    ("horizontal_speed", "speed.horizontal", D),
    ("vertical_speed", "speed.vspeed", D),
]
FLAT_COLUMNS = [n for n, _, _ in FLAT_FIELDS] + ["isGround", "flight_status"]

# Required fields of a valid flight record (dotted raw paths).
REQUIRED_RAW_FIELDS = [
    "system.updated",
    "departure.iataCode", "departure.icaoCode",
    "arrival.iataCode", "arrival.icaoCode",
    "airline.iataCode", "airline.icaoCode",
    "aircraft.iataCode", "aircraft.icaoCode",
    "flight.iataNumber", "flight.icaoNumber", "flight.number",
    "geography.altitude", "geography.direction", "geography.latitude", "geography.longitude",
    "speed.horizontal", "speed.vspeed", "speed.isGround",
    "status",
]

# Output of the position ingest (flat copies + derived + lookups).
INGEST_COLUMNS = FLAT_COLUMNS + [
    "true_airspeed_ms", "flight_level",
    "aircraft_mtow_kg", "aircraft_malw_kg", "aircraft_engine_class", "aircraft_num_engines",
    "airline_name",
    "departure_airport_lat", "departure_airport_long", "arrival_airport_lat", "arrival_airport_long",
    "departure_city", "departure_country", "arrival_city", "arrival_country", "route",
]

# The enriched flight record / feature-table row: 55 columns in table order.
FEATURE_FIELDS = [
    ("aircraft_iata_code", S), ("aircraft_icao_code", S), ("aircraft_mtow_kg", D), ("aircraft_malw_kg", D),
    ("aircraft_engine_class", S), ("aircraft_num_engines", I), ("airline_iata_code", S),
    ("airline_icao_code", S), ("airline_name", S), ("altitude", D), ("flight_level", S),
    ("arrival_airport_iata", S), ("arrival_airport_icao", S), ("arrival_city", S),
    ("current_flight_time", L), ("departure_airport_iata", S), ("departure_airport_icao", S),
    ("departure_city", S), ("direction", D), ("flight_icao_number", S), ("flight_number", S),
    ("flight_id", S), ("flight_status", S), ("horizontal_speed", D), ("isground", B),
    ("latitude", S), ("longitude", S), ("vertical_speed", D), ("true_airspeed_ms", D),
    ("departure_country", S), ("arrival_country", S), ("route", S), ("departure_airport_lat", D),
    ("departure_airport_long", D), ("arrival_airport_lat", D), ("arrival_airport_long", D),
    ("engine_type", S), ("bypass_ratio", D), ("cruise_thrust", D), ("cruise_sfc", D),
    ("ei_nox_to", D), ("ei_nox_co", D), ("ei_nox_app", D), ("ei_nox_idl", D),
    ("ei_co_to", D), ("ei_co_co", D), ("ei_co_app", D), ("ei_co_idl", D),
    ("co2_flow", D), ("h2o_flow", D), ("nox_flow", D), ("co_flow", D), ("hc_flow", D),
    ("soot_flow", D), ("fuel_flow", D),
]
FEATURE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FEATURE_FIELDS])
FEATURE_COLUMNS = [n for n, _ in FEATURE_FIELDS]

# Primary key and event time of the feature table.
KEY_COLUMNS = ["flight_id", "latitude", "longitude", "current_flight_time", "flight_level"]
EVENT_TIME = "current_flight_time"

# Route-minute features used by the fuel models, in model order.
ROUTE_FEATURE_COLUMNS = [
    "route", "total_distance", "hour_of_day", "minute_of_hour", "day_of_week", "day_of_month", "month",
    "rolling_avg_distance", "rolling_avg_fuel", "rolling_sum_distance", "rolling_sum_fuel",
    "distance_last_hour", "fuel_last_hour", "distance_last_2_hours", "fuel_last_2_hours",
    "distance_last_3_hours", "fuel_last_3_hours",
]
TARGET_COLUMN = "total_fuel_consumed"

# Message log of enriched records.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", L), T.StructField("topic_partition", I), T.StructField("msg_key", S),
    T.StructField("msg_value", S), T.StructField("msg_ts", T.TimestampType()),
])
