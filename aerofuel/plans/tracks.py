"""Flight-track jobs over the feature table: kept fixes, legs, grids, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofuel.functions.timecols import event_minute, event_ts, minute_seconds
from aerofuel.operators import route as route_ops
from aerofuel.operators import track
from aerofuel.sinks.tables import write_table
from aerofuel.sources.tables import FLIGHT_FEATURES, read_table

DEFAULT_AIRLINE = "Skarvel Air"


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLIGHT_FEATURES)


def keep_last_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last position fix of each flight in each minute."""
    kept = track.kept_fixes(_features(spark, data_dir), keep="last")
    return kept.select("flight_id", "event_minute", "current_flight_time", "latitude", "longitude", "fuel_flow")


def keep_first_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first position fix of each flight in each minute."""
    kept = track.kept_fixes(_features(spark, data_dir), keep="first")
    return kept.select("flight_id", "event_minute", "current_flight_time", "latitude", "longitude", "fuel_flow")


def leg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km between consecutive kept fixes of each flight."""
    steps = track.fix_steps(track.kept_fixes(_features(spark, data_dir)))
    return steps.select("flight_id", "event_minute", "distance_km")


def leg_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid fuel between consecutive kept fixes of each flight."""
    steps = track.fix_steps(track.kept_fixes(_features(spark, data_dir)))
    return steps.select("flight_id", "event_minute", "fuel_kg")


def route_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and fuel of kept fixes summed per (route, minute), no densifying."""
    kept = track.kept_fixes(_features(spark, data_dir), carry=("fuel_flow", "route"))
    totals = route_ops.route_minute_totals(track.fix_steps(kept))
    return totals.select("route", "event_minute", "total_distance", "total_fuel_consumed")


def flight_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last minute, minute-grid size and row count per flight id."""
    return track.flight_time_bounds(_features(spark, data_dir))


def densify_flight_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight id on a regular one-minute grid with observed row counts."""
    return track.densify_counts(_features(spark, data_dir))


FILL_STATIC = ["route", "airline_name", "engine_type", "aircraft_mtow_kg"]
INTERPOLATE_DYNAMIC = ["latitude", "longitude", "altitude", "fuel_flow"]


def forward_fill_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static per-flight attributes carried forward onto the minute grid."""
    kept = track.kept_fixes(_features(spark, data_dir), carry=FILL_STATIC)
    grid = track.minute_grid(kept, fill=FILL_STATIC)
    return grid.select("flight_id", "event_minute", *FILL_STATIC)


def interpolate_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving quantities linearly interpolated in time on the minute grid."""
    kept = track.kept_fixes(_features(spark, data_dir), carry=["altitude", "fuel_flow"])
    grid = track.minute_grid(kept, interpolate=INTERPOLATE_DYNAMIC)
    return grid.select("flight_id", "event_minute", *INTERPOLATE_DYNAMIC)


def airline_records(features: DataFrame, airline: str | None) -> DataFrame:
    """Rows of one airline, compared exactly (no trimming or case folding); None keeps all."""
    if airline is None:
        return features
    return features.where(F.col("airline_name") == F.lit(airline))


def airline_filter(spark: SparkSession, data_dir: str, airline: str = DEFAULT_AIRLINE) -> DataFrame:
    """All 55 columns of the feature rows of one airline."""
    return airline_records(_features(spark, data_dir), airline)


def route_minute_table(features: DataFrame, airline: str | None = DEFAULT_AIRLINE,
                       max_gap_minutes: float | None = None) -> DataFrame:
    """Per-route, per-minute distance and fuel of one airline's flights.

    Kept fixes (last per flight and minute) are densified to every minute
    of the flight's span; the route is carried forward, latitude, longitude
    and fuel flow are interpolated in time; consecutive grid minutes give
    haversine distance and trapezoid fuel (x 60 s), summed per route-minute.
    A flight id reused on several days is bridged across the gaps unless
    ``max_gap_minutes`` is given, which densifies each leg separately.
    """
    kept = track.kept_fixes(airline_records(features, airline), carry=("fuel_flow", "route"))
    keys = ["flight_id"]
    if max_gap_minutes is not None:
        kept = track.assign_legs(kept, max_gap_minutes).drop("leg_start")
        keys = ["flight_id", "leg_no"]
    grid = track.minute_grid(kept, fill=["route"], interpolate=["latitude", "longitude", "fuel_flow"], keys=keys)
    return route_ops.route_minute_totals(track.grid_steps(grid, keys))


def route_minute_preprocessing(spark: SparkSession, data_dir: str, airline: str = DEFAULT_AIRLINE,
                               output: str | None = None, max_gap_minutes: float | None = None) -> DataFrame:
    """Distance flown and fuel burnt per route and minute for one airline, over densified flight grids.

    This is the training input of the fuel models; with ``output`` the
    table is written there and read back.
    """
    table = route_minute_table(_features(spark, data_dir), airline, max_gap_minutes)
    table = table.select("route", "event_minute", "total_distance", "total_fuel_consumed")
    if output:
        write_table(table, output, mode="overwrite")
        return spark.read.parquet(output)
    return table


def multi_day_leg_split(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30) -> DataFrame:
    """Legs of reused flight ids, split where kept fixes are far apart in time."""
    legs = track.assign_legs(track.kept_fixes(_features(spark, data_dir)), max_gap_minutes)
    return (legs.groupBy("flight_id", "leg_no")
            .agg(F.min("minute_s").alias("lo"), F.max("minute_s").alias("hi"), F.count(F.lit(1)).alias("n_fixes"))
            .select("flight_id", "leg_no", F.timestamp_seconds("lo").alias("start_minute"),
                    F.timestamp_seconds("hi").alias("end_minute"), "n_fixes"))


def flight_leg_summary(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30) -> DataFrame:
    """Duration, distance and fuel of each flight leg."""
    kept = track.kept_fixes(_features(spark, data_dir), carry=("fuel_flow", "route"))
    legs = track.assign_legs(kept, max_gap_minutes)
    steps = track.fix_steps(legs)
    # The first fix of a leg has no step inside the leg.
    first = F.col("leg_start")
    d = F.when(first, F.lit(0.0)).otherwise(F.coalesce(F.col("distance_km"), F.lit(0.0)))
    f = F.when(first, F.lit(0.0)).otherwise(F.coalesce(F.col("fuel_kg"), F.lit(0.0)))
    return (steps.groupBy("flight_id", "leg_no")
            .agg(F.min_by("route", "minute_s").alias("route"),
                 ((F.max("minute_s") - F.min("minute_s")) / 60).cast("long").alias("duration_min"),
                 F.sum(d).alias("distance_km"), F.sum(f).alias("fuel_kg")))


def airline_fuel_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel burnt per km flown, per airline, from consecutive kept fixes."""
    kept = track.kept_fixes(_features(spark, data_dir), carry=("fuel_flow", "airline_name"))
    steps = track.fix_steps(kept)
    agg = steps.groupBy("airline_name").agg(
        F.sum(F.coalesce(F.col("distance_km"), F.lit(0.0))).alias("distance_km"),
        F.sum(F.coalesce(F.col("fuel_kg"), F.lit(0.0))).alias("fuel_kg"))
    return agg.withColumn("kg_per_km", F.when(F.col("distance_km") != 0,
                                              F.col("fuel_kg") / F.col("distance_km")))


def event_time_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event timestamp and minute bucket of every feature row."""
    cft = F.col("current_flight_time")
    return _features(spark, data_dir).select("flight_id", "current_flight_time",
                                             event_ts(cft).alias("event_ts"),
                                             event_minute(cft).alias("event_minute"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts (UTC) of every distinct observed minute."""
    minutes = (_features(spark, data_dir)
               .select(minute_seconds(F.col("current_flight_time")).alias("minute_s")).distinct())
    out = route_ops.with_calendar(minutes)
    return out.select(F.timestamp_seconds("minute_s").alias("event_minute"),
                      "hour_of_day", "minute_of_hour", "day_of_week", "day_of_month", "month")



EMISSION_FLOWS = ["co2_flow", "h2o_flow", "nox_flow", "co_flow", "hc_flow", "soot_flow"]


def leg_emissions(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30) -> DataFrame:
    """Fuel (kg) and emissions (kg) burnt per flight leg by the trapezoid rule over kept fixes.

    Legs split where kept fixes are more than ``max_gap_minutes`` apart;
    flows are the stored per-fix rates (fuel kg/s, emissions g/s); a leg's
    first fix contributes nothing and null terms count as 0.
    """
    kept = track.kept_fixes(_features(spark, data_dir), carry=["fuel_flow", "route", *EMISSION_FLOWS])
    legs = track.assign_legs(kept, max_gap_minutes)
    steps = track.trapezoid_steps(legs, ["fuel_flow", *EMISSION_FLOWS])
    first = F.col("leg_start")

    def total(c, scale=1.0):
        return F.sum(F.when(first, F.lit(0.0)).otherwise(F.coalesce(F.col(f"{c}_step"), F.lit(0.0)))) * F.lit(scale)
    return (steps.groupBy("flight_id", "leg_no")
            .agg(F.min_by("route", "minute_s").alias("route"),
                 F.timestamp_seconds(F.min("minute_s")).alias("start_minute"),
                 ((F.max("minute_s") - F.min("minute_s")) / 60).cast("long").alias("duration_min"),
                 total("fuel_flow").alias("fuel_kg"),
                 *[total(c, 0.001).alias(c.replace("_flow", "_kg")) for c in EMISSION_FLOWS]))


def emission_grid(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30) -> DataFrame:
    """Distance, fuel, CO2 and NOx per UTC hour, one-degree cell and kilometre of altitude.

    Every step between two kept fixes of a flight at most ``max_gap_minutes``
    apart belongs to the hour and cell of its later fix.  Cells are rounded down
    (-0.5 degrees lie in cell -1), null coordinates form cells of their own, and
    null terms count as 0, so the total fuel equals that of all flight legs.
    """
    kept = track.kept_fixes(_features(spark, data_dir), carry=("fuel_flow", "co2_flow", "nox_flow", "altitude"))
    steps = track.trapezoid_steps(track.fix_steps(track.assign_legs(kept, max_gap_minutes)), ["co2_flow", "nox_flow"])

    def total(c, scale=1.0):
        return F.sum(F.coalesce(F.col(c), F.lit(0.0))) * F.lit(scale)

    def whole(value, name):
        return F.when(~F.isnan(value), F.floor(value).cast("int")).alias(name)

    cell = [F.timestamp_seconds(F.col("minute_s") - F.pmod("minute_s", F.lit(3600))).alias("hour"),
            whole(F.col("latitude"), "lat_cell"), whole(F.col("longitude"), "lon_cell"), whole(F.col("altitude") / 1000, "altitude_km")]
    # Flights first: a busy cell is spread over tasks by flight.
    by_flight = steps.where(~F.col("leg_start")).groupBy(*cell, "flight_id").agg(
        total("distance_km").alias("distance_km"), total("fuel_kg").alias("fuel_kg"),
        total("co2_flow_step", 0.001).alias("co2_kg"), total("nox_flow_step", 0.001).alias("nox_kg"))
    return by_flight.groupBy("hour", "lat_cell", "lon_cell", "altitude_km").agg(
        F.count("flight_id").alias("n_flights"), *[F.sum(c).alias(c) for c in ("distance_km", "fuel_kg", "co2_kg", "nox_kg")])
