"""Reports on whole flights: what each aircraft flew, detours, and CO2 by country pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofuel.functions.geo import haversine_km
from aerofuel.operators import track
from aerofuel.sources.tables import FLIGHT_FEATURES, POSITION_REPORTS, read_table

CO2_PER_FUEL = 3.16  # kg of CO2 for each kg of jet fuel, as offsetting schemes count it


def flight_movement_log(spark: SparkSession, data_dir: str, max_gap_minutes: int = 30) -> DataFrame:
    """The flights of each aircraft, with diversions and the time on the ground before each.

    Reports of one registration and flight id form a flight until a gap of more
    than ``max_gap_minutes``.  A flight is diverted if its arrival airport changed
    on the way.  ``turnaround_min`` counts from the end of the aircraft's earlier
    flights: 0 if one of them was still seen, null for its first flight.  Repeated
    reports and their order make no difference.
    """
    reports = read_table(spark, data_dir, POSITION_REPORTS)
    flown = reports.where(F.col("system.updated").isNotNull() & F.col("flight.iataNumber").isNotNull()
                          & (F.col("aircraft.regNumber") != "") & ~F.col("flight.number").eqNullSafe("XXF"))
    # One row a second first: copies go before the shuffle, and a busy flight id is spread over tasks.
    seconds = flown.groupBy(F.col("aircraft.regNumber").alias("registration"), F.col("flight.iataNumber").alias("flight_id"),
                            F.col("system.updated").alias("t")).agg(
        F.min("departure.iataCode").alias("departure"), F.min("arrival.iataCode").alias("arrival"))
    w = Window.partitionBy("registration", "flight_id").orderBy("t")
    starts = F.coalesce(F.col("t") - F.lag("t").over(w) > 60 * max_gap_minutes, F.lit(True))
    flights = (seconds.withColumn("starts", starts)
               .withColumn("flight_no", F.count_if("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("registration", "flight_id", "flight_no")
               .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n_fixes"),
                    F.min_by("departure", "t").alias("departure_iata"), F.min_by("arrival", "t").alias("planned_arrival_iata"),
                    F.max_by("arrival", "t").alias("final_arrival_iata")))
    earlier = Window.partitionBy("registration").orderBy("first").rangeBetween(Window.unboundedPreceding, -1)
    ground = F.col("first") - F.max("last").over(earlier)
    return flights.select(
        "registration", "flight_id", F.timestamp_seconds("first").alias("first_seen"), F.timestamp_seconds("last").alias("last_seen"),
        "n_fixes", "departure_iata", "planned_arrival_iata", "final_arrival_iata",
        (F.col("planned_arrival_iata") != F.col("final_arrival_iata")).alias("is_diverted"),
        F.when(ground < 0, F.lit(0)).otherwise(F.floor(ground / 60)).cast("long").alias("turnaround_min"))


def _leg_sum(column: str):
    """Sum of a step over a leg, whose first fix has no step inside it; null steps count as 0."""
    return F.sum(F.when(F.col("leg_start"), F.lit(0.0)).otherwise(F.coalesce(F.col(column), F.lit(0.0))))


def route_flight_efficiency(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30) -> DataFrame:
    """How far the flights of each route and airline stray from the direct path, and the fuel this costs.

    The direct path of a leg is the great circle from its first to its last kept
    fix.  Legs of one fix and legs with an unknown position are left out.
    """
    kept = track.kept_fixes(read_table(spark, data_dir, FLIGHT_FEATURES), carry=("fuel_flow", "route", "airline_name"))
    steps = track.fix_steps(track.assign_legs(kept, max_gap_minutes))
    ends = [pick(c, "minute_s") for pick in (F.min_by, F.max_by) for c in ("latitude", "longitude")]
    legs = (steps.groupBy("flight_id", "leg_no")
            .agg(F.min_by("route", "minute_s").alias("route"), F.min_by("airline_name", "minute_s").alias("airline_name"),
                 F.count(F.lit(1)).alias("n"), F.count(F.col("latitude") + F.col("longitude")).alias("n_placed"),
                 _leg_sum("distance_km").alias("flown"), _leg_sum("fuel_kg").alias("fuel"), haversine_km(*ends).alias("direct"))
            .where((F.col("n") > 1) & (F.col("n") == F.col("n_placed"))))
    detour = F.when(F.col("flown") == 0, F.lit(0.0)).otherwise(F.col("fuel") * (1 - F.col("direct") / F.col("flown")))
    return (legs.groupBy("route", "airline_name")
            .agg(F.count(F.lit(1)).alias("n_legs"), F.sum("flown").alias("flown_km"), F.sum("direct").alias("direct_km"),
                 F.sum("fuel").alias("fuel_kg"), F.sum(detour).alias("detour_fuel_kg"))
            .select("route", "airline_name", "n_legs", "flown_km", "direct_km",
                    F.when(F.col("direct_km") != 0, F.col("flown_km") / F.col("direct_km")).alias("detour_ratio"),
                    "fuel_kg", "detour_fuel_kg"))


def country_pair_co2_report(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30) -> DataFrame:
    """CO2 of each airline per country pair, with gaps in the fuel data filled.

    A fuel flow of 0 means that the performance model failed.  Inside a leg such
    values are interpolated in time between those around them.  A leg without any
    other value gets the fuel per kilometre of its aircraft type, or of all types
    where its own has none; these legs are counted in ``n_estimated``.
    """
    names = ("airline_name", "departure_country", "arrival_country")
    kept = track.kept_fixes(read_table(spark, data_dir, FLIGHT_FEATURES), carry=("fuel_flow", "aircraft_icao_code", *names))
    fixes = track.fix_steps(track.assign_legs(kept, max_gap_minutes))
    leg = Window.partitionBy("flight_id", "leg_no")
    # Both frames only grow, so each row costs one step.
    before = leg.orderBy("minute_s").rowsBetween(Window.unboundedPreceding, 0)
    after = leg.orderBy(F.col("minute_s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("fuel_flow") != 0, F.struct(F.col("minute_s").alias("t"), F.col("fuel_flow").alias("v")))
    around = fixes.withColumn("p", F.last(known, ignorenulls=True).over(before)).withColumn("n", F.last(known, ignorenulls=True).over(after))
    between = F.col("p.v") + (F.col("n.v") - F.col("p.v")) * (F.col("minute_s") - F.col("p.t")) / (F.col("n.t") - F.col("p.t"))
    filled = around.withColumn("filled", F.when(F.col("fuel_flow") != 0, F.col("fuel_flow")).when(
        F.col("fuel_flow") == 0, F.coalesce(F.when(F.col("p").isNotNull() & F.col("n").isNotNull(), between), F.col("p.v"), F.col("n.v"), F.lit(0.0))))
    by_time = leg.orderBy("minute_s")
    step = (F.lag("filled").over(by_time) + F.col("filled")) / 2 * (F.col("minute_s") - F.lag("minute_s").over(by_time))
    legs = (filled.withColumn("filled_kg", step).groupBy("flight_id", "leg_no")
            .agg(*[F.min_by(c, "minute_s").alias(c) for c in names], F.lower(F.min_by("aircraft_icao_code", "minute_s")).alias("type"),
                 F.count_if(F.col("fuel_flow") != 0).alias("n_known"), F.count_if(F.col("fuel_flow") == 0).alias("n_failed"),
                 _leg_sum("distance_km").alias("km"), _leg_sum("fuel_kg").alias("recorded"), _leg_sum("filled_kg").alias("fuel"))
            .withColumn("estimated", (F.col("n_known") == 0) & (F.col("n_failed") > 0)))
    rates = (legs.where("n_known > 0").groupBy(F.col("type").alias("rate_type"))
             .agg(F.sum("fuel").alias("type_fuel"), F.sum("km").alias("type_km")))
    overall = rates.agg((F.sum("type_fuel") / F.nullif(F.sum("type_km"), F.lit(0.0)))).scalar()
    rate = F.coalesce(F.col("type_fuel") / F.nullif(F.col("type_km"), F.lit(0.0)), overall, F.lit(0.0))
    whole = (legs.join(rates, F.col("type").eqNullSafe(F.col("rate_type")), "left")
             .withColumn("fuel", F.when(F.col("estimated"), F.col("km") * rate).otherwise(F.col("fuel"))))
    return (whole.groupBy(*names)
            .agg(F.count(F.lit(1)).alias("n_legs"), F.count_if("estimated").alias("n_estimated"),
                 F.sum("recorded").alias("recorded_fuel_kg"), F.sum("fuel").alias("fuel_kg"))
            .withColumn("co2_kg", CO2_PER_FUEL * F.col("fuel_kg")))
