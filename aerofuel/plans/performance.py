"""Aircraft-performance jobs: engine lookups, unit conversions, fuel and emission flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofuel.functions import units
from aerofuel.operators import performance as perf
from aerofuel.operators.dims import sized_broadcast
from aerofuel.schemas import FEATURE_COLUMNS
from aerofuel.sources.tables import (AIRCRAFT_ENGINES, ENGINES, FLIGHT_FEATURES, SUPPORTED_TYPES, TYPE_FALLBACKS,
                                     read_table)

FF_POINTS = ("ff_to", "ff_co", "ff_app", "ff_idl")
EI_POINTS = tuple(f"ei_{g}_{s}" for g in ("nox", "co", "hc") for s in ("to", "co", "app", "idl"))


def engine_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default engine of each record's aircraft type."""
    ff = read_table(spark, data_dir, FLIGHT_FEATURES).select("flight_id", "current_flight_time", "aircraft_icao_code")
    return perf.with_engine_type(ff, read_table(spark, data_dir, AIRCRAFT_ENGINES))


def engine_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven engine characteristics by the record's engine name."""
    ff = read_table(spark, data_dir, FLIGHT_FEATURES).select("flight_id", "current_flight_time", "engine_type")
    out = perf.with_engine_characteristics(ff, read_table(spark, data_dir, ENGINES))
    return out.select("flight_id", "current_flight_time", "engine_type", *perf.ENGINE_COLUMNS)


def type_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance-model type of each aircraft type code."""
    codes = (read_table(spark, data_dir, FLIGHT_FEATURES).select("aircraft_icao_code")
             .where(F.col("aircraft_icao_code").isNotNull()).distinct())
    out = perf.with_model_type(codes, read_table(spark, data_dir, TYPE_FALLBACKS))
    return out.select("aircraft_icao_code", "type_code", "model_type", "mapped")


def co2_h2o_soot(spark: SparkSession, data_dir: str, ei_soot: float = perf.EI_SOOT) -> DataFrame:
    """CO2, H2O and soot flows (g/s) from fuel flow with constant indices."""
    ff = read_table(spark, data_dir, FLIGHT_FEATURES)
    f = F.col("fuel_flow")
    ok = f.isNotNull()
    return ff.select("flight_id", "current_flight_time", "fuel_flow",
                     F.when(ok, f * perf.EI_CO2).otherwise(0.0).alias("co2"),
                     F.when(ok, f * perf.EI_H2O).otherwise(0.0).alias("h2o"),
                     F.when(ok, f * F.lit(ei_soot)).otherwise(0.0).alias("soot"))


def unit_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds, altitude and mass in the units the performance model takes."""
    ff = read_table(spark, data_dir, FLIGHT_FEATURES)
    return ff.select("flight_id", "current_flight_time",
                     units.ms_to_kt(F.col("true_airspeed_ms")).alias("tas_kt"),
                     units.m_to_ft(F.col("altitude")).alias("altitude_ft"),
                     units.ms_to_fpm(F.col("vertical_speed")).alias("vs_fpm"),
                     units.kg_to_lb(F.col("aircraft_mtow_kg")).alias("mtow_lb"))


def _model_engine_data(records: DataFrame, aircraft_engines: DataFrame, engines: DataFrame,
                       type_fallbacks: DataFrame, supported: DataFrame | None) -> DataFrame:
    """Attach the model type, whether it is supported, and its engine's fuel and emission data."""
    out = perf.with_model_type(records, type_fallbacks)
    if supported is not None:
        sup = supported.select(F.col("code").alias("_sup_code"), F.lit(True).alias("_sup"))
        out = out.join(sized_broadcast(sup), F.col("model_type") == F.col("_sup_code"), "left").drop("_sup_code")
    else:
        out = out.withColumn("_sup", F.lit(True))
    out = perf.with_engine_type(out, aircraft_engines, code_col="model_type", out_col="_model_engine")
    cols = ["cruise_sfc", *FF_POINTS, *EI_POINTS]
    dim = engines.select(F.col("engine").alias("_me_engine"), *[F.col(c).alias(f"_m_{c}") for c in cols])
    return out.join(sized_broadcast(dim), F.col("_model_engine") == F.col("_me_engine"), "left").drop("_me_engine")


def _fuel_columns(df: DataFrame):
    tas_kt = units.kmh_to_kt(F.col("true_airspeed_ms"))  # the column holds km/h
    alt_ft = units.m_to_ft(F.col("altitude"))
    vs_fpm = units.ms_to_fpm(F.col("vertical_speed"))
    n = F.col("aircraft_num_engines")
    ff = perf.enroute_fuel_flow(F.col("aircraft_mtow_kg"), tas_kt, alt_ft, vs_fpm, F.col("_m_cruise_sfc"), n,
                                F.col("_m_ff_idl"), F.col("_m_ff_to"))
    ok = (F.coalesce(F.col("_sup"), F.lit(False)) & F.col("_m_cruise_sfc").isNotNull()
          & F.col("aircraft_mtow_kg").isNotNull() & ~F.isnan("aircraft_mtow_kg")
          & tas_kt.isNotNull() & alt_ft.isNotNull() & vs_fpm.isNotNull() & ff.isNotNull())
    eng = {c: F.col(f"_m_{c}") for c in (*FF_POINTS, *EI_POINTS)}
    idx = perf.bffm2_indices(ff, n, tas_kt, alt_ft, eng)
    return ff, ok, idx


def fuel_flow_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """En-route fuel flow (kg/s) of each record from mass, airspeed, altitude and vertical speed."""
    ff = read_table(spark, data_dir, FLIGHT_FEATURES)
    d = _model_engine_data(ff, read_table(spark, data_dir, AIRCRAFT_ENGINES), read_table(spark, data_dir, ENGINES),
                           read_table(spark, data_dir, TYPE_FALLBACKS), read_table(spark, data_dir, SUPPORTED_TYPES))
    fuel, ok, _ = _fuel_columns(d)
    return d.select("flight_id", "current_flight_time", "aircraft_icao_code", "model_type",
                    F.when(ok, fuel).otherwise(F.lit(0.0)).alias("fuel_flow_kg_s"), ok.alias("perf_ok"))


def nox_co_hc_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOx, CO and HC flows (g/s) of each record's fuel flow by Boeing fuel-flow method 2."""
    ff = read_table(spark, data_dir, FLIGHT_FEATURES)
    cols = [*FF_POINTS, *EI_POINTS]
    dim = read_table(spark, data_dir, ENGINES).select(F.col("engine").alias("_e"), *[F.col(c).alias(f"_m_{c}") for c in cols])
    d = ff.join(sized_broadcast(dim), F.col("engine_type") == F.col("_e"), "left")
    eng = {c: F.col(f"_m_{c}") for c in cols}
    idx = perf.bffm2_indices(F.col("fuel_flow"), F.col("aircraft_num_engines"),
                             units.kmh_to_kt(F.col("true_airspeed_ms")), units.m_to_ft(F.col("altitude")), eng)
    ok = F.col("fuel_flow").isNotNull() & (F.col("fuel_flow") > 0) & F.col("_e").isNotNull()
    fl = perf.flows(F.col("fuel_flow"), ok, idx)
    return d.select("flight_id", "current_flight_time", "engine_type", "fuel_flow",
                    fl["nox_flow"].alias("nox_flow"), fl["co_flow"].alias("co_flow"), fl["hc_flow"].alias("hc_flow"))


def enrich_performance(records: DataFrame, aircraft_engines: DataFrame, engines: DataFrame,
                       type_fallbacks: DataFrame, supported: DataFrame | None = None) -> DataFrame:
    """Engine data, fuel flow and seven emission flows for flight records (batch or stream).

    Engine type and characteristics come from the record's own type (upper
    case); fuel and emissions use the fallback model type's engine.  The
    output has the 55 columns of the feature table plus ``perf_ok``.
    """
    base = records.drop(*[c for c in ["engine_type", *perf.ENGINE_COLUMNS, *perf.FLOW_COLUMNS] if c in records.columns])
    base = base.withColumn("aircraft_icao_code", F.lower(F.col("aircraft_icao_code")))
    with_eng = perf.with_engine_type(base, aircraft_engines, out_col="engine_type")
    with_eng = perf.with_engine_characteristics(with_eng, engines)
    d = _model_engine_data(with_eng, aircraft_engines, engines, type_fallbacks, supported)
    fuel, ok, idx = _fuel_columns(d)
    fl = perf.flows(fuel, ok, idx)
    out = d.select("*", *[fl[c].alias(c) for c in perf.FLOW_COLUMNS], ok.alias("perf_ok"))
    return out.select(*[F.col(c) for c in FEATURE_COLUMNS], "perf_ok")


def performance_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute engine data, fuel flow and emissions for every feature-table record."""
    ff = read_table(spark, data_dir, FLIGHT_FEATURES)
    return enrich_performance(ff, read_table(spark, data_dir, AIRCRAFT_ENGINES), read_table(spark, data_dir, ENGINES),
                              read_table(spark, data_dir, TYPE_FALLBACKS), read_table(spark, data_dir, SUPPORTED_TYPES))
