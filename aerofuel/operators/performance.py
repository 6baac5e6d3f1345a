"""Aircraft-performance enrichment as column expressions.

Engine data come from two small dimension tables (type -> default engine,
engine -> characteristics); the type used for fuel and emissions may be
replaced through a fallback table.  All models below are plain Spark
column arithmetic over broadcast dimensions: no per-row Python.

Models and sources:

* ISA standard atmosphere (ICAO Doc 7488) for temperature, pressure ratio
  and speed of sound.
* En-route fuel flow: thrust required from a lift-to-drag ratio and the
  climb angle, turned into fuel with the engine's cruise specific fuel
  consumption, bounded by the engine's certified idle and take-off fuel
  flows (a reduced form of the thrust/fuel relations of the open aircraft
  performance model, Sun, Hoekstra & Ellerbroek 2020).
* NOx, CO and HC: Boeing fuel-flow method 2 (DuBois & Paynter 2006):
  fuel flow referred to sea level, log-log interpolation of the four
  certification points, emission index referred back to altitude.
* CO2, H2O and soot: constant emission indices.

Any failure (unsupported type, unknown engine, missing input) gives zero
flows and ``perf_ok = false``; the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofuel.functions import units
from aerofuel.operators.dims import sized_broadcast

# Emission indices in g per kg of fuel.
EI_CO2 = 3160.0
EI_H2O = 1230.0
EI_SOOT = 0.03

G0 = 9.80665            # m/s^2
R_AIR = 287.05287       # J/(kg K)
GAMMA_AIR = 1.4
T0, P0 = 288.15, 101325.0
LAPSE = 0.0065          # K/m below the tropopause
H_TROP = 11000.0        # m
DEFAULT_LIFT_TO_DRAG = 17.0

ENGINE_COLUMNS = ["bypass_ratio", "cruise_thrust", "cruise_sfc", "ei_nox_to", "ei_nox_co", "ei_nox_app",
                  "ei_nox_idl", "ei_co_to", "ei_co_co", "ei_co_app", "ei_co_idl"]
FLOW_COLUMNS = ["co2_flow", "h2o_flow", "nox_flow", "co_flow", "hc_flow", "soot_flow", "fuel_flow"]


# --- dimension lookups -----------------------------------------------------------------------------------

def with_engine_type(df: DataFrame, aircraft_engines: DataFrame, code_col: str = "aircraft_icao_code",
                     out_col: str = "model_engine") -> DataFrame:
    """Default engine of the aircraft type (type compared upper-cased); null when unknown."""
    dim = aircraft_engines.select(F.col("type").alias("_ae_type"), F.col("default_engine").alias(out_col))
    return (df.join(sized_broadcast(dim), F.upper(F.col(code_col)) == F.col("_ae_type"), "left")
            .drop("_ae_type"))


def with_engine_characteristics(df: DataFrame, engines: DataFrame, engine_col: str = "engine_type",
                                extra: tuple[str, ...] = ()) -> DataFrame:
    """The eleven engine characteristics (plus ``extra`` engine columns) by exact engine name."""
    src = {"bypass_ratio": "bpr"}
    cols = [F.col(src.get(c, c)).alias(c) for c in ENGINE_COLUMNS] + [F.col(c) for c in extra]
    dim = engines.select(F.col("engine").alias("_en_engine"), *cols)
    out = df.drop(*[c for c in ENGINE_COLUMNS + list(extra) if c in df.columns])
    return out.join(sized_broadcast(dim), F.col(engine_col) == F.col("_en_engine"), "left").drop("_en_engine")


def with_model_type(df: DataFrame, type_fallbacks: DataFrame, code_col: str = "aircraft_icao_code") -> DataFrame:
    """``type_code`` = lower-cased type; ``model_type`` = its fallback type, itself when none; ``mapped``."""
    dim = type_fallbacks.select(F.col("from_type").alias("_tf_from"), F.col("to_type").alias("_tf_to"))
    code = F.lower(F.col(code_col))
    return (df.withColumn("type_code", code)
            .join(sized_broadcast(dim), F.col("type_code") == F.col("_tf_from"), "left")
            .withColumn("mapped", F.col("_tf_from").isNotNull())
            .withColumn("model_type", F.coalesce(F.col("_tf_to"), F.col("type_code")))
            .drop("_tf_from", "_tf_to"))


# --- atmosphere ----------------------------------------------------------------------------------------

def isa(alt_m: Column) -> tuple[Column, Column]:
    """(temperature K, pressure Pa) of the ISA atmosphere at geopotential altitude ``alt_m``."""
    h = F.greatest(alt_m, F.lit(-500.0))
    t_low = F.lit(T0) - F.lit(LAPSE) * h
    t = F.when(h <= H_TROP, t_low).otherwise(F.lit(T0 - LAPSE * H_TROP))
    p_trop = P0 * (1 - LAPSE * H_TROP / T0) ** (G0 / (LAPSE * R_AIR))
    p = F.when(h <= H_TROP, F.lit(P0) * F.pow(t_low / F.lit(T0), F.lit(G0 / (LAPSE * R_AIR))))\
        .otherwise(F.lit(p_trop) * F.exp(-(h - F.lit(H_TROP)) * F.lit(G0) / (F.lit(R_AIR) * F.lit(T0 - LAPSE * H_TROP))))
    return t, p


def mach(tas_ms: Column, temp_k: Column) -> Column:
    return tas_ms / F.sqrt(F.lit(GAMMA_AIR * R_AIR) * temp_k)


# --- fuel flow -----------------------------------------------------------------------------------------

def enroute_fuel_flow(mass_kg: Column, tas_kt: Column, alt_ft: Column, vs_fpm: Column,
                      cruise_sfc: Column, n_engines: Column, ff_idle: Column, ff_takeoff: Column,
                      lift_to_drag: float = DEFAULT_LIFT_TO_DRAG) -> Column:
    """Fuel flow in kg/s of the whole aircraft.

    Thrust required T = m g (cos(gamma) / (L/D) + sin(gamma)) with the climb
    angle gamma = asin(vs / tas); fuel = cruise SFC x T, kept between the
    engines' certified idle and take-off fuel flows (per engine x count).
    """
    tas_ms = tas_kt / F.lit(units.MS_TO_KT)
    vs_ms = vs_fpm / F.lit(units.MS_TO_FPM)
    sin_g = F.when(tas_ms > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), vs_ms / tas_ms))).otherwise(F.lit(0.0))
    cos_g = F.sqrt(F.lit(1.0) - sin_g * sin_g)
    thrust = mass_kg * F.lit(G0) * (cos_g / F.lit(lift_to_drag) + sin_g)
    ff = cruise_sfc * F.greatest(thrust, F.lit(0.0))
    n = F.coalesce(n_engines.cast("double"), F.lit(2.0))
    lo = F.coalesce(ff_idle * n, F.lit(0.0))
    hi = F.coalesce(ff_takeoff * n, ff)
    return F.least(F.greatest(ff, lo), hi)


# --- emissions -----------------------------------------------------------------------------------------

def _loglog(x: Column, xs: list[Column], ys: list[Column]) -> Column:
    """Piecewise-linear interpolation of log10(y) on log10(x) through ascending points; clamped at the ends."""
    lx = [F.log10(v) for v in xs]
    ly = [F.log10(v) for v in ys]
    lxx = F.log10(x)
    expr = F.when(lxx <= lx[0], ly[0])
    for i in range(len(xs) - 1):
        frac = (lxx - lx[i]) / (lx[i + 1] - lx[i])
        expr = expr.when(lxx <= lx[i + 1], ly[i] + (ly[i + 1] - ly[i]) * frac)
    return F.pow(F.lit(10.0), expr.otherwise(ly[-1]))


def bffm2_indices(fuel_flow: Column, n_engines: Column, tas_kt: Column, alt_ft: Column,
                  eng: dict[str, Column]) -> dict[str, Column]:
    """Emission indices (g/kg) of NOx, CO and HC by Boeing fuel-flow method 2."""
    t, p = isa(alt_ft / F.lit(units.M_TO_FT))
    theta, delta = t / F.lit(T0), p / F.lit(P0)
    m = mach(tas_kt / F.lit(units.MS_TO_KT), t)
    n = F.coalesce(n_engines.cast("double"), F.lit(2.0))
    wff = (fuel_flow / n) / delta * F.pow(theta, F.lit(3.8)) * F.exp(F.lit(0.2) * m * m)
    ffs = [eng["ff_idl"], eng["ff_app"], eng["ff_co"], eng["ff_to"]]
    out = {}
    for gas in ("nox", "co", "hc"):
        eis = [eng[f"ei_{gas}_idl"], eng[f"ei_{gas}_app"], eng[f"ei_{gas}_co"], eng[f"ei_{gas}_to"]]
        out[gas] = _loglog(wff, ffs, eis)
    # Reference humidity correction H = -19 (omega - 0.0063) with ISA dry air (omega = 0).
    humidity = F.exp(F.lit(-19.0 * (0.0 - 0.0063)))
    out["nox"] = out["nox"] * F.sqrt(F.pow(delta, F.lit(1.02)) / F.pow(theta, F.lit(3.3))) * humidity
    for gas in ("co", "hc"):
        out[gas] = out[gas] * F.pow(theta, F.lit(3.3)) / F.pow(delta, F.lit(1.02))
    return out


def flows(fuel_flow: Column, ok: Column, indices: dict[str, Column] | None = None,
          ei_soot: float = EI_SOOT) -> dict[str, Column]:
    """The seven flows in g/s (fuel in kg/s); all zero when ``ok`` is false."""
    zero = F.lit(0.0)
    ff = F.when(ok, fuel_flow).otherwise(zero)
    out = {"fuel_flow": ff, "co2_flow": ff * F.lit(EI_CO2), "h2o_flow": ff * F.lit(EI_H2O),
           "soot_flow": ff * F.lit(ei_soot)}
    for gas in ("nox", "co", "hc"):
        ei = indices[gas] if indices else None
        out[f"{gas}_flow"] = F.when(ok & ei.isNotNull(), ff * ei).otherwise(zero) if ei is not None else zero
    return out
