"""Performance model: lookups, failure rule and physical sanity of the fuel and emission models."""

import math

from pyspark.sql import functions as F

from aerofuel.operators import performance as perf
from aerofuel.plans import performance as plans


def test_fuel_flow_grows_with_mass_and_climb(spark):
    rows = [(60000.0, 450.0, 35000.0, 0.0), (70000.0, 450.0, 35000.0, 0.0), (70000.0, 450.0, 35000.0, 2000.0),
            (70000.0, 450.0, 35000.0, -3000.0)]
    df = spark.createDataFrame(rows, "m double, tas double, alt double, vs double")
    ff = perf.enroute_fuel_flow(F.col("m"), F.col("tas"), F.col("alt"), F.col("vs"), F.lit(1.8e-5), F.lit(2),
                                F.lit(0.1), F.lit(1.2))
    got = [r.ff for r in df.select(ff.alias("ff")).collect()]
    assert got[0] < got[1] < got[2]
    assert math.isclose(got[3], 0.2)                       # steep descent: bounded below by idle fuel flow
    assert math.isclose(got[0], 1.8e-5 * 60000 * 9.80665 / 17.0)


def test_bffm2_recovers_certification_points_at_sea_level(spark):
    eng = {"ff_idl": 0.1, "ff_app": 0.3, "ff_co": 0.9, "ff_to": 1.1,
           "ei_nox_idl": 4.0, "ei_nox_app": 9.0, "ei_nox_co": 20.0, "ei_nox_to": 25.0,
           "ei_co_idl": 30.0, "ei_co_app": 5.0, "ei_co_co": 1.0, "ei_co_to": 0.8,
           "ei_hc_idl": 3.0, "ei_hc_app": 0.5, "ei_hc_co": 0.1, "ei_hc_to": 0.05}
    df = spark.createDataFrame([(0.2,), (0.6,), (1.8,)], "ff double")
    idx = perf.bffm2_indices(F.col("ff"), F.lit(2), F.lit(0.0), F.lit(0.0), {k: F.lit(v) for k, v in eng.items()})
    rows = df.select(*[idx[g].alias(g) for g in ("nox", "co", "hc")]).collect()
    humidity = math.exp(-19 * (0 - 0.0063))
    assert math.isclose(rows[0].nox, 4.0 * humidity, rel_tol=1e-9)     # 0.1 kg/s per engine = idle point
    assert math.isclose(rows[1].co, 5.0, rel_tol=1e-9)                  # approach point
    assert math.isclose(rows[2].hc, 0.1, rel_tol=1e-9)                  # climb-out point


def test_failure_rule_zeroes_all_flows(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = plans.performance_enrichment(spark, d)
    bad = out.where(~F.col("perf_ok")).select(*perf.FLOW_COLUMNS).collect()
    assert bad and all(all(v == 0.0 for v in r) for r in bad)
    good = out.where("perf_ok").select("fuel_flow", "co2_flow").collect()
    assert good and all(math.isclose(r.co2_flow, r.fuel_flow * 3160.0) for r in good)


def test_type_fallback_is_case_sensitive(spark, feature_dir):
    from tests.conftest import feature_row
    d = feature_dir([feature_row(flight_id="F", current_flight_time=1, aircraft_icao_code=c)
                     for c in ("A21N", "E75L", "zzzz", None)])
    fb = spark.createDataFrame([("a21n", "a320"), ("E75L", "a320")], "from_type string, to_type string")
    fb.write.parquet(f"{d}/type_fallbacks.parquet")
    got = {r.aircraft_icao_code: (r.model_type, r.mapped) for r in plans.type_fallback(spark, d).collect()}
    assert got == {"A21N": ("a320", True), "E75L": ("e75l", False), "zzzz": ("zzzz", False)}
