"""Profiling operators against brute-force computations."""

import math

import numpy as np

from aerofuel.operators import quality


def test_fingerprint_laws(spark):
    rows = [(1, "a", 1.5), (2, None, 2.5), (3, "c", None)]
    schema = "i int, s string, d double"
    base = quality.fingerprint(spark.createDataFrame(rows, schema)).first()
    shuffled = quality.fingerprint(spark.createDataFrame(rows[::-1], schema).repartition(3)).first()
    repeated = quality.fingerprint(spark.createDataFrame(rows + rows[:1], schema)).first()
    changed = quality.fingerprint(spark.createDataFrame([(1, "a", 1.5), (2, None, 2.5), (3, "c", 0.0)], schema)).first()
    swapped = quality.fingerprint(spark.createDataFrame([(1, "a", 1.5), (2, None, 2.5), (3, None, None)], schema)).first()
    assert base.fingerprint == shuffled.fingerprint and base.n_rows == 3
    assert len({base.fingerprint, repeated.fingerprint, changed.fingerprint, swapped.fingerprint}) == 4


def test_correlation_pairwise_complete(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(size=50); b = 2 * a + rng.normal(size=50); c = np.full(50, 3.0)
    rows = []
    for i in range(50):
        bi = None if i % 7 == 0 else float(b[i])
        ai = float("nan") if i % 11 == 0 else float(a[i])
        rows.append((ai, bi, float(c[i])))
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in quality.correlation_matrix(df).collect()}
    mask = np.array([not (i % 7 == 0 or i % 11 == 0) for i in range(50)])
    want = np.corrcoef(a[mask], b[mask])[0, 1]
    assert math.isclose(got[("a", "b")], want, rel_tol=1e-9) and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and math.isclose(got[("a", "a")], 1.0)


def test_null_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), ""), (None, None)], "d double, s string")
    got = {r.column_name: (r.null_count, r.n_rows) for r in quality.null_counts(df).collect()}
    assert got == {"d": (2, 3), "s": (1, 3)}


def test_quantiles_within_rank_error(spark, data_root):
    from aerofuel.plans import quality as qplans
    d = f"{data_root}/sf0.01"
    got = {r.aircraft_icao_code: r for r in qplans.fuel_flow_quantiles(spark, d).collect()}
    ff = spark.read.parquet(f"{d}/flight_features.parquet").select("aircraft_icao_code", "fuel_flow").collect()
    groups = {}
    for r in ff:
        if r.fuel_flow is not None and not math.isnan(r.fuel_flow):
            groups.setdefault(r.aircraft_icao_code, []).append(r.fuel_flow)
    for code, vals in groups.items():
        vals.sort(); n = len(vals)
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= tol + 1
        assert got[code].n == n


def test_approx_distinct_close_to_exact(spark, data_root):
    from aerofuel.plans import quality as qplans
    d = f"{data_root}/sf0.01"
    approx = {(r.route, r.day): r.approx_flights for r in qplans.approx_distinct_flights_per_route(spark, d).collect()}
    exact = {(r.route, r.day): r.n_flights for r in qplans.route_daily_activity(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_distinct_of_groups_of_all_sizes(spark, tmp_path):
    from aerofuel.plans import quality as qplans
    sizes = {f"r{i}": n for i, n in enumerate([10] * 50 + [100] * 20 + [1000] * 10)}
    rows = [(r, f"{r}-{i}", 0) for r, n in sizes.items() for i in range(n)]
    spark.createDataFrame(rows, "route string, flight_id string, current_flight_time long").write.parquet(
        f"{tmp_path}/flight_features.parquet")
    for r in qplans.approx_distinct_flights_per_route(spark, str(tmp_path)).collect():
        assert abs(r.approx_flights - sizes[r.route]) <= 0.05 * sizes[r.route]
