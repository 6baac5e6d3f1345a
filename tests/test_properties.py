"""Laws over randomly generated (made-up) tracks: duplicates, frame monotonicity, grid sizes."""

import random

from aerofuel.plans import routes, tracks
from aerofuel.schemas import FEATURE_SCHEMA
from tests.conftest import feature_row

T0 = 1772409600


def random_rows(seed, n_flights=4, n_rows=40):
    rng = random.Random(seed)
    rows = []
    for f in range(n_flights):
        t = T0 + rng.randint(0, 3600)
        route = rng.choice(["A - B", "B - C", None, "Unknown - Unknown"])
        for _ in range(n_rows):
            t += rng.choice([5, 30, 61, 120, 900, 4000])
            rows.append(feature_row(flight_id=f"F{f}", current_flight_time=t,
                                    latitude=f"{rng.uniform(-60, 60):.5f}", longitude=f"{rng.uniform(-170, 170):.5f}",
                                    flight_level=f"FL{rng.randint(1, 400)}", fuel_flow=rng.uniform(0.1, 3.0),
                                    route=route, airline_name="Skarvel Air"))
    return rows


def totals(spark, d):
    return sorted((r.route, r.event_minute, round(r.total_distance, 6), round(r.total_fuel_consumed, 6))
                  for r in tracks.route_minute_totals(spark, d).collect())


def test_repeated_rows_change_nothing(spark, feature_dir, tmp_path):
    rows = random_rows(1)
    a = totals(spark, feature_dir(rows, name="flight_features"))
    b_dir = str(tmp_path / "dup")
    spark.createDataFrame(rows + rows[::3], FEATURE_SCHEMA).write.parquet(f"{b_dir}/flight_features.parquet")
    assert totals(spark, b_dir) == a


def test_trailing_sums_grow_with_the_window(spark, feature_dir):
    d = feature_dir(random_rows(2))
    for r in routes.trailing_time_sums(spark, d).collect():
        assert r.fuel_last_hour <= r.fuel_last_2_hours + 1e-9 <= r.fuel_last_3_hours + 2e-9


def test_grid_size_is_minute_span_plus_one(spark, feature_dir):
    d = feature_dir(random_rows(3))
    bounds = {r.flight_id: r.n_minutes for r in tracks.flight_time_bounds(spark, d).collect()}
    grid = tracks.densify_flight_minutes(spark, d).groupBy("flight_id").count().collect()
    assert {r.flight_id: r["count"] for r in grid} == bounds
