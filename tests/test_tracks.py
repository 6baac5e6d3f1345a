"""Track, grid and route-series rules on small hand-built tables (odd rows included).

The flights, routes and airlines below are made up for the tests.
"""

import math

from aerofuel.plans import routes, tracks
from tests.conftest import feature_row

T0 = 1772409600  # 2026-03-02 00:00:00 UTC, a Monday


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 6371 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def fr(fid, t, lat, lon, fl="FL100", ff=1.0, route="A - B", airline="Skarvel Air", **kw):
    return feature_row(flight_id=fid, current_flight_time=t, latitude=lat, longitude=lon, flight_level=fl,
                       fuel_flow=ff, route=route, airline_name=airline, **kw)


def test_keep_last_and_first_break_ties(spark, feature_dir):
    d = feature_dir([
        fr("F1", T0 + 10, "1.0", "1.0"), fr("F1", T0 + 50, "2.0", "2.0"),
        fr("F1", T0 + 50, "3.0", "0.5"),            # same second: greater latitude wins for "last"
        fr("F1", T0 + 70, "4.0", "4.0"),            # next minute
        fr("F2", T0 + 5, "abc", "1.0"),             # unparsable latitude -> null
    ])
    last = {(r.flight_id, r.current_flight_time): r for r in tracks.keep_last_per_minute(spark, d).collect()}
    assert len(last) == 3
    assert last[("F1", T0 + 50)].latitude == 3.0
    assert last[("F2", T0 + 5)].latitude is None
    first = {r.flight_id + str(r.event_minute): r for r in tracks.keep_first_per_minute(spark, d).collect()}
    assert sorted(r.current_flight_time for r in first.values()) == [T0 + 5, T0 + 10, T0 + 70]


def test_leg_distance_and_fuel(spark, feature_dir):
    d = feature_dir([fr("F1", T0, "10.0", "20.0", ff=1.0), fr("F1", T0 + 180, "10.5", "20.5", ff=3.0),
                     fr("F1", T0 + 240, "10.5", "20.5", ff=None)])
    dist = {r.event_minute: r.distance_km for r in tracks.leg_distance(spark, d).collect()}
    fuel = {r.event_minute: r.fuel_kg for r in tracks.leg_fuel(spark, d).collect()}
    vals = sorted(dist.items())
    assert vals[0][1] == 0.0
    assert abs(vals[1][1] - hav(10, 20, 10.5, 20.5)) < 1e-9
    assert vals[2][1] == 0.0                      # identical consecutive points
    fvals = [v for _, v in sorted(fuel.items())]
    assert fvals[0] == 0.0 and abs(fvals[1] - (1.0 + 3.0) / 2 * 180) < 1e-9 and fvals[2] is None


def test_grid_interpolation_and_forward_fill(spark, feature_dir):
    d = feature_dir([
        fr("F1", T0, None, "0.0", route=None, altitude=100.0),
        fr("F1", T0 + 60, "1.0", "1.0", route="A - B", altitude=None),
        fr("F1", T0 + 240, "4.0", "4.0", route=None, altitude=400.0),
        fr("F2", T0, "9.0", "9.0", route="C - D", altitude=1.0),   # a flight with one row
    ])
    grid = sorted(tracks.interpolate_dynamic(spark, d).collect(), key=lambda r: (r.flight_id, r.event_minute))
    f1 = [r for r in grid if r.flight_id == "F1"]
    assert [r.latitude for r in f1] == [1.0, 1.0, 2.0, 3.0, 4.0]        # leading null takes the nearest value
    assert [round(r.altitude, 9) for r in f1] == [100.0, 175.0, 250.0, 325.0, 400.0]
    assert len([r for r in grid if r.flight_id == "F2"]) == 1
    ff = sorted(tracks.forward_fill_static(spark, d).collect(), key=lambda r: (r.flight_id, r.event_minute))
    assert [r.route for r in ff if r.flight_id == "F1"] == [None, "A - B", "A - B", "A - B", "A - B"]


def test_densify_counts_and_bounds(spark, feature_dir):
    d = feature_dir([fr("F1", T0 + 1, "1", "1"), fr("F1", T0 + 2, "1", "2"), fr("F1", T0 + 86400 + 59, "1", "3")])
    rows = tracks.densify_flight_minutes(spark, d).collect()
    assert len(rows) == 1440 + 1
    assert sum(r.n_rows for r in rows) == 3 and sum(r.observed for r in rows) == 2
    b = tracks.flight_time_bounds(spark, d).first()
    assert b.n_minutes == 1441 and b.n_rows == 3


def test_legs_split_on_gaps(spark, feature_dir):
    d = feature_dir([fr("F1", T0, "1", "1"), fr("F1", T0 + 60 * 30, "1", "2"),      # gap of exactly 30 min: same leg
                     fr("F1", T0 + 60 * 61, "1", "3"), fr("F1", T0 + 60 * 62, "1", "4")])
    legs = sorted(tracks.multi_day_leg_split(spark, d).collect(), key=lambda r: r.leg_no)
    assert [(r.leg_no, r.n_fixes) for r in legs] == [(1, 2), (2, 2)]
    summary = sorted(tracks.flight_leg_summary(spark, d).collect(), key=lambda r: r.leg_no)
    assert summary[0].duration_min == 30 and abs(summary[1].distance_km - hav(1, 3, 1, 4)) < 1e-9


def test_trailing_frame_excludes_left_end(spark, feature_dir):
    d = feature_dir([fr("F1", T0, "1", "1", ff=1.0), fr("F1", T0 + 3600, "1", "1", ff=2.0),
                     fr("F1", T0 + 3660, "1", "1", ff=4.0), fr("F1", T0 + 3660 + 1, "1", "2", ff=None),
                     fr("F2", T0, "1", "1", ff=8.0, route=None)])
    rows = sorted(routes.trailing_time_sums(spark, d).collect(), key=lambda r: r.event_minute)
    assert [r.fuel_last_hour for r in rows] == [1.0, 2.0, 6.0]       # the row exactly 60 min earlier is excluded
    assert [r.fuel_last_2_hours for r in rows] == [1.0, 3.0, 7.0]
    assert [r.fixes_last_hour for r in rows] == [1, 1, 3]
    roll = sorted(routes.rolling_row_features(spark, d).collect(), key=lambda r: r.event_minute)
    assert [r.rolling_sum_fuel for r in roll] == [1.0, 3.0, 7.0]


def test_calendar_parts_monday_and_sunday(spark, feature_dir):
    d = feature_dir([fr("F1", T0 + 3 * 3600 + 7 * 60, "1", "1"), fr("F1", T0 + 6 * 86400 + 23 * 3600, "1", "1")])
    rows = sorted(tracks.calendar_features(spark, d).collect(), key=lambda r: r.event_minute)
    assert (rows[0].day_of_week, rows[0].hour_of_day, rows[0].minute_of_hour) == (0, 3, 7)
    assert (rows[1].day_of_week, rows[1].day_of_month, rows[1].month) == (6, 8, 3)


def test_label_encoding_unseen_and_case(spark, feature_dir):
    cut = 1772884800
    d = feature_dir([fr("F1", cut - 60, "1", "1", route="b - c"), fr("F1", cut - 120, "1", "1", route="B - c"),
                     fr("F2", cut + 60, "1", "1", route="Z - z")])
    enc = {r.route: r.route_index for r in routes.label_encoding(spark, d).collect()}
    assert enc == {"B - c": 0, "b - c": 1, "Z - z": -1}
    inv = {r.route_index: r.route for r in routes.inverse_label_encoding(spark, d).collect()}
    assert inv == {0: "B - c", 1: "b - c"}


def test_route_minute_preprocessing_densifies_within_airline(spark, feature_dir):
    d = feature_dir([fr("F1", T0, "0.0", "0.0", ff=1.0), fr("F1", T0 + 120, "0.0", "2.0", ff=3.0),
                     fr("F9", T0, "0.0", "0.0", ff=5.0, airline="Other Air")])
    rows = sorted(tracks.route_minute_preprocessing(spark, d).collect(), key=lambda r: r.event_minute)
    assert [r.total_fuel_consumed for r in rows] == [0.0, (1.0 + 2.0) / 2 * 60, (2.0 + 3.0) / 2 * 60]
    assert abs(rows[1].total_distance - hav(0, 0, 0, 1)) < 1e-9


def test_max_gap_keeps_legs_apart_on_the_grid(spark, feature_dir):
    day = 86400
    d = feature_dir([fr("F1", T0, "0.0", "0.0", ff=1.0), fr("F1", T0 + 60, "0.0", "1.0", ff=1.0),
                     fr("F1", T0 + day, "0.0", "5.0", ff=1.0), fr("F1", T0 + day + 60, "0.0", "6.0", ff=1.0)])
    bridged = tracks.route_minute_preprocessing(spark, d)
    split = tracks.route_minute_preprocessing(spark, d, max_gap_minutes=30)
    assert bridged.count() == 1440 + 2 and split.count() == 4
    assert abs(sum(r.total_distance for r in split.collect()) - 2 * hav(0, 0, 0, 1)) < 1e-9
