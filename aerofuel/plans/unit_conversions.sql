-- Speeds, altitude and mass in knots, feet, feet per minute and pounds.
SELECT flight_id, current_flight_time, true_airspeed_ms * 1.94384 AS tas_kt, altitude * 3.28084 AS altitude_ft,
       vertical_speed * 196.85 AS vs_fpm, aircraft_mtow_kg / 0.453592 AS mtow_lb
FROM flight_features
