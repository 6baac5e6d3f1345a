-- Flights, fixes, mean fuel flow, CO2 (kg, one minute per fix) and top altitude per route and UTC day.
SELECT route, CAST(make_timestamp(current_flight_time * 1000000) AS DATE) AS day,
       count(DISTINCT flight_id) AS n_flights, count(*) AS n_fixes, avg(fuel_flow) AS mean_fuel_flow,
       sum(co2_flow * 60 / 1000) AS co2_kg, max(altitude) AS max_altitude
FROM flight_features WHERE route IS NOT NULL GROUP BY ALL
