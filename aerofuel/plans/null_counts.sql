-- Missing values (null, or NaN in double columns) per feature-table column.
SELECT 'aircraft_iata_code' AS column_name, count(*) FILTER (WHERE aircraft_iata_code IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'aircraft_icao_code' AS column_name, count(*) FILTER (WHERE aircraft_icao_code IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'aircraft_mtow_kg' AS column_name, count(*) FILTER (WHERE aircraft_mtow_kg IS NULL OR isnan(aircraft_mtow_kg)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'aircraft_malw_kg' AS column_name, count(*) FILTER (WHERE aircraft_malw_kg IS NULL OR isnan(aircraft_malw_kg)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'aircraft_engine_class' AS column_name, count(*) FILTER (WHERE aircraft_engine_class IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'aircraft_num_engines' AS column_name, count(*) FILTER (WHERE aircraft_num_engines IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'airline_iata_code' AS column_name, count(*) FILTER (WHERE airline_iata_code IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'airline_icao_code' AS column_name, count(*) FILTER (WHERE airline_icao_code IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'airline_name' AS column_name, count(*) FILTER (WHERE airline_name IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'altitude' AS column_name, count(*) FILTER (WHERE altitude IS NULL OR isnan(altitude)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'flight_level' AS column_name, count(*) FILTER (WHERE flight_level IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'arrival_airport_iata' AS column_name, count(*) FILTER (WHERE arrival_airport_iata IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'arrival_airport_icao' AS column_name, count(*) FILTER (WHERE arrival_airport_icao IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'arrival_city' AS column_name, count(*) FILTER (WHERE arrival_city IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'current_flight_time' AS column_name, count(*) FILTER (WHERE current_flight_time IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'departure_airport_iata' AS column_name, count(*) FILTER (WHERE departure_airport_iata IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'departure_airport_icao' AS column_name, count(*) FILTER (WHERE departure_airport_icao IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'departure_city' AS column_name, count(*) FILTER (WHERE departure_city IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'direction' AS column_name, count(*) FILTER (WHERE direction IS NULL OR isnan(direction)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'flight_icao_number' AS column_name, count(*) FILTER (WHERE flight_icao_number IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'flight_number' AS column_name, count(*) FILTER (WHERE flight_number IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'flight_id' AS column_name, count(*) FILTER (WHERE flight_id IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'flight_status' AS column_name, count(*) FILTER (WHERE flight_status IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'horizontal_speed' AS column_name, count(*) FILTER (WHERE horizontal_speed IS NULL OR isnan(horizontal_speed)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'isground' AS column_name, count(*) FILTER (WHERE isground IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'vertical_speed' AS column_name, count(*) FILTER (WHERE vertical_speed IS NULL OR isnan(vertical_speed)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'true_airspeed_ms' AS column_name, count(*) FILTER (WHERE true_airspeed_ms IS NULL OR isnan(true_airspeed_ms)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'departure_country' AS column_name, count(*) FILTER (WHERE departure_country IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'arrival_country' AS column_name, count(*) FILTER (WHERE arrival_country IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'route' AS column_name, count(*) FILTER (WHERE route IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'departure_airport_lat' AS column_name, count(*) FILTER (WHERE departure_airport_lat IS NULL OR isnan(departure_airport_lat)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'departure_airport_long' AS column_name, count(*) FILTER (WHERE departure_airport_long IS NULL OR isnan(departure_airport_long)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'arrival_airport_lat' AS column_name, count(*) FILTER (WHERE arrival_airport_lat IS NULL OR isnan(arrival_airport_lat)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'arrival_airport_long' AS column_name, count(*) FILTER (WHERE arrival_airport_long IS NULL OR isnan(arrival_airport_long)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'engine_type' AS column_name, count(*) FILTER (WHERE engine_type IS NULL) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'bypass_ratio' AS column_name, count(*) FILTER (WHERE bypass_ratio IS NULL OR isnan(bypass_ratio)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'cruise_thrust' AS column_name, count(*) FILTER (WHERE cruise_thrust IS NULL OR isnan(cruise_thrust)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'cruise_sfc' AS column_name, count(*) FILTER (WHERE cruise_sfc IS NULL OR isnan(cruise_sfc)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'ei_nox_to' AS column_name, count(*) FILTER (WHERE ei_nox_to IS NULL OR isnan(ei_nox_to)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'ei_nox_co' AS column_name, count(*) FILTER (WHERE ei_nox_co IS NULL OR isnan(ei_nox_co)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'ei_nox_app' AS column_name, count(*) FILTER (WHERE ei_nox_app IS NULL OR isnan(ei_nox_app)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'ei_nox_idl' AS column_name, count(*) FILTER (WHERE ei_nox_idl IS NULL OR isnan(ei_nox_idl)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'ei_co_to' AS column_name, count(*) FILTER (WHERE ei_co_to IS NULL OR isnan(ei_co_to)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'ei_co_co' AS column_name, count(*) FILTER (WHERE ei_co_co IS NULL OR isnan(ei_co_co)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'ei_co_app' AS column_name, count(*) FILTER (WHERE ei_co_app IS NULL OR isnan(ei_co_app)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'ei_co_idl' AS column_name, count(*) FILTER (WHERE ei_co_idl IS NULL OR isnan(ei_co_idl)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'co2_flow' AS column_name, count(*) FILTER (WHERE co2_flow IS NULL OR isnan(co2_flow)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'h2o_flow' AS column_name, count(*) FILTER (WHERE h2o_flow IS NULL OR isnan(h2o_flow)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'nox_flow' AS column_name, count(*) FILTER (WHERE nox_flow IS NULL OR isnan(nox_flow)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'co_flow' AS column_name, count(*) FILTER (WHERE co_flow IS NULL OR isnan(co_flow)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'hc_flow' AS column_name, count(*) FILTER (WHERE hc_flow IS NULL OR isnan(hc_flow)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'soot_flow' AS column_name, count(*) FILTER (WHERE soot_flow IS NULL OR isnan(soot_flow)) AS null_count, count(*) AS n_rows FROM flight_features
UNION ALL
SELECT 'fuel_flow' AS column_name, count(*) FILTER (WHERE fuel_flow IS NULL OR isnan(fuel_flow)) AS null_count, count(*) AS n_rows FROM flight_features
