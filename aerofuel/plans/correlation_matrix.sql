-- Pairwise-complete Pearson correlation of every ordered pair of numeric feature columns.
WITH t AS (
  SELECT row_number() OVER () AS rid,
         CASE WHEN isnan(CAST(aircraft_mtow_kg AS DOUBLE)) THEN NULL ELSE CAST(aircraft_mtow_kg AS DOUBLE) END AS aircraft_mtow_kg,
         CASE WHEN isnan(CAST(aircraft_malw_kg AS DOUBLE)) THEN NULL ELSE CAST(aircraft_malw_kg AS DOUBLE) END AS aircraft_malw_kg,
         CASE WHEN isnan(CAST(aircraft_num_engines AS DOUBLE)) THEN NULL ELSE CAST(aircraft_num_engines AS DOUBLE) END AS aircraft_num_engines,
         CASE WHEN isnan(CAST(altitude AS DOUBLE)) THEN NULL ELSE CAST(altitude AS DOUBLE) END AS altitude,
         CASE WHEN isnan(CAST(current_flight_time AS DOUBLE)) THEN NULL ELSE CAST(current_flight_time AS DOUBLE) END AS current_flight_time,
         CASE WHEN isnan(CAST(direction AS DOUBLE)) THEN NULL ELSE CAST(direction AS DOUBLE) END AS direction,
         CASE WHEN isnan(CAST(horizontal_speed AS DOUBLE)) THEN NULL ELSE CAST(horizontal_speed AS DOUBLE) END AS horizontal_speed,
         CASE WHEN isnan(CAST(vertical_speed AS DOUBLE)) THEN NULL ELSE CAST(vertical_speed AS DOUBLE) END AS vertical_speed,
         CASE WHEN isnan(CAST(true_airspeed_ms AS DOUBLE)) THEN NULL ELSE CAST(true_airspeed_ms AS DOUBLE) END AS true_airspeed_ms,
         CASE WHEN isnan(CAST(departure_airport_lat AS DOUBLE)) THEN NULL ELSE CAST(departure_airport_lat AS DOUBLE) END AS departure_airport_lat,
         CASE WHEN isnan(CAST(departure_airport_long AS DOUBLE)) THEN NULL ELSE CAST(departure_airport_long AS DOUBLE) END AS departure_airport_long,
         CASE WHEN isnan(CAST(arrival_airport_lat AS DOUBLE)) THEN NULL ELSE CAST(arrival_airport_lat AS DOUBLE) END AS arrival_airport_lat,
         CASE WHEN isnan(CAST(arrival_airport_long AS DOUBLE)) THEN NULL ELSE CAST(arrival_airport_long AS DOUBLE) END AS arrival_airport_long,
         CASE WHEN isnan(CAST(bypass_ratio AS DOUBLE)) THEN NULL ELSE CAST(bypass_ratio AS DOUBLE) END AS bypass_ratio,
         CASE WHEN isnan(CAST(cruise_thrust AS DOUBLE)) THEN NULL ELSE CAST(cruise_thrust AS DOUBLE) END AS cruise_thrust,
         CASE WHEN isnan(CAST(cruise_sfc AS DOUBLE)) THEN NULL ELSE CAST(cruise_sfc AS DOUBLE) END AS cruise_sfc,
         CASE WHEN isnan(CAST(ei_nox_to AS DOUBLE)) THEN NULL ELSE CAST(ei_nox_to AS DOUBLE) END AS ei_nox_to,
         CASE WHEN isnan(CAST(ei_nox_co AS DOUBLE)) THEN NULL ELSE CAST(ei_nox_co AS DOUBLE) END AS ei_nox_co,
         CASE WHEN isnan(CAST(ei_nox_app AS DOUBLE)) THEN NULL ELSE CAST(ei_nox_app AS DOUBLE) END AS ei_nox_app,
         CASE WHEN isnan(CAST(ei_nox_idl AS DOUBLE)) THEN NULL ELSE CAST(ei_nox_idl AS DOUBLE) END AS ei_nox_idl,
         CASE WHEN isnan(CAST(ei_co_to AS DOUBLE)) THEN NULL ELSE CAST(ei_co_to AS DOUBLE) END AS ei_co_to,
         CASE WHEN isnan(CAST(ei_co_co AS DOUBLE)) THEN NULL ELSE CAST(ei_co_co AS DOUBLE) END AS ei_co_co,
         CASE WHEN isnan(CAST(ei_co_app AS DOUBLE)) THEN NULL ELSE CAST(ei_co_app AS DOUBLE) END AS ei_co_app,
         CASE WHEN isnan(CAST(ei_co_idl AS DOUBLE)) THEN NULL ELSE CAST(ei_co_idl AS DOUBLE) END AS ei_co_idl,
         CASE WHEN isnan(CAST(co2_flow AS DOUBLE)) THEN NULL ELSE CAST(co2_flow AS DOUBLE) END AS co2_flow,
         CASE WHEN isnan(CAST(h2o_flow AS DOUBLE)) THEN NULL ELSE CAST(h2o_flow AS DOUBLE) END AS h2o_flow,
         CASE WHEN isnan(CAST(nox_flow AS DOUBLE)) THEN NULL ELSE CAST(nox_flow AS DOUBLE) END AS nox_flow,
         CASE WHEN isnan(CAST(co_flow AS DOUBLE)) THEN NULL ELSE CAST(co_flow AS DOUBLE) END AS co_flow,
         CASE WHEN isnan(CAST(hc_flow AS DOUBLE)) THEN NULL ELSE CAST(hc_flow AS DOUBLE) END AS hc_flow,
         CASE WHEN isnan(CAST(soot_flow AS DOUBLE)) THEN NULL ELSE CAST(soot_flow AS DOUBLE) END AS soot_flow,
         CASE WHEN isnan(CAST(fuel_flow AS DOUBLE)) THEN NULL ELSE CAST(fuel_flow AS DOUBLE) END AS fuel_flow
  FROM flight_features),
l AS (UNPIVOT t ON aircraft_mtow_kg, aircraft_malw_kg, aircraft_num_engines, altitude, current_flight_time, direction, horizontal_speed, vertical_speed, true_airspeed_ms, departure_airport_lat, departure_airport_long, arrival_airport_lat, arrival_airport_long, bypass_ratio, cruise_thrust, cruise_sfc, ei_nox_to, ei_nox_co, ei_nox_app, ei_nox_idl, ei_co_to, ei_co_co, ei_co_app, ei_co_idl, co2_flow, h2o_flow, nox_flow, co_flow, hc_flow, soot_flow, fuel_flow INTO NAME col VALUE v)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN count(*) < 2 OR isnan(corr(a.v, b.v)) THEN NULL ELSE corr(a.v, b.v) END AS corr
FROM l a JOIN l b ON a.rid = b.rid
GROUP BY a.col, b.col
