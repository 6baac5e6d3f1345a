-- Latest usable message per five-column key over the whole message stream.
WITH {decoded_messages}
SELECT aircraft_iata_code, aircraft_icao_code, aircraft_mtow_kg, aircraft_malw_kg, aircraft_engine_class, aircraft_num_engines, airline_iata_code, airline_icao_code, airline_name, altitude, flight_level, arrival_airport_iata, arrival_airport_icao, arrival_city, current_flight_time, departure_airport_iata, departure_airport_icao, departure_city, direction, flight_icao_number, flight_number, flight_id, flight_status, horizontal_speed, isground, latitude, longitude, vertical_speed, true_airspeed_ms, departure_country, arrival_country, route, departure_airport_lat, departure_airport_long, arrival_airport_lat, arrival_airport_long, engine_type, bypass_ratio, cruise_thrust, cruise_sfc, ei_nox_to, ei_nox_co, ei_nox_app, ei_nox_idl, ei_co_to, ei_co_co, ei_co_app, ei_co_idl, co2_flow, h2o_flow, nox_flow, co_flow, hc_flow, soot_flow, fuel_flow FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level ORDER BY msg_offset DESC) AS rn FROM rec) WHERE rn = 1
