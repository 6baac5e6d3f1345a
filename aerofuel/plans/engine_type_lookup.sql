-- Default engine of each record's aircraft type (type compared upper-cased).
SELECT f.flight_id, f.current_flight_time, f.aircraft_icao_code, e.default_engine AS model_engine
FROM flight_features f LEFT JOIN aircraft_engines e ON upper(f.aircraft_icao_code) = e.type
