-- Aircraft weights, engine class and count by exact type code (first row in file order).
WITH {enrichment_dimensions},
flat AS (
  SELECT p.system.updated AS current_flight_time,
       p.departure.icaoCode AS departure_airport_icao,
       p.departure.iataCode AS departure_airport_iata,
       p.arrival.icaoCode AS arrival_airport_icao,
       p.arrival.iataCode AS arrival_airport_iata,
       p.airline.icaoCode AS airline_icao_code,
       p.airline.iataCode AS airline_iata_code,
       p.aircraft.icaoCode AS aircraft_icao_code,
       p.aircraft.iataCode AS aircraft_iata_code,
       p.flight.number AS flight_number,
       p.flight.iataNumber AS flight_id,
       p.flight.icaoNumber AS flight_icao_number,
       p.geography.altitude AS altitude,
       p.geography.latitude AS latitude,
       p.geography.longitude AS longitude,
       p.geography.direction AS direction,
       p.speed.horizontal AS horizontal_speed,
       p.speed.vspeed AS vertical_speed,
       p.speed.isGround = 1 AS isGround, p.status AS flight_status
  FROM position_reports p WHERE p.system.updated IS NOT NULL),
{enrichment_lookups}
SELECT flight_id, current_flight_time, aircraft_icao_code, MTOW_lb * 0.453592 AS aircraft_mtow_kg,
       MALW_lb * 0.453592 AS aircraft_malw_kg, CASE WHEN ac_hit THEN Physical_Class_Engine ELSE 'unknown' END AS aircraft_engine_class,
       CAST(Num_Engines AS DOUBLE) AS aircraft_num_engines
FROM e
