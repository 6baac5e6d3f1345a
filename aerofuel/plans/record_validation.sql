-- Required-field check of every raw row: sorted names of null required fields.
WITH c AS (
  SELECT CAST(fetched_at AS TIMESTAMP) AS fetched_at, p.flight.iataNumber AS flight_id,
         p.system.updated AS current_flight_time,
         list_filter([
    CASE WHEN p.aircraft.iataCode IS NULL THEN 'aircraft.iataCode' END,
    CASE WHEN p.aircraft.icaoCode IS NULL THEN 'aircraft.icaoCode' END,
    CASE WHEN p.airline.iataCode IS NULL THEN 'airline.iataCode' END,
    CASE WHEN p.airline.icaoCode IS NULL THEN 'airline.icaoCode' END,
    CASE WHEN p.arrival.iataCode IS NULL THEN 'arrival.iataCode' END,
    CASE WHEN p.arrival.icaoCode IS NULL THEN 'arrival.icaoCode' END,
    CASE WHEN p.departure.iataCode IS NULL THEN 'departure.iataCode' END,
    CASE WHEN p.departure.icaoCode IS NULL THEN 'departure.icaoCode' END,
    CASE WHEN p.flight.iataNumber IS NULL THEN 'flight.iataNumber' END,
    CASE WHEN p.flight.icaoNumber IS NULL THEN 'flight.icaoNumber' END,
    CASE WHEN p.flight.number IS NULL THEN 'flight.number' END,
    CASE WHEN p.geography.altitude IS NULL THEN 'geography.altitude' END,
    CASE WHEN p.geography.direction IS NULL THEN 'geography.direction' END,
    CASE WHEN p.geography.latitude IS NULL THEN 'geography.latitude' END,
    CASE WHEN p.geography.longitude IS NULL THEN 'geography.longitude' END,
    CASE WHEN p.speed.horizontal IS NULL THEN 'speed.horizontal' END,
    CASE WHEN p.speed.isGround IS NULL THEN 'speed.isGround' END,
    CASE WHEN p.speed.vspeed IS NULL THEN 'speed.vspeed' END,
    CASE WHEN p.status IS NULL THEN 'status' END,
    CASE WHEN p.system.updated IS NULL THEN 'system.updated' END], lambda x: x IS NOT NULL) AS missing_fields
  FROM position_reports p)
SELECT fetched_at, flight_id, current_flight_time, len(missing_fields) = 0 AS is_valid, missing_fields FROM c
