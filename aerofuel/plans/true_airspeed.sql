-- True airspeed from horizontal and vertical speed.
SELECT p.flight.iataNumber AS flight_id, p.system.updated AS current_flight_time,
       sqrt(p.speed.horizontal * p.speed.horizontal + p.speed.vspeed * p.speed.vspeed) AS true_airspeed_ms
FROM position_reports p WHERE p.speed.horizontal IS NOT NULL AND p.speed.vspeed IS NOT NULL
