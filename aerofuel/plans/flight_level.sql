-- Flight level label ('FL' + half-even hundreds of feet) of rows with a positive altitude.
SELECT p.flight.iataNumber AS flight_id, p.system.updated AS current_flight_time, p.geography.altitude AS altitude,
       'FL' || CAST(CAST(round_even(p.geography.altitude / 0.3048 / 100, 0) AS BIGINT) AS VARCHAR) AS flight_level
FROM position_reports p WHERE p.geography.altitude > 0
