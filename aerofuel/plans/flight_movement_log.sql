-- Flights of each aircraft with diversions and turnaround times.
WITH s AS (
  SELECT aircraft.regNumber AS registration, flight.iataNumber AS flight_id, system.updated AS t,
         min(departure.iataCode) AS dep, min(arrival.iataCode) AS arr
  FROM position_reports
  WHERE system.updated IS NOT NULL AND flight.iataNumber IS NOT NULL AND aircraft.regNumber <> '' AND flight.number IS DISTINCT FROM 'XXF'
  GROUP BY ALL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 1800 THEN 0 ELSE 1 END AS st
      FROM s WINDOW w AS (PARTITION BY registration, flight_id ORDER BY t)),
n AS (SELECT *, sum(st) OVER (PARTITION BY registration, flight_id ORDER BY t) AS no FROM g),
f AS (SELECT registration, flight_id, min(t) AS a, max(t) AS b, count(*) AS n_fixes, arg_min_null(dep, t) AS departure_iata,
             arg_min_null(arr, t) AS planned_arrival_iata, arg_max_null(arr, t) AS final_arrival_iata
      FROM n GROUP BY registration, flight_id, no)
SELECT registration, flight_id, make_timestamp(a * 1000000) AS first_seen, make_timestamp(b * 1000000) AS last_seen, n_fixes,
       departure_iata, planned_arrival_iata, final_arrival_iata, planned_arrival_iata <> final_arrival_iata AS is_diverted,
       (SELECT CASE WHEN count(*) > 0 THEN greatest(0, f.a - max(e.b)) // 60 END
        FROM f e WHERE e.registration = f.registration AND e.a < f.a) AS turnaround_min
FROM f
