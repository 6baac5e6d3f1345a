-- Route, duration, distance and fuel of each flight leg (legs split at gaps over 30 minutes).
WITH k AS (SELECT * FROM ({fix_steps})),
s AS (SELECT *, CASE WHEN lag(m) OVER w IS NULL OR m - lag(m) OVER w > 1800 THEN 1 ELSE 0 END AS st
      FROM k WINDOW w AS (PARTITION BY flight_id ORDER BY m)),
l AS (SELECT *, CAST(sum(st) OVER (PARTITION BY flight_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS leg_no FROM s)
SELECT flight_id, leg_no, arg_min(route, m) AS route, CAST((max(m) - min(m)) / 60 AS BIGINT) AS duration_min,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(distance_km, 0.0) END) AS distance_km,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(fuel_kg, 0.0) END) AS fuel_kg
FROM l GROUP BY flight_id, leg_no
