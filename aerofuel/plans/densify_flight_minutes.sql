-- Every minute of each flight id's span with the number of rows observed in it.
WITH obs AS (
  SELECT flight_id, current_flight_time - current_flight_time % 60 AS m, count(*) AS n
  FROM flight_features GROUP BY ALL),
bounds AS (SELECT flight_id, min(m) AS lo, max(m) AS hi FROM obs GROUP BY flight_id),
grid AS (SELECT flight_id, unnest(generate_series(lo, hi, 60)) AS m FROM bounds)
SELECT g.flight_id, make_timestamp(g.m * 1000000) AS event_minute, o.n IS NOT NULL AS observed,
       CAST(coalesce(o.n, 0) AS BIGINT) AS n_rows
FROM grid g LEFT JOIN obs o ON g.flight_id = o.flight_id AND g.m = o.m
