-- First and last minute, grid size and row count per flight id.
SELECT flight_id, make_timestamp(lo * 1000000) AS first_minute, make_timestamp(hi * 1000000) AS last_minute,
       CAST((hi - lo) / 60 + 1 AS BIGINT) AS n_minutes, n_rows
FROM (SELECT flight_id, min(current_flight_time - current_flight_time % 60) AS lo,
             max(current_flight_time - current_flight_time % 60) AS hi, count(*) AS n_rows
      FROM flight_features GROUP BY flight_id)
