-- First fix per flight and minute (smallest time, then latitude, longitude, flight level).
WITH base AS (
  SELECT flight_id, current_flight_time AS cft, current_flight_time - current_flight_time % 60 AS m,
         try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon, flight_level, fuel_flow
  FROM flight_features),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id, m
           ORDER BY cft ASC, lat ASC NULLS FIRST, lon ASC NULLS FIRST, flight_level ASC NULLS FIRST) AS rn
  FROM base)
SELECT flight_id, make_timestamp(m * 1000000) AS event_minute, cft AS current_flight_time,
       lat AS latitude, lon AS longitude, fuel_flow
FROM ranked WHERE rn = 1
