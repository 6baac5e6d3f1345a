-- Fuel and emissions (kg) per flight leg by the trapezoid rule over kept fixes; legs split at gaps over 30 minutes.
WITH base AS (
  SELECT *, current_flight_time AS cft, current_flight_time - current_flight_time % 60 AS m,
         try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
  FROM flight_features),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id, m
             ORDER BY cft DESC, lat DESC NULLS LAST, lon DESC NULLS LAST, flight_level DESC NULLS LAST) AS rn
    FROM base) WHERE rn = 1),
s AS (
  SELECT *, lag(m) OVER w AS pm,
         (lag(fuel_flow) OVER w + fuel_flow) / 2 * (m - lag(m) OVER w) AS f_step,
         (lag(co2_flow) OVER w + co2_flow) / 2 * (m - lag(m) OVER w) AS co2_step,
         (lag(h2o_flow) OVER w + h2o_flow) / 2 * (m - lag(m) OVER w) AS h2o_step,
         (lag(nox_flow) OVER w + nox_flow) / 2 * (m - lag(m) OVER w) AS nox_step,
         (lag(co_flow) OVER w + co_flow) / 2 * (m - lag(m) OVER w) AS co_step,
         (lag(hc_flow) OVER w + hc_flow) / 2 * (m - lag(m) OVER w) AS hc_step,
         (lag(soot_flow) OVER w + soot_flow) / 2 * (m - lag(m) OVER w) AS soot_step
  FROM kept WINDOW w AS (PARTITION BY flight_id ORDER BY m)),
l AS (
  SELECT *, CASE WHEN pm IS NULL OR m - pm > 1800 THEN 1 ELSE 0 END AS st FROM s),
g AS (
  SELECT *, CAST(sum(st) OVER (PARTITION BY flight_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS leg_no
  FROM l)
SELECT flight_id, leg_no, arg_min(route, m) AS route, make_timestamp(min(m) * 1000000) AS start_minute,
       CAST((max(m) - min(m)) / 60 AS BIGINT) AS duration_min,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(f_step, 0.0) END) AS fuel_kg,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(co2_step, 0.0) END) * 0.001 AS co2_kg,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(h2o_step, 0.0) END) * 0.001 AS h2o_kg,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(nox_step, 0.0) END) * 0.001 AS nox_kg,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(co_step, 0.0) END) * 0.001 AS co_kg,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(hc_step, 0.0) END) * 0.001 AS hc_kg,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE coalesce(soot_step, 0.0) END) * 0.001 AS soot_kg
FROM g GROUP BY flight_id, leg_no
