-- Distance, fuel, CO2 and NOx of steps of at most 30 minutes, by hour, one-degree cell and kilometre of altitude.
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
  SELECT *, m - lag(m) OVER w AS dt, (lag(fuel_flow) OVER w + fuel_flow) / 2 AS ff, (lag(co2_flow) OVER w + co2_flow) / 2 AS cf,
         (lag(nox_flow) OVER w + nox_flow) / 2 AS nf,
         pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
           + cos(radians(lag(lat) OVER w)) * cos(radians(lat)) * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2) AS a
  FROM kept WINDOW w AS (PARTITION BY flight_id ORDER BY m))
SELECT make_timestamp((m - m % 3600) * 1000000) AS hour, CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell,
       CAST(floor(altitude / 1000) AS INTEGER) AS altitude_km, count(DISTINCT flight_id) AS n_flights,
       sum(coalesce(6371.0 * 2 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))), 0)) AS distance_km,
       sum(coalesce(ff * dt, 0)) AS fuel_kg, sum(coalesce(cf * dt / 1000, 0)) AS co2_kg, sum(coalesce(nf * dt / 1000, 0)) AS nox_kg
FROM s WHERE dt <= 1800 GROUP BY ALL
