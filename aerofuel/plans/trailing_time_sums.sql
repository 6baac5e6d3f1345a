-- Trailing 1, 2 and 3 hour sums of each route's series, (t - window, t].
SELECT route, make_timestamp(m * 1000000) AS event_minute,
       sum(y) OVER (PARTITION BY route ORDER BY m RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS fuel_last_hour,
       sum(y) OVER (PARTITION BY route ORDER BY m RANGE BETWEEN 7199 PRECEDING AND CURRENT ROW) AS fuel_last_2_hours,
       sum(y) OVER (PARTITION BY route ORDER BY m RANGE BETWEEN 10799 PRECEDING AND CURRENT ROW) AS fuel_last_3_hours,
       CAST(sum(n_fixes) OVER (PARTITION BY route ORDER BY m RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS BIGINT) AS fixes_last_hour
FROM ({route_fix_series})
