-- Moving mean and sum over the current and up to four preceding series rows of each route.
SELECT route, make_timestamp(m * 1000000) AS event_minute,
       avg(y) OVER w AS rolling_avg_fuel, sum(y) OVER w AS rolling_sum_fuel,
       CAST(avg(n_fixes) OVER w AS DOUBLE) AS rolling_avg_fixes, CAST(sum(n_fixes) OVER w AS BIGINT) AS rolling_sum_fixes
FROM ({route_fix_series})
WINDOW w AS (PARTITION BY route ORDER BY m ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
