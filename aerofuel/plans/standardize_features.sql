-- z-scores of fuel and fix count with population statistics of the training rows.
WITH s AS (SELECT * FROM ({route_fix_series})),
st AS (SELECT avg(y) AS my, CASE WHEN coalesce(stddev_pop(y), 0) = 0 THEN 1.0 ELSE stddev_pop(y) END AS sy,
              avg(n_fixes) AS mn, CASE WHEN coalesce(stddev_pop(n_fixes), 0) = 0 THEN 1.0 ELSE stddev_pop(n_fixes) END AS sn
       FROM s WHERE m < 1772884800)
SELECT route, make_timestamp(m * 1000000) AS event_minute, (y - coalesce(my, 0)) / sy AS z_fuel,
       (n_fixes - coalesce(mn, 0)) / sn AS z_fixes
FROM s, st
