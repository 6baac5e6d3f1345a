-- Least-squares line of route-minute fuel on fix count over the training rows.
SELECT n, CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept
FROM (SELECT count(*) AS n, covar_pop(n_fixes, y) AS cxy, var_pop(n_fixes) AS vx, avg(n_fixes) AS mx, avg(y) AS my
      FROM ({route_fix_series}) WHERE m < 1772884800)
