-- Legs of reused flight ids split at gaps over 30 minutes between kept fixes.
WITH k AS (SELECT flight_id, m FROM ({fix_steps})),
s AS (SELECT *, CASE WHEN lag(m) OVER w IS NULL OR m - lag(m) OVER w > 1800 THEN 1 ELSE 0 END AS st
      FROM k WINDOW w AS (PARTITION BY flight_id ORDER BY m)),
l AS (SELECT *, CAST(sum(st) OVER (PARTITION BY flight_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS leg_no FROM s)
SELECT flight_id, leg_no, make_timestamp(min(m) * 1000000) AS start_minute,
       make_timestamp(max(m) * 1000000) AS end_minute, count(*) AS n_fixes
FROM l GROUP BY flight_id, leg_no
