-- Route labels: distinct training routes by code point numbered from 0, unseen routes -1.
WITH s AS (SELECT * FROM ({route_fix_series})),
lab AS (SELECT route, CAST(row_number() OVER (ORDER BY route) - 1 AS INTEGER) AS route_index
        FROM (SELECT DISTINCT route FROM s WHERE m < 1772884800))
SELECT r.route, CAST(coalesce(l.route_index, -1) AS INTEGER) AS route_index
FROM (SELECT DISTINCT route FROM s) r LEFT JOIN lab l ON r.route = l.route
