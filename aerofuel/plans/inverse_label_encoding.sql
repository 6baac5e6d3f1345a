-- Label -> route for the fitted training labels.
SELECT CAST(row_number() OVER (ORDER BY route) - 1 AS INTEGER) AS route_index, route
FROM (SELECT DISTINCT route FROM ({route_fix_series}) WHERE m < 1772884800)
