-- Error of the constant training-mean predictor on test rows.
WITH s AS (SELECT * FROM ({route_fix_series})),
tr AS (SELECT count(*) AS n_train, coalesce(avg(y), 0.0) AS p FROM s WHERE m < 1772884800),
te AS (SELECT y, p FROM s, tr WHERE m >= 1772884800),
agg AS (SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
               sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst FROM te)
SELECT n_train, n AS n_test, coalesce(mse, 0.0) AS mse, sqrt(coalesce(mse, 0.0)) AS rmse, coalesce(mae, 0.0) AS mae,
       CASE WHEN n = 0 THEN 0.0 WHEN sst > 0 THEN 1 - sse / sst END AS r2
FROM agg, tr
