-- Selection rule with a baseline guard (20.0) over the newest scored version of each model.
WITH latest AS (
  SELECT model_name, version, rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name
        ORDER BY list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS BIGINT)) DESC, registered_at DESC) AS rn
    FROM model_versions
    WHERE rmse IS NOT NULL AND NOT isnan(rmse)
      AND model_name IN ('linear_fuel_model', 'boosted_a_fuel_model', 'boosted_b_fuel_model')) WHERE rn = 1),
m AS (SELECT min(rmse) AS mn FROM latest),
pick AS (
  SELECT CASE
    WHEN EXISTS (SELECT 1 FROM latest, m WHERE model_name = 'linear_fuel_model' AND rmse <= mn AND rmse <= 20.0) THEN 'linear_fuel_model'
    WHEN EXISTS (SELECT 1 FROM latest, m WHERE model_name = 'boosted_a_fuel_model' AND rmse <= mn AND rmse <= 20.0) THEN 'boosted_a_fuel_model'
    ELSE 'boosted_b_fuel_model' END AS chosen)
SELECT l.model_name AS chosen_model, l.version AS chosen_version, l.rmse AS chosen_rmse, l.rmse <= 20.0 AS beats_baseline
FROM latest l JOIN pick p ON l.model_name = p.chosen
