-- Newest 'production' version per model (numeric dotted parts), ties by latest registration.
SELECT model_name, version, path, rmse, registered_at::TIMESTAMP AS registered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name
      ORDER BY list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS BIGINT)) DESC, registered_at DESC) AS rn
  FROM model_versions WHERE status = 'production') WHERE rn = 1
