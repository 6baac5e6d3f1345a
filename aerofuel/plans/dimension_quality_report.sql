-- Missing, placeholder ('NA', '\N') and shadowed lookup codes of the dimension files.
WITH codes AS (
  SELECT 'airports' AS table_name, 'IATA' AS code_column, IATA AS code FROM airports
  UNION ALL SELECT 'airports', 'ICAO', ICAO FROM airports
  UNION ALL SELECT 'airlines', 'IATA', IATA FROM airlines
  UNION ALL SELECT 'airlines', 'ICAO', ICAO FROM airlines
  UNION ALL SELECT 'aircraft_types', 'ICAO_Code', ICAO_Code FROM aircraft_types),
flags AS (
  SELECT table_name, code_column, code, code IS NULL OR trim(code) = '' AS missing FROM codes),
per AS (
  SELECT table_name, code_column, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
         count(*) FILTER (WHERE code IN ('NA', '\N')) AS n_placeholder
  FROM flags GROUP BY ALL),
sh AS (
  SELECT table_name, code_column, sum(n - 1) AS n_shadowed
  FROM (SELECT table_name, code_column, code, count(*) AS n FROM flags WHERE NOT missing GROUP BY ALL)
  GROUP BY ALL)
SELECT p.table_name, p.code_column, p.n_rows, p.n_missing, p.n_placeholder, CAST(coalesce(s.n_shadowed, 0) AS BIGINT) AS n_shadowed
FROM per p LEFT JOIN sh s USING (table_name, code_column)
