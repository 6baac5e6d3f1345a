-- The airport file reduced to one row per (kind, code), first row in file order, with the code's row count.
WITH codes AS (
  SELECT 'ICAO' AS kind, ICAO AS code, row_ix, Latitude, Longitude, City, Country FROM airports
  UNION ALL SELECT 'IATA', IATA, row_ix, Latitude, Longitude, City, Country FROM airports),
usable AS (SELECT * FROM codes WHERE code IS NOT NULL AND code NOT IN ('', 'NA'))
SELECT kind, code, row_ix, Latitude AS latitude, Longitude AS longitude, City AS city, Country AS country, n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY kind, code ORDER BY row_ix) AS rn,
             count(*) OVER (PARTITION BY kind, code) AS n_rows FROM usable) WHERE rn = 1
