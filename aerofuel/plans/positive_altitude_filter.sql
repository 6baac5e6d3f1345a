-- Raw rows with a positive altitude.
SELECT * REPLACE (CAST(fetched_at AS TIMESTAMP) AS fetched_at) FROM position_reports p WHERE p.geography.altitude > 0
