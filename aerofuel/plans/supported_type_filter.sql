-- Raw rows whose lower-cased aircraft type is a supported code.
SELECT * REPLACE (CAST(fetched_at AS TIMESTAMP) AS fetched_at) FROM position_reports p WHERE lower(p.aircraft.icaoCode) IN (SELECT code FROM supported_types)
