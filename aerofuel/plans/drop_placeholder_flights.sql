-- Raw rows except placeholder flights numbered 'XXF'.
SELECT * REPLACE (CAST(fetched_at AS TIMESTAMP) AS fetched_at) FROM position_reports p WHERE p.flight.number IS NULL OR p.flight.number <> 'XXF'
