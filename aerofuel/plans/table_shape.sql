-- Row and top-level column counts of the input tables.
SELECT 'position_reports' AS table_name, count(*) AS n_rows, 12 AS n_columns FROM position_reports
UNION ALL SELECT 'flight_features', count(*), 55 FROM flight_features
UNION ALL SELECT 'enriched_messages', count(*), 5 FROM enriched_messages
