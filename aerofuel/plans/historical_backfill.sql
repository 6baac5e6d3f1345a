-- Batch ingest rows of the first day from the earliest landed fix time.
WITH b AS (SELECT min(p.system.updated) AS s FROM position_reports p)
SELECT i.* FROM ({position_ingest_batch}) i, b
WHERE i.current_flight_time >= b.s AND i.current_flight_time < b.s + 86400
