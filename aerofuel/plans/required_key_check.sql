-- Decodable messages lacking (absent or JSON null) one or more key fields, in key order.
WITH {decoded_messages},
m AS (SELECT msg_offset, msg_key, list_filter([CASE WHEN coalesce(json_type(json_extract(v0, '$.flight_id')) <> 'NULL', false) THEN NULL ELSE 'flight_id' END, CASE WHEN coalesce(json_type(json_extract(v0, '$.latitude')) <> 'NULL', false) THEN NULL ELSE 'latitude' END, CASE WHEN coalesce(json_type(json_extract(v0, '$.longitude')) <> 'NULL', false) THEN NULL ELSE 'longitude' END, CASE WHEN coalesce(json_type(json_extract(v0, '$.current_flight_time')) <> 'NULL', false) THEN NULL ELSE 'current_flight_time' END, CASE WHEN coalesce(json_type(json_extract(v0, '$.flight_level')) <> 'NULL', false) THEN NULL ELSE 'flight_level' END], lambda x: x IS NOT NULL) AS missing_keys FROM dd WHERE decodable)
SELECT * FROM m WHERE len(missing_keys) > 0
