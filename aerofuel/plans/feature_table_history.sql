-- Every version of each feature record, by message offset; records equal to the one before are left out.
WITH {decoded_messages},
v AS (SELECT NULL AS msg_offset, NULL AS msg_ts, * FROM flight_features UNION ALL BY NAME SELECT * FROM rec),
c AS (SELECT *, row({feature_columns}) AS body FROM v),
n AS (SELECT * FROM c
      WINDOW w AS (PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level ORDER BY msg_offset NULLS FIRST)
      QUALIFY row_number() OVER w = 1 OR lag(body) OVER w IS DISTINCT FROM body)
SELECT {feature_columns}, CAST(row_number() OVER w AS INTEGER) AS version_no, msg_offset AS valid_from, lead(msg_offset) OVER w AS valid_to,
       msg_ts AS recorded_at
FROM n WINDOW w AS (PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level ORDER BY msg_offset NULLS FIRST)
