-- Event timestamp and minute bucket of every feature row.
SELECT flight_id, current_flight_time, make_timestamp(current_flight_time * 1000000) AS event_ts,
       make_timestamp((current_flight_time - current_flight_time % 60) * 1000000) AS event_minute
FROM flight_features
