-- Keys of usable messages in [now - 1800 - 600, now - 1800), now = greatest usable event time.
WITH {decoded_messages},
n AS (SELECT max(current_flight_time) AS now FROM rec)
SELECT flight_id, latitude, longitude, current_flight_time, flight_level FROM rec, n
WHERE current_flight_time >= now - 1800 - 600 AND current_flight_time < now - 1800
