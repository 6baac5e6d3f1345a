-- Keys of feature rows newer than the greatest event time minus 10 minutes.
SELECT flight_id, latitude, longitude, current_flight_time, flight_level FROM flight_features, (SELECT max(current_flight_time) AS now FROM flight_features)
WHERE current_flight_time > now - 600
