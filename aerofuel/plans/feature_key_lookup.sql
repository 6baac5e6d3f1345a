-- Feature rows whose five-column key equals a key of a usable message.
WITH {decoded_messages}
SELECT f.* FROM flight_features f WHERE EXISTS (SELECT 1 FROM rec k WHERE f.flight_id = k.flight_id AND f.latitude = k.latitude AND f.longitude = k.longitude AND f.current_flight_time = k.current_flight_time AND f.flight_level = k.flight_level)
