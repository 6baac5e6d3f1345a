-- Great-circle km between consecutive kept fixes of each flight.
SELECT flight_id, event_minute, distance_km FROM ({fix_steps})
