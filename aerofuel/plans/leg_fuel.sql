-- Trapezoid fuel between consecutive kept fixes of each flight.
SELECT flight_id, event_minute, fuel_kg FROM ({fix_steps})
