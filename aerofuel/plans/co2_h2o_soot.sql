-- CO2, H2O and soot flows (g/s) with indices 3160, 1230 and 0.03 g/kg; null fuel flow gives zeros.
SELECT flight_id, current_flight_time, fuel_flow,
       coalesce(fuel_flow * 3160, 0.0) AS co2, coalesce(fuel_flow * 1230, 0.0) AS h2o, coalesce(fuel_flow * 0.03, 0.0) AS soot
FROM flight_features
