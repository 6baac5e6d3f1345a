-- Fuel per km flown per airline.
SELECT airline_name, d AS distance_km, f AS fuel_kg, CASE WHEN d <> 0 THEN f / d END AS kg_per_km
FROM (SELECT airline_name, sum(coalesce(distance_km, 0.0)) AS d, sum(coalesce(fuel_kg, 0.0)) AS f
      FROM ({fix_steps}) GROUP BY airline_name)
