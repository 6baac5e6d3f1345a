-- Performance-model type of each distinct aircraft type code (fallback matched case-sensitively).
SELECT c.aircraft_icao_code, lower(c.aircraft_icao_code) AS type_code,
       coalesce(t.to_type, lower(c.aircraft_icao_code)) AS model_type, t.from_type IS NOT NULL AS mapped
FROM (SELECT DISTINCT aircraft_icao_code FROM flight_features WHERE aircraft_icao_code IS NOT NULL) c
LEFT JOIN type_fallbacks t ON lower(c.aircraft_icao_code) = t.from_type
