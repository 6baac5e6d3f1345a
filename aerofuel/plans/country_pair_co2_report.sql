-- CO2 per airline and country pair, failed fuel flows filled in from the leg or the aircraft type.
WITH k AS ({kept_legs}),
z AS (
  SELECT k.*, CASE WHEN k.fuel_flow <> 0 OR k.fuel_flow IS NULL THEN k.fuel_flow
                   WHEN p.m IS NULL THEN coalesce(n.fuel_flow, 0) WHEN n.m IS NULL THEN p.fuel_flow
                   ELSE p.fuel_flow + (n.fuel_flow - p.fuel_flow) * (k.m - p.m) / (n.m - p.m) END AS filled
  FROM k ASOF LEFT JOIN (SELECT * FROM k WHERE fuel_flow <> 0) p ON k.flight_id = p.flight_id AND k.leg_no = p.leg_no AND k.m >= p.m
         ASOF LEFT JOIN (SELECT * FROM k WHERE fuel_flow <> 0) n ON k.flight_id = n.flight_id AND k.leg_no = n.leg_no AND k.m <= n.m),
s AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, (lag(fuel_flow) OVER w + fuel_flow) / 2 * (m - lag(m) OVER w) AS raw_kg,
             (lag(filled) OVER w + filled) / 2 * (m - lag(m) OVER w) AS filled_kg
      FROM z WINDOW w AS (PARTITION BY flight_id, leg_no ORDER BY m)),
l AS (
  SELECT arg_min_null(airline_name, m) AS airline_name, arg_min_null(departure_country, m) AS departure_country,
         arg_min_null(arrival_country, m) AS arrival_country, lower(arg_min_null(aircraft_icao_code, m)) AS type,
         coalesce(bool_or(fuel_flow <> 0), false) AS known, coalesce(bool_and(fuel_flow = 0), false) AS failed,
         coalesce(sum(raw_kg), 0) AS recorded, coalesce(sum(filled_kg), 0) AS fuel,
         coalesce(sum(12742 * asin(sqrt(pow(sin(radians(lat - plat) / 2), 2)
                  + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))), 0) AS km
  FROM s GROUP BY flight_id, leg_no),
r AS (SELECT type, sum(fuel) AS fuel, sum(km) AS km FROM l WHERE known GROUP BY type),
e AS (SELECT l.* EXCLUDE (fuel), CASE WHEN failed THEN l.km * coalesce(r.fuel / nullif(r.km, 0), (SELECT sum(fuel) / nullif(sum(km), 0) FROM r), 0)
                                      ELSE l.fuel END AS fuel
      FROM l LEFT JOIN r ON l.type IS NOT DISTINCT FROM r.type)
SELECT airline_name, departure_country, arrival_country, count(*) AS n_legs, count(*) FILTER (failed) AS n_estimated,
       sum(recorded) AS recorded_fuel_kg, sum(fuel) AS fuel_kg, 3.16 * sum(fuel) AS co2_kg
FROM e GROUP BY ALL
