-- Flown and direct distance per route and airline, and the fuel of the detour.
WITH k AS ({kept_legs}),
s AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, (lag(fuel_flow) OVER w + fuel_flow) / 2 * (m - lag(m) OVER w) AS fuel
      FROM k WINDOW w AS (PARTITION BY flight_id, leg_no ORDER BY m)),
l AS (
  SELECT arg_min_null(route, m) AS route, arg_min_null(airline_name, m) AS airline_name, coalesce(sum(fuel), 0) AS fuel,
         coalesce(sum(12742 * asin(sqrt(pow(sin(radians(lat - plat) / 2), 2)
                  + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))), 0) AS flown,
         arg_min(lat, m) AS lat1, arg_min(lon, m) AS lon1, arg_max(lat, m) AS lat2, arg_max(lon, m) AS lon2
  FROM s GROUP BY flight_id, leg_no HAVING count(*) > 1 AND count(lat) = count(*) AND count(lon) = count(*)),
d AS (SELECT *, 12742 * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
             + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))) AS direct FROM l)
SELECT route, airline_name, count(*) AS n_legs, sum(flown) AS flown_km, sum(direct) AS direct_km,
       sum(flown) / nullif(sum(direct), 0) AS detour_ratio, sum(fuel) AS fuel_kg,
       sum(CASE WHEN flown = 0 THEN 0 ELSE fuel * (1 - direct / flown) END) AS detour_fuel_kg
FROM d GROUP BY route, airline_name
