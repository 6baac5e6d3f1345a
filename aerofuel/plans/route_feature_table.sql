-- Seventeen route-minute features and the fuel target of one airline's route-minute table.
WITH t AS (SELECT route, epoch(event_minute)::BIGINT AS m, event_minute, total_distance, total_fuel_consumed
           FROM ({route_minute_preprocessing}))
SELECT route, event_minute, total_distance,
       CAST(hour(event_minute) AS INTEGER) AS hour_of_day, CAST(minute(event_minute) AS INTEGER) AS minute_of_hour,
       CAST(isodow(event_minute) - 1 AS INTEGER) AS day_of_week, CAST(day(event_minute) AS INTEGER) AS day_of_month,
       CAST(month(event_minute) AS INTEGER) AS month,
       avg(total_distance) OVER r AS rolling_avg_distance, avg(total_fuel_consumed) OVER r AS rolling_avg_fuel,
       sum(total_distance) OVER r AS rolling_sum_distance, sum(total_fuel_consumed) OVER r AS rolling_sum_fuel,
       sum(total_distance) OVER h1 AS distance_last_hour, sum(total_fuel_consumed) OVER h1 AS fuel_last_hour,
       sum(total_distance) OVER h2 AS distance_last_2_hours, sum(total_fuel_consumed) OVER h2 AS fuel_last_2_hours,
       sum(total_distance) OVER h3 AS distance_last_3_hours, sum(total_fuel_consumed) OVER h3 AS fuel_last_3_hours,
       total_fuel_consumed
FROM t
WINDOW r AS (PARTITION BY route ORDER BY m ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       h1 AS (PARTITION BY route ORDER BY m RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW),
       h2 AS (PARTITION BY route ORDER BY m RANGE BETWEEN 7199 PRECEDING AND CURRENT ROW),
       h3 AS (PARTITION BY route ORDER BY m RANGE BETWEEN 10799 PRECEDING AND CURRENT ROW)
