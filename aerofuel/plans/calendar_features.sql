-- Calendar parts (UTC) of each distinct observed minute.
SELECT ts AS event_minute, CAST(hour(ts) AS INTEGER) AS hour_of_day, CAST(minute(ts) AS INTEGER) AS minute_of_hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(day(ts) AS INTEGER) AS day_of_month,
       CAST(month(ts) AS INTEGER) AS month
FROM (SELECT DISTINCT make_timestamp((current_flight_time - current_flight_time % 60) * 1000000) AS ts
      FROM flight_features)
