-- Series rows before 2026-03-07 12:00:00 UTC are 'train', the rest 'test'.
SELECT route, make_timestamp(m * 1000000) AS event_minute, CASE WHEN m < 1772884800 THEN 'train' ELSE 'test' END AS split
FROM ({route_fix_series})
