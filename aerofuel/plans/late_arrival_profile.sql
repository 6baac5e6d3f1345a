-- Message counts, decodable counts and lateness per topic partition.
WITH {decoded_messages},
d AS (
  SELECT topic_partition, decodable,
         CASE WHEN decodable THEN epoch(msg_ts)::BIGINT
              - CAST(TRY_CAST(json_extract_string(vn, '$.current_flight_time') AS DOUBLE) AS BIGINT) END AS delay
  FROM dd)
SELECT topic_partition, count(*) AS n_messages, count(*) FILTER (WHERE decodable) AS n_decodable,
       count(*) FILTER (WHERE delay > 900) AS n_late, max(delay) AS max_delay_s
FROM d GROUP BY topic_partition
