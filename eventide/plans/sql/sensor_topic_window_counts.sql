WITH r AS (
  SELECT timestamp, string_split(utf8_repair(value), ',') AS f
  FROM topic_records WHERE topic = 'sensor-raw' AND value IS NOT NULL
), v AS (
  SELECT f[1] AS sensor, CAST(f[2] AS BIGINT) AS reading,
         make_timestamp((epoch_us(timestamp) // 3000000) * 3000000) AS window_start
  FROM r WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+')
)
SELECT sensor, window_start, CAST(count(*) AS BIGINT) AS n, max(reading) AS max_reading
FROM v GROUP BY sensor, window_start
