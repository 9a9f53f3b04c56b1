WITH raw AS (
  SELECT DISTINCT seq, event_ts, arrived_at, value FROM measure_lines
), split AS (
  SELECT seq, event_ts, arrived_at, string_split(value, ',') AS f FROM raw
), v AS (
  SELECT seq, event_ts, arrived_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS value, f[3] AS payload
  FROM split
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
)
, win AS (
  SELECT *, make_timestamp((epoch_us(event_ts) // 60000000) * 60000000) AS window_start FROM v
)
SELECT * FROM (
  SELECT key, window_start, window_start + INTERVAL 60 SECOND AS window_end, CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE NOT (value > 16.2 AND value < 37.2)) AS BIGINT) AS abnormal
  FROM win GROUP BY key, window_start
) WHERE abnormal > 0
