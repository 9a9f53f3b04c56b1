WITH raw AS (
  SELECT DISTINCT seq, event_ts, arrived_at, value FROM measure_lines
), split AS (
  SELECT seq, event_ts, arrived_at, string_split(value, ',') AS f FROM raw
), v AS (
  SELECT seq, event_ts, arrived_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS value, f[3] AS payload
  FROM split
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
)
SELECT key, seq, value, lag(value) OVER w AS previous, value > lag(value) OVER w AS rose
FROM v WINDOW w AS (PARTITION BY key ORDER BY seq)
