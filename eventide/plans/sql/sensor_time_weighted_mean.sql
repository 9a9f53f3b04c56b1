WITH raw AS (
  SELECT DISTINCT seq, event_ts, arrived_at, value FROM measure_lines
), split AS (
  SELECT seq, event_ts, arrived_at, string_split(value, ',') AS f FROM raw
), v AS (
  SELECT seq, event_ts, arrived_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS value
  FROM split
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
), held AS (
  SELECT *, epoch_us(lead(event_ts) OVER (PARTITION BY key ORDER BY event_ts, seq)) - epoch_us(event_ts) AS us FROM v
)
SELECT key, count(*) AS n, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       sum(value * us) / nullif(epoch_us(max(event_ts)) - epoch_us(min(event_ts)), 0) AS mean
FROM held GROUP BY key
