WITH raw AS (
  SELECT DISTINCT seq, event_ts, arrived_at, value FROM measure_lines
), split AS (
  SELECT seq, event_ts, arrived_at, string_split(value, ',') AS f FROM raw
), v AS (
  SELECT seq, event_ts, arrived_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS value
  FROM split
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
), win AS (
  SELECT *, make_timestamp((epoch_us(event_ts) // 3000000) * 3000000) AS window_start,
         max(event_ts) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM v
), marked AS (
  SELECT *, coalesce(reached >= window_start + INTERVAL 13 SECOND, false) AS late FROM win
)
SELECT key, window_start, count(*) FILTER (late) AS late, max(value) FILTER (NOT late) AS reported_max,
       max(value) AS final_max
FROM marked GROUP BY key, window_start HAVING count(*) FILTER (late) > 0
