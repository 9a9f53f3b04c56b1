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
  SELECT *, make_timestamp((epoch_us(event_ts) // 3000000) * 3000000) AS window_start FROM v
)
, numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY key, window_start ORDER BY seq) - 1) // 3 AS pane FROM win
)
SELECT key, window_start, window_start + INTERVAL 3 SECOND AS window_end, CAST(pane AS INTEGER) AS pane,
       CAST(count(*) AS BIGINT) AS n, min(seq) AS first_seq, max(seq) AS last_seq, count(*) < 3 AS at_close
FROM numbered GROUP BY key, window_start, pane
