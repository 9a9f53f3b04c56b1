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
  SELECT *, unnest([s, s - 2000000]) AS start_us FROM (
    SELECT *, (epoch_us(event_ts) // 2000000) * 2000000 AS s FROM v)
)
SELECT key, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 4000000) AS window_end,
       seq, value, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY key, start_us ORDER BY value DESC, seq) AS pick FROM win
) WHERE pick = 1
