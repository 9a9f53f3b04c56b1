WITH raw AS (
  SELECT DISTINCT seq, event_ts, arrived_at, value FROM measure_lines
), split AS (
  SELECT seq, event_ts, arrived_at, string_split(value, ',') AS f FROM raw
), v AS (
  SELECT seq, event_ts, arrived_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS value, f[3] AS payload
  FROM split
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
)
, numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS grp FROM v
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY key, grp) AS n,
         row_number() OVER (PARTITION BY key, grp ORDER BY value DESC, seq) AS pick
  FROM numbered
)
SELECT key, CAST(grp AS BIGINT) AS grp, seq, value, payload FROM sized WHERE n = 3 AND pick = 1
