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
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM v
), pairs AS (
  SELECT f.key, f.rn AS fire, r.seq, r.value, r.payload,
         row_number() OVER (PARTITION BY f.key, f.rn ORDER BY r.value DESC, r.seq) AS pick
  FROM numbered f JOIN numbered r ON r.key = f.key AND r.rn BETWEEN f.rn - 2 AND f.rn
  WHERE f.rn % 2 = 0
)
SELECT key, CAST(fire AS BIGINT) AS rn, seq, value, payload FROM pairs WHERE pick = 1
