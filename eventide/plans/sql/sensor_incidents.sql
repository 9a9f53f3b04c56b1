WITH raw AS (
  SELECT DISTINCT seq, event_ts, arrived_at, value FROM measure_lines
), split AS (
  SELECT seq, event_ts, arrived_at, string_split(value, ',') AS f FROM raw
), v AS (
  SELECT seq, event_ts, arrived_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS value, f[3] AS payload
  FROM split
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
), runs AS (
  SELECT *, value > 16.2 AND value < 37.2 AS normal,
         lead(event_ts) OVER w AS next_ts,
         row_number() OVER w - row_number() OVER (PARTITION BY key, value > 16.2 AND value < 37.2 ORDER BY event_ts, seq) AS run
  FROM v WINDOW w AS (PARTITION BY key ORDER BY event_ts, seq)
)
SELECT key, arg_min(seq, (event_ts, seq)) AS first_seq, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n,
       min(value) AS lowest, max(value) AS highest, arg_max({'next': next_ts}, (event_ts, seq)).next AS recovered_at
FROM runs WHERE NOT normal GROUP BY key, run
