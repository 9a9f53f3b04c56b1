WITH pf AS (
  SELECT seq, ts, string_split(value, ',') AS f FROM profile_lines
), p AS (
  SELECT seq, ts, CAST(f[1] AS BIGINT) AS id, f[2] AS name, CAST(f[3] AS BIGINT) AS code, f[4] AS city
  FROM pf WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
), uf AS (
  SELECT seq, ts, string_split(value, ',') AS f FROM label_updates
), u AS (
  SELECT seq, ts, CAST(trim(f[1], ' ') AS BIGINT) AS code, trim(f[2], ' ') AS label
  FROM uf WHERE len(f) >= 2 AND regexp_full_match(trim(f[1], ' '), '[0-9]+') AND length(trim(f[2], ' ')) > 0
), last AS (
  SELECT code, ts, arg_max(label, seq) AS label FROM u GROUP BY code, ts
)
SELECT p.city, coalesce(last.label, '*') AS label, count(*) AS records, count(DISTINCT p.id) AS people
FROM p ASOF LEFT JOIN last ON p.code = last.code AND p.ts >= last.ts
GROUP BY ALL
