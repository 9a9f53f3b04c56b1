WITH pf AS (
  SELECT seq, ts, string_split(value, ',') AS f FROM profile_lines
), p AS (
  SELECT seq, ts, CAST(f[1] AS BIGINT) AS id, f[2] AS name, CAST(f[3] AS BIGINT) AS code, f[4] AS city
  FROM pf WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
), lf AS (
  SELECT line_no, string_split(value, ',') AS f FROM code_labels
), lv AS (
  SELECT line_no, CAST(trim(f[1], ' ') AS BIGINT) AS code, trim(f[2], ' ') AS label
  FROM lf WHERE len(f) >= 2 AND regexp_full_match(trim(f[1], ' '), '[0-9]+') AND length(trim(f[2], ' ')) > 0
), lab AS (
  SELECT code, arg_max(label, line_no) AS label, max(line_no) AS line_no FROM lv GROUP BY code
), uf AS (
  SELECT seq, ts, string_split(value, ',') AS f FROM label_updates
), u AS (
  SELECT seq, ts, CAST(trim(f[1], ' ') AS BIGINT) AS code, trim(f[2], ' ') AS label
  FROM uf WHERE len(f) >= 2 AND regexp_full_match(trim(f[1], ' '), '[0-9]+') AND length(trim(f[2], ' ')) > 0
)
SELECT p.seq, p.id, p.code, coalesce(left(u.label, 1), '*') AS label_char
FROM p ASOF LEFT JOIN u ON p.code = u.code AND p.ts >= u.ts
