WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
, chars AS (
  SELECT seq, generate_subscripts(regexp_extract_all(value, '(?s).'), 1) - 1 AS pos,
         unnest(regexp_extract_all(value, '(?s).')) AS ch
  FROM l
)
SELECT seq, CAST(pos AS INTEGER) AS pos, ch,
       CAST(count(*) OVER (PARTITION BY ch ORDER BY seq, pos) AS BIGINT) AS running_n
FROM chars
