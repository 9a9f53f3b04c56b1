WITH raw AS (
  SELECT DISTINCT seq, value FROM line_stream
), postings AS (
  SELECT lower(term) AS term, seq, count(*) AS times
  FROM (SELECT seq, unnest(regexp_extract_all(value, '[\p{L}\p{Nd}]+')) AS term FROM raw) GROUP BY ALL
)
SELECT term, seq, times, times * ln((SELECT count(*) FROM raw) / count(*) OVER (PARTITION BY term)) AS weight
FROM postings
