WITH l AS (SELECT DISTINCT seq, value FROM line_stream),
toks AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM l
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
