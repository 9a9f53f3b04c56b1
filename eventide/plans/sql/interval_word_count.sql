WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
, toks AS (
  SELECT make_timestamp((epoch_us(arrived_at) // 3000000) * 3000000) AS window_start,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM l
)
SELECT window_start, window_start + INTERVAL 3 SECOND AS window_end, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT window_start, unnest(words) AS word FROM toks) GROUP BY window_start, word
