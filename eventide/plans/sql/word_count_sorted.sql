WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
, words AS (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word FROM l
), counts AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM words WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS rank, word, n FROM counts
