WITH tokens AS (
  SELECT epoch_us(arrived_at) // 10000000 AS slice,
         unnest(string_split_regex(value, '[ \t\n\x0B\f\r]+')) AS word
  FROM (SELECT DISTINCT seq, arrived_at, value FROM line_stream)
), slices AS (
  SELECT slice, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL
), windows AS (
  SELECT slice + k AS slot, word, sum(n) AS n FROM slices, range(1, 361) AS r(k) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY slot ORDER BY n DESC, word) AS rank FROM windows
)
SELECT make_timestamp(slot * 10000000) AS window_end, rank, word, n::BIGINT AS n FROM ranked WHERE rank <= 10
