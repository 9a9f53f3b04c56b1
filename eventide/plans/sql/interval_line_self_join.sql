WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
, t AS (
  SELECT seq, source, value, make_timestamp((epoch_us(arrived_at) // 3000000) * 3000000) AS window_start FROM l
)
SELECT a.window_start, a.value, a.seq AS left_seq, b.seq AS right_seq
FROM t a JOIN t b ON a.window_start = b.window_start AND a.value = b.value
WHERE a.source = 'edge-hot.collect.example' AND b.source <> 'edge-hot.collect.example'
