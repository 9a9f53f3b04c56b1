WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
, w AS (
  SELECT value, us, unnest([e, e + 6000000]) AS end_us FROM (
    SELECT value, epoch_us(arrived_at) AS us, (epoch_us(arrived_at) // 6000000) * 6000000 + 6000000 AS e FROM l)
)
SELECT make_timestamp(end_us - 9000000) AS window_start, make_timestamp(end_us) AS window_end, value,
       CAST(count(*) AS BIGINT) AS n
FROM w WHERE end_us - 9000000 <= us GROUP BY end_us, value
