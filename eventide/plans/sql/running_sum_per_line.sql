WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
SELECT seq, value, CAST(count(*) OVER (PARTITION BY value ORDER BY seq) AS BIGINT) AS running_n FROM l
