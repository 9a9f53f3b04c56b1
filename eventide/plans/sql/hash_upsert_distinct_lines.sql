WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
SELECT DISTINCT value AS field, value FROM l WHERE length(value) > 0
