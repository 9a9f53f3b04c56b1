WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
SELECT seq, value, NOT regexp_matches(value, '[^\x00-\x20]') AS blank FROM l WHERE length(value) > 0
