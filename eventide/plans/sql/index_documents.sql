WITH l AS (SELECT DISTINCT seq, arrived_at, source, value FROM line_stream)
SELECT DISTINCT value || '---' || value AS doc_id, '{"key":"value"}' AS body FROM l WHERE length(value) > 0
