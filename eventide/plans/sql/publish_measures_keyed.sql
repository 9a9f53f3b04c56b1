WITH l AS (SELECT DISTINCT seq, value FROM measure_lines)
SELECT 'sensor-raw' AS topic, split_part(value, ',', 1) AS key, value FROM l WHERE length(value) > 0
