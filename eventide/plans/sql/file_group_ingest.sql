WITH l AS (SELECT DISTINCT file_name, byte_pos, value FROM action_log)
SELECT 'f1' AS grp, 'early' AS period, file_name, byte_pos, value AS body FROM l
WHERE regexp_full_match(file_name, '/landing/actions/2024-03-0[4-6]/.*\.log')
UNION ALL
SELECT 'f2', 'late', file_name, byte_pos, value FROM l
WHERE regexp_full_match(file_name, '/landing/actions/2024-03-(0[7-9]|10)/.*\.log')
