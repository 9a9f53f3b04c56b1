SELECT DISTINCT file_name, regexp_extract(file_name, '[^/]*$') AS base_name, byte_pos, value AS body
FROM action_log WHERE NOT suffix(file_name, '.tmp')
