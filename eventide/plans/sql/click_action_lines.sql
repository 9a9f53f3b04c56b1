SELECT DISTINCT file_name, byte_pos, value
FROM action_log
WHERE len(string_split(value, '_')) >= 7 AND string_split(value, '_')[7] <> '-1'
