SELECT DISTINCT file_name, byte_pos AS pos, value AS body FROM action_log
