SELECT 'app-log-relay' AS topic, CAST(NULL AS BLOB) AS key, value
FROM topic_records WHERE topic = 'app-log' AND value IS NOT NULL AND octet_length(value) > 0
