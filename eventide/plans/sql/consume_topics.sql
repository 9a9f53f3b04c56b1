SELECT topic, partition, "offset", utf8_repair(key) AS key, utf8_repair(value) AS value, timestamp
FROM topic_records WHERE topic IN ('app-log', 'app-log-stamped')
