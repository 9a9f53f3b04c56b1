SELECT 'relay-out' AS topic, 2 AS partition, key, value FROM topic_records WHERE topic = 'app-log'
