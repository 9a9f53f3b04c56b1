SELECT topic, partition, "offset", utf8_repair(key) AS key,
       CAST(epoch_us(timestamp) // 1000 AS VARCHAR) || ',' || utf8_repair(value) AS value
FROM topic_records WHERE topic = 'app-log'
