SELECT topic, partition, min("offset") AS lo, max("offset") AS hi, CAST(count(*) AS BIGINT) AS n
FROM topic_records GROUP BY topic, partition
