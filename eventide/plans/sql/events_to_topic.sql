SELECT 'first' AS topic, CAST(NULL AS BLOB) AS key, body AS value FROM agent_events
