SELECT 'agent' AS origin, received_at AS ts, utf8_repair(body) AS body FROM agent_events
UNION ALL
SELECT 'socket', arrived_at, value FROM line_stream
