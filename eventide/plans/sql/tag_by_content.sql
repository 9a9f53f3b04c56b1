WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
SELECT agent, received_at, headers['host'] AS host,
       CASE WHEN contains(body, 'hello') THEN 'Test' ELSE 'TMP' END AS type, body FROM e
