WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
SELECT CASE WHEN contains(body, 'hello') THEN 'c1' ELSE 'c2' END AS channel, agent, received_at, body FROM e
