WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
SELECT unnest(['k1', 'k2']) AS route, agent, received_at, body FROM e
