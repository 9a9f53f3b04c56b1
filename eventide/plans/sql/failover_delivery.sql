WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
SELECT 'k2' AS target, agent, received_at, body FROM e
