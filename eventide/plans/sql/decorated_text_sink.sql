WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
SELECT 'START--' || replace(replace(body, chr(10), ' '), chr(13), ' ') || '--END' AS line FROM e
